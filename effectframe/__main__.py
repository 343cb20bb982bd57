"""Run ``python -m effectframe --help`` for the list of jobs."""

from effectframe.cli import main

if __name__ == "__main__":
    main()
