"""Reference implementations of the named queries in DuckDB SQL.

Each file is named after the query function it implements and reads the input tables as views.
The statements favor clarity over scalability: they sort entire strata and fit models row by row,
so they validate the library's optimizations. ``$name`` expands to the contents of ``shared/name.sql``.
"""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template


def names() -> list[str]:
    """Return the sorted names of the query functions that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the fully rendered SQL statement for a query function."""
    return _render_template(files(__name__) / f"{name}.sql")


def _render_template(file: Traversable) -> str:
    template = Template(file.read_text(encoding="utf-8").strip())
    shared_dir = files(__name__) / "shared"
    return template.substitute(
        {
            name: _render_template(shared_dir / f"{name}.sql")
            for name in template.get_identifiers()
        }
    )
