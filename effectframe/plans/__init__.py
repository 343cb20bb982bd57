"""Named queries. Each takes a SparkSession and the input table directory and returns a DataFrame.

Queries that run a job write its tables to a new store in the session's shared directory; call
the job directly to choose the output location. The ``sql`` directory contains plain SQL
reference implementations of most queries, which the tests compare against.
"""
