"""Profile large tables and model a numeric target from categorical factors on Spark.

The packages are layered in this order:

* ``functions``: column expressions and aggregates.
* ``sources``: input tables, CSV files and the table store that jobs write to.
* ``operators``: DataFrame transformations that stay distributed under data skew.
* ``models``: regularised additive effects models and machine learning challenger models.
* ``sales``: cleaning rules, report tables and candidate models for game sales charts.
* ``jobs`` and ``streaming``: batch and streaming jobs that write tables.
* ``plans``: named queries over a directory of input tables.
"""

__version__ = "0.1.0"
