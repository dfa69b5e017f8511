"""Weekly sell-out analytics on Spark.

Composable ``DataFrame -> DataFrame`` functions for weekly sales data: loading
and cleaning sell-out loads, joining them to masters, per-series statistics,
centred moving averages and seasonal indices, demand-forecast models, and the
streaming jobs that keep those results current.

Subpackages:

* ``functions`` - column expressions (period parsing, caps, number parsing).
* ``operators`` - DataFrame transforms (current rows, volumes, windows, models).
* ``sources`` - readers and writers (Parquet, CSV, text, JDBC, SQL views).
* ``plans`` - end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
