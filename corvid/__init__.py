"""corvid: monitoring-and-reporting jobs expressed as Spark DataFrame plans.

Subpackages:

- ``sources``: table readers with declared schemas, file scans and sinks.
- ``functions``: column expressions (text cleaning, number parsing, dates, keys).
- ``operators``: DataFrame -> DataFrame building blocks (relational helpers,
  profiling, ordered sequences, HTML extraction, text, quality, state tracking).
- ``plans``: the named jobs, each a function of ``(spark, root)`` where ``root``
  is a folder holding one Parquet file per input table.
- ``streaming``: Structured Streaming versions of the polling jobs.
"""

__version__ = "0.1.0"
