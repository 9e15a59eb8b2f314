"""skyledger: a PySpark engine for hourly weather history.

It decodes archived API responses, flattens and deduplicates the readings, lands
them once per key in a day-partitioned Parquet table, and publishes monthly peaks
and daily cross-location statistics.  Every operator is a function from
DataFrames to DataFrames; I/O stays at the edges (``sources`` and ``plans``).
"""

__version__ = "0.1.0"
