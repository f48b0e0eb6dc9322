"""tickflow: market-quote ingestion, summaries and trading signals on Spark.

The library turns raw open/high/low/close/volume (OHLCV) quote records into
per-symbol summaries and buy / hold / sell signals. Every step is a plain
``DataFrame -> DataFrame`` function built from Spark's own operators, so the
same code serves historical tables and Structured Streaming jobs.

Sub-packages:

* ``sources``   - table readers with explicit schemas, topic folders, sinks
* ``functions`` - column expressions (parsing, JSON codecs, signal math)
* ``operators`` - grouping, ordering and windowing steps
* ``plans``     - end-to-end jobs over the quote tables
* ``streaming`` - continuous versions of the jobs, with checkpointed state
"""

__version__ = "0.1.0"
