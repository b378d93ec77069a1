"""marketframe: market-data ETL and analytics as Spark DataFrame jobs.

Landed vendor feeds (daily bars, option chains, corporate actions, economic
indicators, index membership pages) become typed, keyed tables; each load is
gated by data-quality rules; batches merge by key; prices are back-adjusted for
splits; and calendar, return, top-mover, health and SLA questions are answered
for every ticker and date in one distributed job.

Layout:

* ``sources``    readers and parsers of landed feeds
* ``functions``  reusable column expressions (ticker spelling, rounding, ...)
* ``operators``  pure ``DataFrame -> DataFrame`` building blocks
* ``sinks``      partitioned writers, keyed merges on files, document tables
* ``plans``      end-to-end compositions that read a folder of landed tables
* ``streaming``  Structured Streaming forms of the stateful jobs
"""

__all__ = ["defaults", "schemas", "session"]
