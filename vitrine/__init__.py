"""vitrine: batch analytics for an online shop's customers, orders and payments on Spark.

The package is organised by what the code does:

- ``vitrine.sources``: table loading, declared schemas, file readers and writers, ingest jobs.
- ``vitrine.functions``: column expressions (money, dates, validation, privacy, text).
- ``vitrine.operators``: reusable ``DataFrame -> DataFrame`` building blocks (deduplication,
  summary statistics, subtotals, ranking, sequences, reshaping, nested data, sampling, joins).
- ``vitrine.plans``: the reports and jobs, one function per job taking ``(spark, base)``
  where ``base`` is the folder holding the source tables.
- ``vitrine.streaming``: incremental jobs on Structured Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
