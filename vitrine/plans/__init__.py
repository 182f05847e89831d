"""Reports and jobs: one function per job taking ``(spark, base)``, ``base`` being the table folder.

Modules: ``order_stats`` (measures, subtotals, quantiles), ``order_history`` (first and latest
orders, gaps, moving and running sums), ``order_reports`` (rankings, tiers, regions, pivots,
samples), ``customers``, ``payments``, ``profiles``, ``benefits``, ``documents``,
``delivery``, ``sql_reports`` (SQL over views), ``order_exports`` (files, catalog table,
external writer) and ``quality`` (copies per table).
"""
