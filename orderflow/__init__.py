"""orderflow: order-lifecycle analytics and bulk business rules on Spark.

The package is organised as:

- ``sources``: typed table readers, request parsing and writers.
- ``functions``: column expressions shared by the jobs (text rules, money, time).
- ``operators``: DataFrame-to-DataFrame operators (analytics, read models,
  validation, command replay, outbox).
- ``plans``: runnable jobs of ``(spark, folder, **params)`` that load the tables
  from a folder and run one operator or a chain of them.
- ``streaming``: Structured Streaming forms of the continuous jobs.
"""

__all__ = ["config", "errors"]
