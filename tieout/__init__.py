"""Reconcile a ledger with bank, custodian and payment provider statements on Apache Spark.

Every job is a function `job(spark, source, ...)` that returns a DataFrame; `tieout.catalog` lists them.
"""

__version__ = "0.1.0"
