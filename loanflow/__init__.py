"""Loan-level credit-risk analytics on Apache Spark.

Builds default labels, time-ordered splits, fitted features, boosted-tree models and ranking
metrics from raw origination and servicing files. Callers supply the ``SparkSession``.
"""

__version__ = "0.1.0"
