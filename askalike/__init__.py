"""Duplicate-question detection on Apache Spark.

``plans`` and ``streaming`` contain the predefined jobs. They are built from ``operators``
(DataFrame to DataFrame), ``functions`` (Column to Column) and ``sources`` (readers and writers).
"""

__version__ = "0.1.0"
