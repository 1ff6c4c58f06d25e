"""Batch jobs. Each takes a SparkSession and the directory of input tables, and returns its result.

Jobs that write output also take ``output_dir``. Where a job can be expressed in SQL, ``sql/<job>.sql``
provides an independent reference implementation, and the tests compare the two results.
"""
