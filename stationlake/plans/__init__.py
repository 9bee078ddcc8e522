"""End-to-end jobs: functions that take a SparkSession and a data directory and return a DataFrame.

A job reads its inputs, applies operators and, if it has an ``output`` parameter, publishes its
tables there as one release. The output defaults to a new directory under the cluster's shared
directory. The ``sql`` directory contains equivalent plain SQL queries for most jobs.
"""
