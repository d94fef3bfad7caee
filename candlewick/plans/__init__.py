"""Named jobs: each reads the tables it needs from a folder and composes operators.

Every job takes ``(spark, root)`` where ``root`` is a folder holding ``<table>.parquet``
files (any Spark-readable path), plus keyword parameters with production defaults.
"""
