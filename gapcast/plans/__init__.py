"""Ready-to-run jobs over a data folder holding the landed tables.

Each job takes a ``SparkSession`` and the folder and returns a DataFrame; jobs
that persist something write below ``spark.checkpoint.dir``.
"""
