"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Jobs that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a ``*_sql`` counterpart with DuckDB reference queries,
implemented independently of the operators, and the tests compare their results.
"""
