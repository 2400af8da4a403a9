"""Predefined jobs over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

A plan applies the library's components to the tables in ``data_dir`` (see :mod:`.inputs`) and
returns its result as a DataFrame. Inputs are read-only. Anything a plan persists is written to a new
lakehouse under the directory set in ``spark.checkpoint.dir``.

Where a plan can be expressed in plain SQL, ``sql/<plan>.sql`` holds the equivalent query, and the tests compare the two.
"""
