"""Jobs over a folder of input tables: each reads what it needs and returns a DataFrame.

Every function here takes ``(spark, base_dir)``, where ``base_dir`` holds the
input tables as ``{name}.parquet``.  Jobs that write tables put them under
the session's shared folder (``spark.checkpoint.dir``) unless given a path.
"""
