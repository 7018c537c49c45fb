"""Built-in jobs that run on a data directory. Each is a function `(spark, data_dir, ...)` that returns a DataFrame.

Jobs write tables and checkpoints to `output`, which defaults to a new directory under `spark.checkpoint.dir`.
Batch jobs never overwrite existing output; streaming jobs resume from their checkpoint if one exists.
"""
