"""Batch jobs. Each takes a Spark session and an input directory, and returns a DataFrame.

Jobs that write output also take `warehouse` (tables) or `output_dir` (CSV exports). Each
defaults to a new directory under `spark.checkpoint.dir`.
"""
