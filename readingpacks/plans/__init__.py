"""Batch job entry points.

Every job takes a SparkSession and one or more input table directories, and returns a DataFrame. Jobs that persist
data also take ``output_dir``; pass the same directory again to resume from an earlier run. If it is omitted, they
write to a new directory under ``spark.checkpoint.dir``.
"""
