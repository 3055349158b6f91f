"""Streaming jobs that incrementally update a stored table while the consultation is still open.

Each call processes the input files that have arrived since the last call with the same ``output_dir``, then stops
and returns the table. Rows can arrive weeks late and must still be included, so no job sets a watermark.
"""
