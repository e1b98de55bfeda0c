"""Streams that incrementally process new files in a dataset's Parquet directory.

Each stream is a function that takes a session, an input directory and an optional ``output_dir``.
It processes the input added since its last run on that ``output_dir``, stops, and returns the
stored result. With a trigger interval (see ``settings``), it keeps running instead. No stream uses
a watermark, because late rows must never be dropped.
"""
