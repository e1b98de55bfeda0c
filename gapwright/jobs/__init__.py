"""Batch jobs that write: published files, stored tables, models, reports and quarantines.

A job is a function of a session, an input folder and an optional ``output_dir``. It does its work
when called and returns its result as a DataFrame. Without ``output_dir`` it writes to a new folder
in the cluster's shared one. ``sql/`` states the results for DuckDB where SQL can.
"""
