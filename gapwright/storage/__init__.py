"""Directories, intermediate tables and versioning on any file system that Spark can access."""
