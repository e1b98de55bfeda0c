"""Reports on the ranking and education datasets.

Each report takes a SparkSession and an input directory and returns a DataFrame without publishing
it. For reports that can be expressed in SQL, ``sql/`` contains the equivalent DuckDB query.
"""
