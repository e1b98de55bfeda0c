"""Generic DataFrame-to-DataFrame operators.

Each is designed for skewed data, where one key or value may account for a large share of the rows.
"""
