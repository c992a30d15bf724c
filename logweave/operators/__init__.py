"""Parsing and aggregation operators over DataFrames."""
