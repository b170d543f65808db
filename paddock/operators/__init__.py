"""Operators: filters, joins, aggregates and rankings over DataFrames."""
