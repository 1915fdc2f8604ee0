"""Relational operators on review and product DataFrames."""
