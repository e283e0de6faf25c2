"""Operators: cleaning, reshaping and integrity checks over DataFrames."""
