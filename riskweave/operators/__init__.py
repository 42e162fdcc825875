"""The analytics: each operator maps DataFrames to a DataFrame."""
