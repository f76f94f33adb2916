"""The pipeline's jobs, each a function from DataFrames to a DataFrame."""
