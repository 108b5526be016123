"""End-to-end jobs: each reads a data folder (or takes DataFrames) and returns a DataFrame."""
