"""Read-only business reports. Each takes DataFrames and returns a DataFrame."""
