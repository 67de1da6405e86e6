"""DataFrame operators: each takes and returns DataFrames, with no driver-side loops over data."""
