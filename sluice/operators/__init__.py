"""DataFrame operators. Each takes and returns DataFrames and touches no
files, so it works on a live listing, a stored one or a test fixture."""
