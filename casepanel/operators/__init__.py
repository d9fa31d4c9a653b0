"""DataFrame operators: each takes and returns DataFrames and triggers no Spark action."""
