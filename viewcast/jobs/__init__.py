"""Production jobs. Each takes DataFrames and writes its outputs to a workspace."""
