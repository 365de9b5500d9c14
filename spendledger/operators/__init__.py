"""DataFrame operators of the ledger: pure functions from DataFrames to DataFrames."""
