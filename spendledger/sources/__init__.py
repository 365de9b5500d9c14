"""Reading the ledger tables and feeds, and writing the tables jobs produce."""
