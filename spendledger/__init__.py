"""Spark-native cloud-spend ledger.

Budget approvals, allocations, metered usage, funding lines and notices are
kept as tables; every operator in this package is a function from
DataFrames to DataFrames, and the jobs in ``spendledger.plans`` compose them
and write their side tables.
"""

__version__ = "0.1.0"
