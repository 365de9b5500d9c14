"""Jobs over a folder of ledger tables.

Every job takes a Spark session and the folder holding the tables, builds
one lazy plan from the operators and returns its result.  Jobs that keep
ledger state also write their tables (see ``spendledger.sources.store``) and
return what they wrote, as read back.
"""
