"""Streaming queries that incrementally update warehouse tables as files arrive.

Results are independent of micro-batch boundaries and ordering, and late data is never dropped,
so no watermarks are used. Small state (one row per company, report or hour) is held in Spark's
state store. State that grows with the price history is held in partitioned tables, and each
micro-batch reads only the partitions it affects.
"""
