"""Share prices: derive returns, bars and filing-date prices from raw quotes.

Quotes are the largest table, and one frequently polled company may account for a third of it.
To handle this skew, every function first reduces quotes to at most one row per company and day,
using partial aggregation before the shuffle. Each company's row count is then bounded by the
number of calendar days.
"""
