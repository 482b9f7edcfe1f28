"""Analytics over the stored history: pick performance, money flow and data quality.

Most analyses first aggregate to one row per symbol and day. This bounds each symbol's partition by
the number of dates, regardless of its raw row count, so window functions over it are safe.
"""
