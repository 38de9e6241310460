"""DataFrame-to-DataFrame operators for many time series at once.

A series table has entity columns (``keys``), a ``date`` column and double value columns, with null for
missing values. Operators that window by ``keys`` expect one row per entity and date, so the size of a window
partition is bounded by the date range rather than the raw row count. The ``resample`` operators reduce
raw rows to that grain using partial aggregation before the shuffle.
"""
