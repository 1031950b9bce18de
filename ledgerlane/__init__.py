"""ledgerlane: money-transfer analytics on Spark.

Totals of the amounts each account sends, over all time or per fixed
event-time window, from tables, exported text files or a stream, with
early / on-time / late accumulating panes on streams.
"""

__version__ = "0.1.0"
