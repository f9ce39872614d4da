"""daybook: incremental daily price reports on Apache Spark.

The library turns intraday one-minute price bars into a daily report per
instrument (open, close, low, high, volume and percent change against the
previous close), plans which dates still need a report from a processing
ledger, reads the bar CSV objects of those dates, writes run-stamped reports
and records the dates.  Every step is a DataFrame-in, DataFrame-out function
built from Spark's own operators, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
