"""Ready-to-run jobs over a folder of input tables.

Each function takes a Spark session and the folder holding the tables
(``bars``, ``bar_files``, ``process_ledger``, ``report_configs``,
``run_schedule`` as Parquet) and returns the job's result DataFrame.  They
fix the job parameters (start date, run date, prefixes) that a scheduled
deployment would pass in, and call the operators of ``daybook.operators``.
"""
