"""Sinks: report writers by format, run-stamped output keys, per-date
partitioned exports and versioned tables."""
