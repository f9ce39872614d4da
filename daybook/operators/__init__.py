"""DataFrame operators: each takes and returns Spark DataFrames and is built
from Spark's own column functions, aggregates, windows and joins."""
