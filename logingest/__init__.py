"""logingest: load tab-separated collector logs into typed, date-partitioned
tables with Spark DataFrames, Spark SQL and Structured Streaming."""

__version__ = "0.1.0"
