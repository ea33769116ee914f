"""tallybook: Spark jobs for retail reporting and flight-duration auditing.

Every job is a plain function over Spark DataFrames built from built-in Spark
operators, so the same code runs on a laptop session and on a cluster.

Layout:
    sources    declared table schemas, readers, snapshot writers
    functions  column expressions (HHMM clocks, exact half-up rounding)
    operators  reusable DataFrame operators (key checks, latest-version merge,
               interval joins, bounded broadcast, profiling)
    plans      the analytical queries, one function per query
    streaming  incrementally maintained results over growing tables
    jobs       entry points taking (spark, root) that read the tables under a
               folder and run one query
"""

__all__ = ["jobs"]
