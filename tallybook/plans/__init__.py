"""The analytical queries: one function per query over DataFrames."""
