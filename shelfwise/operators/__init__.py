"""Table operators: DataFrames in, DataFrames out, all built from Spark expressions."""
