"""Column expressions. All use Spark's built-in functions and work on both batch and streaming DataFrames."""
