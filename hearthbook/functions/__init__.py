"""Column expressions using Spark's built-in functions. Unparseable text yields null."""
