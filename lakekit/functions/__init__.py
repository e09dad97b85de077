"""Column expressions built only from Spark's native functions, so they stay inside generated code."""
