"""Column expressions used by the cleaning jobs and quality checks.

All of them are built from Spark's native functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""
