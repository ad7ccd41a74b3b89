"""Scalar and aggregate expressions.

Each function takes and returns Spark SQL strings, for use in `selectExpr`, `where` and `F.expr`.
This way, a projection of 35 parsed variables takes one JVM call instead of several hundred.
"""
