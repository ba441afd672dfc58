"""Scalar expression helpers.

Expressions are Spark SQL strings, so they can be reused in `where`, `select`, `agg`, array lambdas
and `spark.sql`. All of them run in Spark's generated code.
"""
