"""Scalar and aggregate expressions, built as Spark SQL strings.

Strings work with `selectExpr`, `where`, `F.expr` and `spark.sql`. They also keep wide projections
cheap to plan: each expression takes one JVM call instead of one call per operator.
"""
