"""Scalar SQL expression builders.

Each function takes SQL expressions, usually column names, and returns a SQL expression, so the
same definition works in `selectExpr`, `where` and published view definitions. All of the
expressions support whole-stage code generation.
"""
