"""Row-level transformations, written as Spark SQL expressions.

Each function takes and returns SQL expression strings, so the same definition works with
`selectExpr`, `where`, `F.expr` and `spark.sql`. Only built-in functions are used. Malformed input
yields null instead of an error, regardless of the session's ANSI mode and time zone.
"""
