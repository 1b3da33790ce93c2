"""Row-level SQL expression builders.

Each takes and returns Spark SQL strings, so expressions compose and can be used in ``selectExpr``,
``where``, ``F.expr`` and ``spark.sql``. They compile to built-in expressions only, and give the
same results with ANSI mode on or off.
"""
