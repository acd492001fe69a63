"""SQL expression builders for payment columns.

Each function takes and returns Spark SQL strings, so it works with ``selectExpr``, ``where``, ``F.expr`` and
``spark.sql``. A string reaches the JVM in one call, whereas the equivalent ``Column`` tree would take thousands.
"""
