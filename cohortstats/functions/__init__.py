"""Row-level Spark SQL expression builders.

Each function takes and returns SQL expression strings, for use in ``selectExpr``, ``where``
or ``F.expr``. Expressions therefore nest like ordinary SQL and are sent to the JVM in one call.
"""
