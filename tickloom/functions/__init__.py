"""Spark SQL expression builders.

Builders take and return SQL strings for use with ``selectExpr``, ``where`` and ``F.expr``.
All generated expressions run inside the JVM.
"""
