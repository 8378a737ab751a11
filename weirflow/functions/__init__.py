"""Scalar expression builders.

Most functions here take and return Spark SQL expression strings, for use in ``selectExpr``, ``where`` or
``expr``. Sensor tables are wide, and strings need one JVM call per column instead of one per operator.
"""
