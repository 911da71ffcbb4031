"""Scalar functions that take and return Spark SQL expression strings.

Operators apply them to dozens of columns at once. SQL strings need one JVM call per
projection, whereas `Column` objects would need several calls per operand. Wrap a result in
`pyspark.sql.functions.expr` to use it as a column.
"""
