"""Spark SQL expression builders for rounding, parsing, dates, banknote arithmetic and forecast error metrics.

The builders take and return SQL strings. Most rules repeat over five denominations or 34 columns, and a SQL string
needs one JVM call per expression, whereas ``Column`` objects need several per operator.
"""
