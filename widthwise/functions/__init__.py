"""Column expressions composed from Spark's built-in functions.

Functions ending in ``_sql`` take and return SQL strings. Layouts can have hundreds of fields, and
parsing one SQL expression is far cheaper than making a JVM call for each expression node.
"""
