"""Spark SQL expression builders.

Every function takes and returns SQL expression strings. The business rules are long lists of
conditions; strings keep them readable, and building a wide table takes one JVM call per column
rather than one per operator. No UDFs are used, so Spark compiles every expression.
"""
