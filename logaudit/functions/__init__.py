"""Column-level helpers: line routing, JSON paths, timestamp parsing and regex masks.

Every helper returns a ``pyspark.sql.Column`` built from built-in functions,
so the expressions stay inside the JVM and whole-stage code generation.
"""
