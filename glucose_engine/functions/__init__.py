"""Column expressions: parsing, formatting, encodings and labels.

Every helper returns a ``Column`` built from Spark's built-in functions, so the
expressions stay in the JVM and inside whole-stage code generation.
"""
