"""Column functions: JSON parsing, keys, addresses and contact keys.

Each function returns a ``Column`` built from Spark SQL built-ins, so it stays in
the JVM and inside whole-stage code generation where Spark supports it.
"""
