"""Column-expression helpers built only from Spark built-in functions.

Everything here stays inside the JVM and whole-stage code generation.
"""
