"""Column expressions built entirely from Spark's built-in functions.

Operands are passed as SQL strings, either column names or arbitrary expressions. This sends each formula to the
JVM in one Py4J call instead of one per operator, an overhead that would dominate the runtime on small tables.
"""
