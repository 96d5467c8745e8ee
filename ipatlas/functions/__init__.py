"""Column expressions composed of built-in Spark functions.

Each takes column names (or SQL expressions) and returns a ``Column``. None uses a Python UDF or depends on
the session time zone or ANSI mode. Expressions here and in the jobs are written as SQL strings because a
string takes a single Py4J call, whereas ``Column`` operators take several per term.
"""
