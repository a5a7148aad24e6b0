"""Column expressions composed of Spark's built-in functions.

Results are independent of ANSI mode and the session time zone.
"""
