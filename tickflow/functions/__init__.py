"""Column expressions: time buckets, CSV fields, lenient numbers, JSON codecs, signal math.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it runs inside whole-stage code generation with no Python on executors.
"""
