"""Column expressions: CSV field splitting, null tokens, typing and JSON reads.

Everything here builds built-in Spark expressions, so it runs inside
whole-stage code generation with no Python on the executors.
"""
