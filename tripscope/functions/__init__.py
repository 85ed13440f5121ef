"""Column expressions: time slots, parsing, labelling, rounding, tokens.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation; nothing calls back into Python.
"""
