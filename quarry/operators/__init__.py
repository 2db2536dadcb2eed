"""Reusable DataFrame -> DataFrame operators.

Each operator is written with Spark's own relational operators so Catalyst
plans it; hot keys are split explicitly where one group could otherwise land
in a single task.
"""
