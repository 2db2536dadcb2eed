"""Column-expression builders. Everything here returns a ``Column`` made of
Spark built-ins, so it stays inside whole-stage code generation."""
