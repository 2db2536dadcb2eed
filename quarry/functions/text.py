"""Text helpers: tokens, positional fields and line layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more non-whitespace characters, whitespace taken in the Unicode sense.
TOKEN_PATTERN = r"(?U)\S+"


def tokens(col: Column | str) -> Column:
    """Whitespace-separated tokens with no empty ones; punctuation stays."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


def fields(col: Column | str, sep: str = " ") -> Column:
    """Split on every single occurrence of the literal ``sep`` (empty pieces kept)."""
    c = F.col(col) if isinstance(col, str) else col
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(c, escaped, -1)


def field_at(col: Column | str, i: int, sep: str = " ") -> Column:
    """Zero-based field ``i``; null when the line is shorter."""
    return F.get(fields(col, sep), i)


def join_from(arr: Column, start: int, sep: str = " ") -> Column:
    """Join the elements from 0-based ``start`` on; empty string when none."""
    return F.array_join(F.slice(arr, start + 1, F.greatest(F.size(arr) - start, F.lit(0))), sep)
