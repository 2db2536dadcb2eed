"""Cleaning rules as column expressions: null tokens, flags, numbers, dates,
case, and closed vocabularies. Every parser returns null instead of failing,
so one bad field never stops a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words read as a true or false flag, in any letter case.
TRUE_WORDS = ["true", "yes", "y", "1"]
FALSE_WORDS = ["false", "no", "n", "0"]

# Placeholder texts that mean "no value", in any letter case.
NULL_TOKENS = ["N/A", "NA", "NULL", "NONE"]

# Date layouts tried in order; each is guarded by a shape test so that
# unpadded or partial dates never parse.
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "yyyy/MM/dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
]

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces (tabs stay), then empty -> null."""
    return empty_to_null(F.trim(col_of(c)))


def nullify_tokens(c: Column | str, tokens: list[str] = NULL_TOKENS) -> Column:
    """Null for placeholder texts (case-insensitive) and empty strings."""
    c = col_of(c)
    return F.when(~F.upper(c).isin(*tokens) & (c != ""), c)


def parse_flag(c: Column | str) -> Column:
    """true/yes/y/1 -> true, false/no/n/0 -> false in any case; else null."""
    low = F.lower(col_of(c))
    return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))


def parse_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Signed integer text (no spaces, no decimals) to an integer type; else null."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def parse_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Plain decimal text to decimal(precision, scale), rounded half-up; null
    when it is not a plain number or does not fit."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def parse_date(c: Column | str, layouts: list[tuple[str, str]] = DATE_LAYOUTS) -> Column:
    """First layout whose shape matches and that names a real date."""
    c = col_of(c)
    return F.coalesce(*[F.when(c.rlike(shape), F.try_to_date(c, fmt))
                        for shape, fmt in layouts])


def title_case(c: Column | str) -> Column:
    """Each space-separated word: first letter upper, the rest lower.

    Same result as ``initcap``, which splits on spaces only, but built from
    plain string functions: ``initcap`` costs far more per row.
    """
    words = F.split(col_of(c), " ", -1)
    return F.array_join(
        F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                              F.lower(F.substr(w, F.lit(2))))), " ")


def canonicalize(c: Column | str, aliases: dict[str, str], keep_others: bool,
                 case_insensitive: bool = False) -> Column:
    """Map known spellings to one canonical value; other values pass through
    (``keep_others``) or become null (closed vocabulary)."""
    c = col_of(c)
    probe = F.lower(c) if case_insensitive else c
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    hit = F.try_element_at(mapping, probe)
    return F.coalesce(hit, c) if keep_others else hit
