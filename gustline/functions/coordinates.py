"""Parsing of catalog text fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A decimal number with optional sign and optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DIGITS = r"^[0-9]+$"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_usable_number(text: Column) -> Column:
    """True when the text, trimmed, is a decimal number; false for null."""
    return F.coalesce(strip_space(text).rlike(_DECIMAL), F.lit(False))


def parse_number(text: Column) -> Column:
    """The number in a usable coordinate text, else null."""
    return F.when(is_usable_number(text), strip_space(text).try_cast("double"))


def parse_count(text: Column) -> Column:
    """A whole number written as digits only; null when empty or not digits."""
    return F.when(text.rlike(_DIGITS), text.try_cast("long"))
