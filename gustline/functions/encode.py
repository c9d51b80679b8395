"""Encoding of readings as message bodies."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from gustline import schemas

# Spark's JSON writer quotes non-finite doubles ("NaN"); a JSON reader that
# follows the reading schema would take such a string as the wrong kind, so
# these tokens are written bare, as JSON-with-NaN producers do. Quotes inside
# string values are always escaped, so the pattern can only meet a field;
# only the two measures are numbers that may be non-finite (a place may be
# called "NaN").
_QUOTED_NONFINITE = r'([{,])"(temperature|wind_speed)":"(NaN|Infinity|-Infinity)"'


def encode_reading(*fields: Column | str) -> Column:
    """UTF-8 JSON bytes of a reading; null values are written, never omitted,
    and NaN is written as the bare token ``NaN``. Non-ASCII text is written
    raw."""
    names = fields or tuple(schemas.READING_FIELDS)
    text = F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
    return F.regexp_replace(text, _QUOTED_NONFINITE, '$1"$2":$3').cast("binary")
