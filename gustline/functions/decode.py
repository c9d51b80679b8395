"""Lenient decoding of reading messages.

A message body is UTF-8 JSON. Decoding is field by field: a field that is
missing or of the wrong JSON kind becomes null while the other fields keep
their values, and a body that is not one JSON object gives null everywhere.
The declared reading schema is always applied; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from gustline import schemas

# Largest magnitude of epoch seconds whose microsecond count fits in a long.
MAX_EPOCH_SECONDS = 9.223372036854e12

_CORRUPT = "_unparsed"


def payload_text(payload: Column) -> Column:
    """The message body as text; null for null or non-UTF-8 bytes.

    Casting invalid UTF-8 would silently substitute replacement characters
    and might still parse, so invalid bodies are rejected first.
    """
    return F.when(F.is_valid_utf8(payload), payload.cast("string"))


_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def _parse(text: Column, schema: T.StructType) -> Column:
    with_corrupt = T.StructType(
        list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())]
    )
    return F.from_json(text, with_corrupt, _JSON_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT})


def json_values(text: Column) -> Column:
    """A JSON object as a map from its own names to values that know their kind."""
    return F.from_json(text, T.MapType(T.StringType(), T.VariantType()), _JSON_OPTIONS)


def _is_string(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def _own_value(text: Column, field: str) -> Column:
    """The object's own ``field``, whatever nested objects hold under that name.

    This parses the object again, so use it only where the parsed value leaves
    the kind open.
    """
    return F.from_json(text, T.StructType([T.StructField(field, T.VariantType())]), _JSON_OPTIONS)[field]


_NUMBER = r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity"


def string_value(text: Column, v: Column, field: str, own: Column) -> Column:
    """Strings as is and numbers as their JSON text; objects, arrays and
    booleans are the wrong kind.

    Spark renders objects, arrays and booleans in a string field as their
    JSON text, and fractional numbers through a double (``10000000.0``
    becomes ``1.0E7``; integers keep their text). Values that look like either
    are rare; only for them is the kind of the field's ``own`` value looked up. A number's
    text is then the last number in the body under a name that matches ``field`` and with
    the parsed value.
    """
    suspect = v.startswith("{") | v.startswith("[") | v.isin("true", "false")
    # Most texts are told from numbers by how they begin.
    may_be_number = (v < ":") | v.startswith("NaN") | v.startswith("Infinity")
    looks_fractional = may_be_number & v.rlike(r'^"?(NaN|-?Infinity|-?[0-9]+\.[0-9]+(E-?[0-9]+)?)"?$')
    value = F.regexp_replace(v, '"', "").try_cast("double")
    tokens = F.regexp_extract_all(text, F.lit(r'"' + field + r'"\s*:\s*(' + _NUMBER + r')\s*[,}\]]'), F.lit(1))
    raw_number = F.try_element_at(F.filter(tokens, lambda t: t.try_cast("double") == value), F.lit(-1))
    # Each costly expression appears once, inside its branch, so it runs
    # only for the rows that reach that branch.
    return (
        F.when(~(suspect | looks_fractional), v)
        .when(_is_string(own), v)
        .when(looks_fractional, F.coalesce(raw_number, v))
    )


def _double_field(text: Column, parsed: Column, field: str) -> Column:
    """JSON numbers as doubles. Spark also accepts the strings "NaN" and
    "Infinity" for doubles; a string is the wrong kind."""
    v = parsed[field]
    nonfinite = F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    return F.when(~nonfinite, v).when(~_is_string(_own_value(text, field)), v)


def _fixed_fields(text: Column, parsed: Column, schema: T.StructType) -> list[Column]:
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            col = string_value(text, parsed[f.name], f.name, _own_value(text, f.name))
        elif isinstance(f.dataType, T.DoubleType):
            col = _double_field(text, parsed, f.name)
        else:
            col = parsed[f.name]
        cols.append(col.alias(f.name))
    return cols


def decode_reading(text: Column, schema: T.StructType = schemas.READING) -> Column:
    """Decode JSON text into a reading struct (as a single expression).

    Fields follow the declared schema. Missing fields and fields of the wrong
    kind are null; a body that is not a JSON object yields a struct whose
    fields are all null (a null body yields null). For whole frames prefer
    ``with_decoded``, which parses each body exactly once.
    """
    parsed = _parse(text, schema)
    return F.when(parsed.isNotNull(), F.struct(*_fixed_fields(text, parsed, schema)))


def json_texts(text: Column) -> Column:
    """A JSON object as a map from its names to the values' text; null for
    anything else. Bare NaN and infinities keep quotes in their text, strings
    have none."""
    return F.from_json(text, T.MapType(T.StringType(), T.StringType()), _JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object.

    The typed parse already proves this whenever it kept any value or found
    nothing to complain about; only bodies where every typed field came out
    null are parsed again, as a generic map, to tell an object of mistyped
    fields from a body that is no object at all.
    """
    parsed = _parse(text, schemas.READING)
    any_value = F.lit(False)
    for name in schemas.READING_FIELDS:
        any_value = any_value | parsed[name].isNotNull()
    clean = parsed[_CORRUPT].isNull()
    as_map = json_texts(text)
    return (
        F.when(text.isNull() | ~text.rlike(r"\S"), F.lit(False))
        .when(any_value | clean, F.lit(True))
        .otherwise(as_map.isNotNull())
    )


def event_time(seconds: Column) -> Column:
    """Epoch seconds (a double) as a timestamp, fractions kept to the nearest
    microsecond; null for null, NaN, infinite or out-of-range input."""
    ok = (~F.isnan(seconds)) & (F.abs(seconds) < F.lit(MAX_EPOCH_SECONDS))
    return F.when(ok, F.timestamp_micros(F.round(seconds * F.lit(1_000_000.0)).cast("long")))


_TEXT = "_payload_text"
_PARSED = "_parsed_reading"


def with_decoded(df: DataFrame, *keep: str, payload: str = "payload",
                 schema: T.StructType = schemas.READING) -> DataFrame:
    """``keep`` columns of ``df`` plus the reading fields decoded from
    ``payload`` and ``event_time``.

    The JSON parse is the dominant cost, so it runs exactly once per row: it
    is produced by a one-element ``inline`` generator, which Catalyst neither
    duplicates into every field expression nor into filters pushed down from
    above (filters on decoded fields stay above the generator). Works on
    batch and streaming frames.
    """
    text = payload_text(F.col(payload)).alias(_TEXT)
    staged = df.select(*keep, text)
    parsed = staged.select(
        *keep, _TEXT, F.inline(F.array(F.struct(_parse(F.col(_TEXT), schema).alias(_PARSED))))
    )
    p, t = F.col(_PARSED), F.col(_TEXT)
    fields = _fixed_fields(t, p, schema)
    out = parsed.select(*keep, *fields)
    if "timestamp" in schema.fieldNames():
        out = out.withColumn("event_time", event_time(F.col("timestamp")))
    return out
