"""Recovery of reading values that strict decoding loses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from gustline import schemas
from gustline.functions.coordinates import parse_number
from gustline.functions.decode import event_time, json_texts, json_values, payload_text, string_value, with_decoded

# Epoch milliseconds, taken for seconds, lie in this range.
MILLISECONDS = (1e11, 1e14)


def _under(name: str, values: Column) -> Column:
    """What stands under a field's exact name or, without that, under the only
    name that equals it but for ASCII case."""
    names = F.array_distinct(F.filter(F.map_keys("texts"), lambda k: F.lower(k) == name))
    only = F.when(F.size(names) == 1, F.get(names, 0))
    return F.try_element_at(values, F.when(F.map_contains_key("texts", name), F.lit(name)).otherwise(only))


def _number(text: Column) -> Column:
    """A number, or a string that is a decimal number."""
    bare = F.when(text.isin('"NaN"', '"Infinity"', '"-Infinity"'), F.regexp_replace(text, '"', "").try_cast("double"))
    return F.coalesce(parse_number(text), bare)


def _repaired(field: T.StructField) -> Column:
    text = _under(field.name, F.col("texts"))
    if isinstance(field.dataType, T.StringType):
        return string_value(F.col("body"), text, f"(?i:{field.name})", _under(field.name, json_values(F.col("body"))))
    number = _number(text)
    if isinstance(field.dataType, T.IntegerType):
        whole = F.when(~F.isnan(number), number)
        return F.when(F.abs(whole) < 2.0**31, whole.cast("int"))
    return number


def with_repairs(messages: DataFrame, *keep: str) -> DataFrame:
    """Every message decoded, with what can be repaired: misspelled field names
    (other case), numbers sent as text, fractional humidity and times in
    milliseconds.

    Returns the columns ``keep``, the six fields and the event time after repair,
    and in ``repaired`` the names of the fields that differ from strict decoding.
    Only messages that strict decoding leaves with a gap or an implausible time
    are parsed again.
    """
    names = schemas.READING_FIELDS
    low, high = MILLISECONDS
    doubtful = F.coalesce(F.col("timestamp").between(low, high), F.lit(False))
    for name in names:
        doubtful = doubtful | F.col(name).isNull()
    strict = with_decoded(messages, *dict.fromkeys([*keep, "payload"]))
    body = payload_text(F.col("payload"))
    texts = F.when(doubtful & body.rlike(r"\S"), json_texts(body))
    parsed = strict.select(*keep, *names, body.alias("body"), F.inline(F.array(F.struct(texts.alias("texts")))))
    again = F.col("texts").isNotNull()
    fixed = parsed.select(
        *keep,
        F.struct(*names).alias("strict"),
        again.alias("again"),
        *[F.coalesce(F.col(f.name), F.when(again, _repaired(f))).alias(f.name) for f in schemas.READING.fields],
    )
    milliseconds = F.col("again") & (F.col("timestamp") >= low) & (F.col("timestamp") < high)
    fixed = fixed.withColumn("timestamp", F.when(milliseconds, F.col("timestamp") / 1000).otherwise(F.col("timestamp")))
    differing = F.filter(F.array(*[F.when(~F.col(n).eqNullSafe(F.col(f"strict.{n}")), n) for n in sorted(names)]), lambda n: n.isNotNull())
    return fixed.select(*keep, *names, event_time(F.col("timestamp")).alias("event_time"), differing.alias("repaired"))


def repaired_readings(messages: DataFrame) -> DataFrame:
    """The messages that repairs change (see ``with_repairs``)."""
    return with_repairs(messages, "msg_offset").where(F.size("repaired") > 0)
