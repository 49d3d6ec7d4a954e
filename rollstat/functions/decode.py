"""Decode raw metric JSON text into typed columns with a reject reason.

A record is one JSON object whose top-level keys are among ``name``,
``timestamp``, ``fields`` and ``tags``.  Decoding uses Spark's variant type, so
the JSON type of each value is known: a numeric ``name`` is not a string, and
``"7.5"`` is a string holding a number.  Everything runs as built-in
expressions inside whole-stage code generation; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Top-level keys a metric record may carry.
RECORD_KEYS = ("name", "timestamp", "fields", "tags")

# Reject reasons, in the order they are tested: the first that applies wins.
REJECT_REASONS = ("malformed", "unknown_key", "missing_name", "missing_value", "non_finite")
MISSING_TIME = "missing_time"

# Characters that may surround a record: JSON white space (space, tab, CR, LF).
JSON_SPACE = " \t\r\n"

# A string "holds a number" when it is a plain decimal literal, optionally signed
# and with an exponent; NaN and infinities are spelled out and count as non-finite.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
NON_FINITE_PATTERN = r"^(?i)[+-]?(nan|inf|infinity)$"

# Epoch numbers below this are seconds; larger ones are milliseconds.
SECONDS_LIMIT = 100_000_000_000

# A full ISO-8601 date and time; a time without seconds; the end of one that names its offset from UTC.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}([.]\d+)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$"
NO_SECONDS = r"([Tt ]\d{2}:\d{2})(?!:)"
OFFSET_PATTERN = r"([Zz]|:\d{2}.*[+-]\d{2}(:?\d{2})?)$"

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

def _is_numeric(kind: Column) -> Column:
    return kind.rlike(_NUMERIC_VARIANT)


def _epoch_to_timestamp(number: Column) -> Column:
    """Epoch number (seconds below ``SECONDS_LIMIT``, else milliseconds) to a timestamp."""
    micros = F.when(number < F.lit(SECONDS_LIMIT), F.try_multiply(number, F.lit(1_000_000))) \
              .otherwise(F.try_multiply(number, F.lit(1_000)))
    return F.timestamp_micros(F.floor(micros).try_cast("bigint"))


def _instant(text: Column) -> Column:
    """A full ISO-8601 date and time as a timestamp, in UTC unless it names an offset; null for any other text."""
    zone = F.when(text.rlike(OFFSET_PATTERN), "").otherwise("Z")
    whole = F.concat(F.regexp_replace(text, NO_SECONDS, "$1:00"), zone)
    return F.when(text.rlike(INSTANT_PATTERN), whole.try_cast("timestamp"))


def _as_value(text: Column) -> Column:
    """The object ``{"v": text}``, null when the text is not fit to be a value."""
    return F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))


def decode_metrics(df: DataFrame, text_col: str) -> DataFrame:
    """Add decoded metric columns to ``df``.

    Added columns: ``name`` (STRING), ``event_time`` (TIMESTAMP),
    ``usage_average`` (DOUBLE), ``tags`` (MAP<STRING,STRING>) and ``reason``
    (null for an accepted record, else the first reject reason).  The decoded
    values are only meaningful where ``reason`` is null.

    ``event_time`` comes from ``timestamp``: numbers and strings holding numbers
    are epoch seconds (fraction kept) below ``SECONDS_LIMIT`` and epoch
    milliseconds above it; other strings are read as ISO-8601 instants; anything
    else is null.  The work is split over a few projections so that each parsed
    value is computed once per row.
    """
    trimmed = F.trim(F.col(text_col), F.lit(JSON_SPACE))
    obj = F.col("_obj")
    # The text is parsed once, wrapped in an array: the parser stops after the
    # first complete value, so "{...} x" or "{...}{...}" make the array invalid
    # and "{...},{...}" gives it a second element.  One object means exactly one
    # element that is an object.  Only a text with a brace before a bracket could
    # close the array itself; it must also be complete as the value of a key.
    wrapped = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit("]")))
    staged = df.withColumn("_arr", wrapped)
    staged = staged.withColumns({
        "_obj": F.try_variant_get("_arr", "$[0]", "map<string,variant>"),
        "_extra": F.try_variant_get("_arr", "$[1]", "variant").isNotNull(),
    })
    closes_array = trimmed.rlike(r"\}\s*\]")
    complete = obj.isNotNull() & ~F.col("_extra") & (~closes_array | _as_value(trimmed).isNotNull())
    unknown = F.size(F.array_except(F.map_keys(obj), F.array(*[F.lit(k) for k in RECORD_KEYS]))) > 0
    staged = staged.withColumns({
        "_complete": F.coalesce(complete, F.lit(False)),
        "_unknown": unknown,
        "_name_v": obj["name"],
        "_val_v": F.try_variant_get(obj["fields"], "$.usage_average", "variant"),
        "_ts_v": obj["timestamp"],
    })
    staged = staged.withColumns({
        "_name_kind": F.schema_of_variant("_name_v"),
        "_val_kind": F.schema_of_variant("_val_v"),
        "_val_text": F.trim(F.try_variant_get("_val_v", "$", "string")),
        "_ts_kind": F.schema_of_variant("_ts_v"),
        "_ts_text": F.trim(F.try_variant_get("_ts_v", "$", "string")),
    })
    val_is_str = F.col("_val_kind") == "STRING"
    ts_is_str = F.col("_ts_kind") == "STRING"
    staged = staged.withColumns({
        "name": F.when(F.col("_name_kind") == "STRING", F.try_variant_get("_name_v", "$", "string")),
        "usage_average": F.when(_is_numeric(F.col("_val_kind")), F.try_variant_get("_val_v", "$", "double"))
                          .when(val_is_str & F.col("_val_text").rlike(NUMBER_PATTERN),
                                F.col("_val_text").try_cast("double")),
        "_val_non_finite_text": F.coalesce(val_is_str & F.col("_val_text").rlike(NON_FINITE_PATTERN),
                                           F.lit(False)),
        "_ts_exact": F.when(_is_numeric(F.col("_ts_kind")), F.try_variant_get("_ts_v", "$", "decimal(38,6)"))
                      .when(ts_is_str & F.col("_ts_text").rlike(NUMBER_PATTERN),
                            F.col("_ts_text").try_cast("decimal(38,6)")),
        "_ts_iso": F.when(ts_is_str, _instant(F.col("_ts_text"))),
    })
    value = F.col("usage_average")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    reason = (F.when(~F.col("_complete"), F.lit("malformed"))
              .when(F.col("_unknown"), F.lit("unknown_key"))
              .when(F.col("name").isNull(), F.lit("missing_name"))
              .when(value.isNull() & ~F.col("_val_non_finite_text"), F.lit("missing_value"))
              .when(value.isNull() | ~finite, F.lit("non_finite")))
    decoded_fields = {
        "name": F.col("name"),
        "event_time": F.coalesce(_epoch_to_timestamp(F.col("_ts_exact")), F.col("_ts_iso")),
        "usage_average": F.col("usage_average"),
        "tags": F.try_variant_get(obj["tags"], "$", "map<string,string>"),
        "reason": reason,
    }
    # The decoded values leave through a one-row generator.  Filters on them
    # (``reason IS NULL``) then stay above it instead of being pushed down with
    # the decode expressions inlined, which would parse each record again for
    # every reference because filters get no common-subexpression elimination.
    kept = [c for c in df.columns if c not in decoded_fields]
    packed = F.array(F.struct(*[e.alias(n) for n, e in decoded_fields.items()]))
    decoded = staged.select(*kept, F.inline(packed))
    return decoded


def parse_generic(text: Column) -> Column:
    """Schemaless decode: the text as a variant value, null when it is not one complete JSON value.

    The parser stops after the first value, so the text must fit both in an
    array and in an object: nothing can follow a value in both.
    """
    trimmed = F.trim(text, F.lit(JSON_SPACE))
    in_array = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit("]")))
    return F.when(in_array.isNotNull() & _as_value(trimmed).isNotNull(), F.try_parse_json(trimmed))


def measurement(fields: Column, key: str = "usage_average") -> Column:
    """One measurement from a ``map<string, double>`` of fields; null when absent."""
    return F.try_element_at(fields, F.lit(key))
