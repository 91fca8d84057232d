"""Column expressions for message payloads, event times and money.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.sources.schemas import struct_of

# ISO-8601 date-time accepted on the wire: date, 'T' or a space, time with an
# optional fraction of up to six digits, then an optional 'Z' or +HH:MM/-HH:MM.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"

_CORRUPT = "_corrupt_record"
# JSON as the standard has it: no single quotes, and NaN or Infinity is no number.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_text(payload: Column) -> Column:
    """Payload bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def decode_json_object(payload: Column, fields) -> Column:
    """Decode a binary JSON payload into a struct of ``fields``.

    The result has every field plus ``is_object``: true when the payload is
    valid UTF-8 holding one JSON object. Anything else (empty, truncated,
    ``null``, an array, a bare value or NaN, single quotes, a second object or
    other text behind the first, invalid UTF-8) gives nulls in all fields.
    Fields are taken by exact name; a double field is null unless the value
    is a JSON number. One JSON parse per message: only payloads that the first
    parse flags, or that go on behind their first closing brace, are parsed again.
    """
    parsed = _checked(payload, fields)
    return F.struct(*[parsed[name].alias(name) for name, _ in fields], parsed.isNotNull().alias("is_object"))


def with_json_object(df: DataFrame, payload: str, fields) -> DataFrame:
    """``df`` with the columns of :func:`decode_json_object` in place of its ``payload`` column.

    Filters and columns built on the result use the parsed values: no later
    step moves the JSON parse into its own expressions and repeats it there.
    """
    kept = [c for c in df.columns if c != payload]
    parsed = df.select(*kept, F.explode_outer(F.array(_checked(F.col(payload), fields))).alias("_parsed"))
    found = F.col("_parsed")
    return parsed.select(*kept, *[found[name].alias(name) for name, _ in fields], found.isNotNull().alias("is_object"))


def _checked(payload: Column, fields) -> Column:
    """The parsed struct of a payload that is one JSON object, else null."""
    text = payload.cast("string")
    schema = struct_of(fields).add(_CORRUPT, "string")
    ends = F.instr(text, "}") == F.length(text)
    # A text that itself closes the array put around it hides what is added behind it.
    listed = lambda more: F.json_array_length(F.concat(F.lit("["), text, F.lit(f"{more}]")))
    alone = (listed("") == 1) & (listed(",0") == 2)

    def keep_object(parsed: Column) -> Column:
        is_object = (
            payload.isNotNull()
            & parsed.isNotNull()
            & F.is_valid_utf8(text)
            & F.when(parsed[_CORRUPT].isNull(), F.lit(True)).otherwise(
                F.from_json(text, "map<string,string>", _STRICT).isNotNull()
            )
            & F.when(ends, F.lit(True)).otherwise(F.coalesce(alone, F.lit(False)))
        )
        return F.when(is_object, parsed)

    # As the argument of a function the parsed value is computed once, however often the checks name it.
    parsed = F.from_json(text, schema, {"columnNameOfCorruptRecord": _CORRUPT, **_STRICT})
    return F.transform(F.array(parsed), keep_object)[0]


def parse_instant(text: Column) -> Column:
    """UTC instant of an ISO-8601 date-time text; null when it does not parse.

    Text without a zone is read as UTC whatever the session clock. Never
    raises under ANSI mode.
    """
    # In a text of this form, only an offset has its sign six characters before the end.
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(zoned))


def to_cents(amount: Column) -> Column:
    """A double amount rounded half away from zero to cents as decimal(12,2).

    Spark converts the double through its shortest decimal text, so 5000.005
    becomes 5000.01 and 5000.004 becomes 5000.00. Null when it does not fit
    (or is NaN or infinite).
    """
    finite = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) < F.lit(float("inf")))
    return F.when(finite, amount.try_cast("decimal(12,2)"))


def window_start(ts: Column, minutes: int = 10) -> Column:
    """Start of the epoch-aligned tumbling window of ``minutes`` holding ``ts``."""
    size = minutes * 60 * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def period_start(ts: Column, hours: int = 6) -> Column:
    """Start of the six-hour period (00, 06, 12, 18 UTC) holding ``ts``."""
    return window_start(ts, hours * 60)
