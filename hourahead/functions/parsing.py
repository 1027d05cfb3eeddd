"""Strict parsers for JSON text and market export fields. Malformed input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourahead.functions.times import DAY, HOUR, MARKET_OFFSET, MINUTE
from hourahead.functions.values import finite_or_null
from hourahead.settings import MARKET_UTC_OFFSET_HOURS

# Market export field formats, e.g. 05.03.2025, 14:00 and 27.310,58.
_EXPORT_DATE = r"\d\d\.\d\d\.(?!0000)\d{4}"
_EXPORT_TIME = r"([01]\d|2[0-3]):[0-5]\d"
_EXPORT_AMOUNT = r"-?(\d++|\d{1,3}(\.\d{3})++)(,\d\d?)?"

# Archive timestamp format: 2025-03-05T14:00:00, then Z, an offset, or no suffix for market time.
_ARCHIVE_TIME = (
    r"(?!0000)\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)?"
)

# Prefix that identifies JSON strings; no other JSON value starts with this letter.
_STRING_PREFIX = "s"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)


def parse_json_object(text: str, schema: str, hash_source: str | None = None) -> Column:
    """Parse ``text`` into a struct of ``schema``, or null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array and must be followed immediately by a sentinel element derived from its hash. If
    ``text`` is expensive to evaluate, pass its input as ``hash_source`` to hash that instead.
    Declare fields as ``variant`` to accept any JSON type.
    """
    sentinel = f"string(xxhash64({hash_source or text}))"
    wrapped = f"""concat('{{"items":[', {text}, ',{{"_seal":"', {sentinel}, '"}}]}}')"""
    wrapper_schema = f"items array<struct<{schema}, _seal string>>, corrupt string"
    parsed = f"from_json({wrapped}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS})"
    is_valid = f"doc.corrupt is null and get(doc.items, 1)._seal = {sentinel}"
    return F.expr(
        f"transform(array({parsed}), doc -> if({is_valid}, doc.items[0], null))[0]"
    )


def parse_json_fields(text: str, *field_names: str) -> Column:
    """Like ``parse_json_object``, but return each field as text.

    Read the fields with ``field_as_string`` and ``field_as_number``. A variant can't hold an object
    with duplicate keys, and plain text doesn't distinguish 5 from "5", so every JSON string is
    prefixed with a marker before parsing. This doesn't affect whether the JSON is well-formed.
    """
    prefixed = rf"""regexp_replace({text}, r'"((?:[^"\\]++|\\.)*+"?)', '"{_STRING_PREFIX}$1')"""
    parsed = parse_json_object(
        prefixed,
        ", ".join(f"{_STRING_PREFIX}{name} string" for name in field_names),
        text,
    )
    return parsed.cast(
        f"struct<{', '.join(f'{name} string' for name in (*field_names, '_seal'))}>"
    )


def field_as_string(field: str) -> Column:
    """Return a ``parse_json_fields`` field if it is a JSON string, otherwise null."""
    return F.expr(
        f"if(startswith({field}, '{_STRING_PREFIX}'), substr({field}, 2), null)"
    )


def field_as_number(field: str) -> Column:
    """Return a ``parse_json_fields`` field if it is a finite JSON number, otherwise null."""
    return finite_or_null(f"try_cast({field} as double)")


def variant_as_integer(value: str) -> Column:
    """Return the variant's value if it is a JSON integer that fits in 32 bits, otherwise null."""
    return F.expr(
        f"if(schema_of_variant({value}) = 'BIGINT', try_cast({value} as int), null)"
    )


def variant_as_number(value: str) -> Column:
    """Return the variant's value if it is a finite JSON number. Strings and booleans give null."""
    is_number = F.expr(f"schema_of_variant({value}) not in ('STRING', 'BOOLEAN')")
    return F.when(is_number, finite_or_null(f"try_cast({value} as double)"))


def parse_archive_timestamp(text: str) -> Column:
    """Parse an archive record's timestamp, assuming market time if it has no time zone."""
    has_no_zone = f"length({text}) = length('yyyy-MM-ddTHH:mm:ss')"
    zone_suffix = f"if({has_no_zone}, '{MARKET_UTC_OFFSET_HOURS:+03d}:00', '')"
    return _if_matches(
        text, _ARCHIVE_TIME, f"try_cast({text} || {zone_suffix} as timestamp_ltz)"
    )


def parse_export_date(text: str) -> Column:
    iso_date = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))"
    return _if_matches(text, _EXPORT_DATE, f"try_cast({iso_date} as date)")


def parse_export_time(text: str) -> Column:
    """Parse a time of day into microseconds since midnight."""
    hours, minutes = (
        f"try_cast(substr({text}, {start}, 2) as bigint)" for start in (1, 4)
    )
    return _if_matches(text, _EXPORT_TIME, f"{hours} * {HOUR} + {minutes} * {MINUTE}")


def parse_export_amount(text: str) -> Column:
    """Parse an amount that uses dots as thousands separators and a decimal comma."""
    return _if_matches(
        text, _EXPORT_AMOUNT, f"try_cast(translate({text}, ',.', '.') as double)"
    )


def make_market_timestamp(date: str, time_of_day: str) -> Column:
    """Build a timestamp from a date and a time of day in market time."""
    return F.expr(
        f"timestamp_micros(unix_date({date}) * {DAY} + {time_of_day} - {MARKET_OFFSET})"
    )


def _if_matches(text: str, pattern: str, value: str) -> Column:
    return F.expr(rf"if({text} rlike r'\A{pattern}\z', {value}, null)")
