"""Type conversions for JSON values.

Fields are parsed as ``variant``, which preserves the original JSON type. This distinguishes ``12.5`` from
``"12.5"`` and a missing field from a null one. Conversions never raise: an incompatible value becomes null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    is_variant_null,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    timestamp_micros,
    unix_micros,
    when,
)

from tablesync.functions.instants import MICROS_PER_DAY, MICROS_PER_SECOND

_MAX_BIGINT = 2**63 - 1

# ISO-8601 timestamp patterns: the common RFC 3339 form, which Spark casts directly; the extended and basic formats,
# which must not be mixed; and a pattern that captures the components of either format.
_RFC3339_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_EXTENDED_PATTERN = r"\d{4}-\d\d-\d\dT\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?"
_ISO_BASIC_PATTERN = r"\d{8}T\d\d(?:\d\d(?:\d\d(?:[.,]\d+)?)?)?"
_ISO8601_PATTERN = rf"^(?!0000)(?:{_ISO_EXTENDED_PATTERN}|{_ISO_BASIC_PATTERN})(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
_TIMESTAMP_PARTS_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)?:?(\d\d)?[.,]?(?<fraction>\d*)Z?(?<offset>.*)"


def is_present(value: Column) -> Column:
    """Check whether the field is present and not null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_text(value: Column) -> Column:
    """Return the unescaped value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_text_list(value: Column) -> Column:
    """Cast a JSON array of strings to ``array<string>``. Any other value becomes an empty array."""
    is_string_array = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return coalesce_to_empty_array(
        when(is_string_array, value.try_cast("array<string>"))
    )


def coalesce_to_empty_array(array_col: Column | str) -> Column:
    """Replace a null string array with an empty array."""
    return coalesce(array_col, array().cast("array<string>"))


def as_integer(value: Column) -> Column:
    """Cast a JSON integer or a string of digits to ``bigint``, returning null on overflow."""
    value_type = schema_of_variant(value)
    digits = regexp_extract(value.cast("string"), r"^[0-9]+\z", 0)
    return when(value_type == "BIGINT", value.try_cast("bigint")).when(
        value_type == "STRING", digits.try_cast("bigint")
    )


def as_lenient_integer(value: Column) -> Column:
    """Coerce a JSON value to ``bigint``, returning null on overflow.

    Numbers are truncated toward zero and booleans become 1 or 0. Digit strings may have a sign and surrounding
    whitespace.
    """
    value_type = schema_of_variant(value)
    number = value.try_cast("bigint")
    digits = regexp_extract(value.cast("string"), r"(?U)^\s*([+-]?[0-9]+)\s*\z", 1)
    return (
        when(~value_type.isin("STRING", "DOUBLE"), number).when(
            value_type == "STRING", digits.try_cast("bigint")
        )
        # No double equals the maximum bigint: the cast returns it only for 2**63, which is out of range.
        .when(number < _MAX_BIGINT, number)
    )


def as_instant(value: Column) -> Column:
    """Parse an ISO-8601 timestamp, using its offset if present and UTC otherwise.

    ``24:00`` is the start of the next day, and a leap second maps to the following second.
    """
    text = value.cast("string")
    reformatted = regexp_replace(
        regexp_extract(text, _ISO8601_PATTERN, 0),
        _TIMESTAMP_PARTS_PATTERN,
        "$1-$2-$3T$4:$5:$6.${fraction}0UTC${offset}",
    )
    normalized = regexp_replace(reformatted, r":(?=[:.])", ":00")

    def parse_rollover_micros(pattern: str, previous_second: str) -> Column:
        micros = unix_micros(
            regexp_replace(normalized, pattern, previous_second).try_cast("timestamp")
        )
        return micros + MICROS_PER_SECOND

    leap_micros = parse_rollover_micros(r":60\.", ":59.")
    return coalesce(
        parse_rfc3339_timestamp(text),
        normalized.try_cast("timestamp"),
        timestamp_micros(parse_rollover_micros(r"T24:00:00\.0+(?=UTC)", "T23:59:59.0")),
        timestamp_micros(
            when(
                pmod(leap_micros, lit(MICROS_PER_DAY)) < MICROS_PER_SECOND, leap_micros
            )
        ),
    )


def parse_rfc3339_timestamp(text: Column) -> Column:
    """Parse an RFC 3339 timestamp such as ``2025-03-30T06:11:48+05:30``."""
    return regexp_extract(text, _RFC3339_PATTERN, 0).try_cast("timestamp")
