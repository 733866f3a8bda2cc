"""Parse records from landed pages.

The parsers are shuffle-free projections that work on both batch and streaming DataFrames. Input pages must satisfy
:func:`~tablesync.sources.feeds.is_successful_response`. Duplicate pages produce duplicate records.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    map_filter,
    posexplode,
    schema_of_variant,
    when,
)

from tablesync import schemas
from tablesync.functions import json_values
from tablesync.functions.json_parsing import build_struct_type
from tablesync.sources.feeds import Feed, parse_record_array, record_fields

POSITION_COLUMNS = ("run_date", "page_no", "record_pos")

_TYPE_CONVERTERS = {
    schemas.STRING: json_values.as_text,
    schemas.BOOLEAN: json_values.as_boolean,
    schemas.TIMESTAMP: json_values.as_instant,
    schemas.STRINGS: json_values.as_text_list,
}


def parse_raw_records(
    pages: DataFrame, feed: Feed, columns: Collection[str] | None = None
) -> DataFrame:
    """Return one row per record with its source position, parsing only the fields for the requested ``columns``.

    ``record`` holds the raw values, and ``fields_sent`` is a bitmask of the schema columns whose source field is
    present, even if null. If requested in ``columns``, the feed's attributes object is returned as a JSON string column.
    """
    names = _schema_columns(feed, columns)
    fields = [feed.field_of(name) for name in names]
    if columns and feed.attributes_field in columns:
        records = _explode_with_attributes(pages, feed, fields)
    else:
        records = _explode_records(pages, record_fields(feed, fields))
    presence_bits = [
        f"if(record.`{feed.field_of(name)}` IS NULL, 0, {1 << feed.schema.names.index(name)})"
        for name in names
    ]
    return records.withColumn("fields_sent", expr(" | ".join(presence_bits)))


def parse_typed_records(
    pages: DataFrame, feed: Feed, columns: Collection[str] | None = None
) -> DataFrame:
    """Cast the output of :func:`parse_raw_records` to the feed's schema. Missing or mistyped fields become null.

    ``bad_timestamp`` flags records with a timestamp that is neither null nor valid ISO-8601.
    """
    converters = _TYPE_CONVERTERS | {schemas.BIGINT: feed.read_integer}
    typed_columns, bad_timestamp = {}, lit(False)
    for name in _schema_columns(feed, columns):
        data_type = feed.schema[name].dataType
        typed_columns[name] = converters[data_type](_raw_field(feed, name))
        if data_type == schemas.TIMESTAMP:
            bad_timestamp |= has_cast_error(feed, name)
    return (
        parse_raw_records(pages, feed, columns)
        .withColumns(typed_columns)
        .withColumn("bad_timestamp", bad_timestamp)
    )


def parse_untyped_records(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per record, with ``record`` as a string map of all fields, including those not in the schema."""
    return _explode_records(pages, parse_record_array(feed, "map<string, string>"))


def parse_text_records(
    pages: DataFrame,
    feed: Feed,
    columns: Mapping[str, str],
    extras_column: str | None = None,
) -> DataFrame:
    """Return one row per record with fields as strings. ``columns`` maps output columns to source fields.

    If ``extras_column`` is given, that column holds a map of all remaining fields.
    """
    # The cast renames by position, because fields that differ only in case are ambiguous by name.
    mapped = parse_record_array(
        feed, build_struct_type(list(columns.values()), "string")
    )
    mapped = mapped.cast(f"array<{build_struct_type(list(columns), 'string')}>")
    if not extras_column:
        return _explode_records(pages, mapped).select(*POSITION_COLUMNS, "record.*")
    zipped = arrays_zip(
        mapped.alias("named"),
        parse_record_array(feed, "map<string, string>").alias("fields"),
    )
    extra_fields = map_filter(
        "record.fields", lambda field, _: ~field.isin(*columns.values())
    )
    return _explode_records(pages, zipped).select(
        *POSITION_COLUMNS, extra_fields.alias(extras_column), "record.named.*"
    )


def get_missing_fields(feed: Feed, presence_mask: int) -> list[str]:
    """Return the source fields whose bit is not set in ``presence_mask``."""
    return [
        feed.field_of(name)
        for index, name in enumerate(feed.schema.names)
        if not presence_mask >> index & 1
    ]


def has_cast_error(feed: Feed, column: str) -> Column:
    """Check whether a non-null source value failed type conversion in the output of :func:`parse_typed_records`."""
    return isnull(column) & json_values.is_present(_raw_field(feed, column))


def pages_to_rejects(pages: DataFrame, reason: Column) -> DataFrame:
    """Convert entire pages to rows of the rejects schema."""
    null_position = lit(None).cast("int").alias("record_pos")
    return pages.select(
        "run_date",
        "page_no",
        null_position,
        reason.alias("reason"),
        col("body").alias("text"),
    )


def _explode_records(pages: DataFrame, record_array: Column) -> DataFrame:
    return pages.select(
        "run_date", "page_no", posexplode(record_array).alias("record_pos", "record")
    )


def _explode_with_attributes(
    pages: DataFrame, feed: Feed, fields: list[str]
) -> DataFrame:
    """Explode records, reading the attributes object as text because variants sort keys and drop trailing decimal zeros.

    As text, a string containing serialized JSON is indistinguishable from an object. Such strings only occur in pages
    with an escaped quote, so only those pages are reparsed to check the type.
    """
    name = feed.attributes_field
    has_escaped_quote = col("body").contains('\\"') | col("body").contains("\\u0022")
    variant_records = coalesce(
        when(has_escaped_quote, record_fields(feed, [name])), array()
    )
    raw_records = record_fields(feed, fields, text_field=name)
    exploded = _explode_records(
        pages, arrays_zip(raw_records.alias("fields"), variant_records.alias("variant"))
    )
    is_string = schema_of_variant(f"record.variant.{name}").eqNullSafe("STRING")
    attributes = when(~is_string, col(f"record.fields.{name}"))
    return exploded.select(
        *POSITION_COLUMNS,
        col("record.fields").dropFields(name).alias("record"),
        attributes.alias(name),
    )


def _schema_columns(feed: Feed, columns: Collection[str] | None) -> list[str]:
    return [name for name in feed.schema.names if columns is None or name in columns]


def _raw_field(feed: Feed, column: str) -> Column:
    return col("record")[feed.field_of(column)]
