"""A staging table whose schema is inferred from the records and evolves as the source changes.

Inference scans every value. A column gets the narrowest type that holds all its values losslessly, quoted or not, and
falls back to string. A new field adds a column that older files lack; the table is rewritten only if a type widens.
Fields beyond the column limit are stored as strings in the ``surplus_fields`` map.
"""

import re
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.types import DataType, MapType

from tablesync.functions.json_parsing import parse_json
from tablesync.functions.json_values import parse_rfc3339_timestamp
from tablesync.operators.changes import OP, TURN
from tablesync.operators.skew import repartition_small_scan
from tablesync.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    STRINGS,
    TIMESTAMP,
    schema_of,
)
from tablesync.session import SparkThreadPool
from tablesync.sources.feeds import (
    FEEDS,
    Feed,
    deduplicate_pages,
    is_successful_response,
    filter_new_pages,
)
from tablesync.sources.inputs import read_input
from tablesync.sources.records import (
    POSITION_COLUMNS,
    parse_text_records,
    parse_untyped_records,
)
from tablesync.storage.table import Table
from tablesync.storage.warehouse import Warehouse

# The most frequent fields become columns, up to this limit.
MAX_COLUMNS = 500
OVERFLOW_COLUMN = "surplus_fields"

# Ordered from narrowest to widest. A set of types is encoded as a bitmask over this list.
_CANDIDATE_TYPES = (BOOLEAN, BIGINT, DOUBLE, TIMESTAMP, STRINGS, STRING)
_STRING_MAP_TYPE = MapType(STRING, STRING)
_INTEGER_PATTERN = r"^-?(?:0|[1-9][0-9]*)\z"
_MAX_EXACT_DOUBLE_INT = 2**53
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class StagedColumn:
    """A source field, its column name, the bitmask of types compatible with all its values, and its first run date."""

    field: str
    name: str
    fits: int
    first_run_date: str

    @property
    def data_type(self) -> DataType:
        return next(
            dtype for bit, dtype in enumerate(_CANDIDATE_TYPES) if self.fits >> bit & 1
        )


class InferredStagingTable:
    """The staging table for one feed. Its inferred schema is recorded with each load."""

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self.feed = feed
        self._warehouse = warehouse
        reports = [
            version.report
            for version in self._open([]).history()
            if "columns" in version.report
        ]
        self.columns = (
            [StagedColumn(**column) for column in reports[-1]["columns"]]
            if reports
            else []
        )
        self.table = self._open(self.columns)

    def stage(self, pages: DataFrame) -> None:
        """Load the records of all pages not yet in the table, including late arrivals, as one version."""
        if self.table.exists():
            pages = filter_new_pages(pages, self.table.read())
        fields = _profile_fields(
            parse_untyped_records(
                repartition_small_scan(pages).filter(is_successful_response()),
                self.feed,
            ),
            self.columns,
        )
        if not fields:
            return

        columns = _widen_columns(self.columns, fields)
        source_fields = {column.name: column.field for column in columns}
        has_overflow = bool(
            {field.field for field in fields} - set(source_fields.values())
        )
        successful_pages = deduplicate_pages(pages).filter(is_successful_response())
        records = parse_text_records(
            successful_pages,
            self.feed,
            source_fields,
            OVERFLOW_COLUMN if has_overflow else None,
        )
        overflow = (
            OVERFLOW_COLUMN
            if has_overflow
            else lit(None).cast(_STRING_MAP_TYPE).alias(OVERFLOW_COLUMN)
        )
        rows = records.select(
            *POSITION_COLUMNS,
            overflow,
            *[_cast_from_text(column).alias(column.name) for column in columns],
        )
        column_metadata = [asdict(column) for column in columns]
        table = self._open(columns)
        if widened := [
            new
            for old, new in zip(self.columns, columns)
            if old.data_type != new.data_type
        ]:
            stored = self.table.read().withColumns(
                {column.name: _cast_to_widened_type(column) for column in widened}
            )
            table.replace(
                rows.unionByName(stored, allowMissingColumns=True),
                columns=column_metadata,
            )
        else:
            table.append(rows, columns=column_metadata)
        self.table, self.columns = table, columns

    def catalog(self) -> DataFrame:
        """Return one row per inferred column with its type, first run date and non-null row count."""

        def build_entry(column: StagedColumn) -> Column:
            metadata = (
                column.name,
                column.data_type.simpleString(),
                column.first_run_date,
            )
            return struct(*map(lit, metadata), count(column.name))

        schema = "array<struct<column_name: string, data_type: string, first_run_date: date, filled_rows: bigint>>"
        entries = array(*map(build_entry, self.columns)).cast(schema)
        stats = self.table.read().agg(
            count("*").alias("staged_rows"), entries.alias("entries")
        )
        return stats.select(
            lit(self.feed.name).alias("feed"), inline("entries"), "staged_rows"
        )

    def _open(self, columns: list[StagedColumn]) -> Table:
        inferred = {column.name: column.data_type for column in columns}
        schema = schema_of(
            run_date=DATE,
            page_no=BIGINT,
            record_pos=INT,
            **inferred,
            **{OVERFLOW_COLUMN: _STRING_MAP_TYPE},
        )
        return self._warehouse.side_table(f"staged_{self.feed.name}", schema)


def _compatible_types_mask(text: Column) -> Column:
    def mask(*types: DataType) -> int:
        return sum(
            1 << bit
            for bit, dtype in enumerate(_CANDIDATE_TYPES)
            if dtype in (*types, STRING)
        )

    integer = text.try_cast(BIGINT)
    integer_mask = (
        when(
            integer.between(-_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT),
            mask(BIGINT, DOUBLE),
        )
        .when(integer.isNotNull(), mask(BIGINT))
        .otherwise(mask())
    )
    is_string_array = schema_of_variant(try_parse_json(text)).isin(
        "ARRAY<STRING>", "ARRAY<VOID>"
    )
    return (
        when(text.isNull(), mask(*_CANDIDATE_TYPES))
        .when(text.isin("true", "false"), mask(BOOLEAN))
        .when(
            text.startswith("[") & text.endswith("]") & is_string_array, mask(STRINGS)
        )
        # Skip the remaining checks: numbers and timestamps start with "-" or a digit, which both sort before ":".
        .when(text >= ":", mask())
        .when(text.rlike(_INTEGER_PATTERN), integer_mask)
        .when(
            (text.try_cast(DOUBLE).cast(STRING) == text) & text.contains("."),
            mask(DOUBLE),
        )
        .when(parse_rfc3339_timestamp(text).isNotNull(), mask(TIMESTAMP))
        .otherwise(mask())
    )


def _profile_fields(
    records: DataFrame, existing_columns: list[StagedColumn]
) -> list[Row]:
    """Profile up to ``MAX_COLUMNS`` fields, existing columns first, plus one more to detect overflow."""
    values = records.select("run_date", explode("record").alias("field", "text"))
    fields = values.groupBy("field").agg(
        bit_and(_compatible_types_mask(col("text"))).alias("fits"),
        F.min("run_date").alias("first_run"),
        count("*").alias("records"),
    )
    is_new = ~col("field").isin([column.field for column in existing_columns])
    return fields.orderBy(is_new, desc("records"), "field").take(MAX_COLUMNS + 1)


def _widen_columns(
    existing_columns: list[StagedColumn], fields: list[Row]
) -> list[StagedColumn]:
    columns = {column.field: column for column in existing_columns}
    used_names = {
        *POSITION_COLUMNS,
        OP,
        TURN,
        OVERFLOW_COLUMN,
        *(column.name for column in existing_columns),
    }
    for field, type_mask, first_run, _ in fields:
        if field in columns:
            columns[field] = replace(
                columns[field], fits=columns[field].fits & type_mask
            )
        elif len(columns) < MAX_COLUMNS:
            name = re.sub(r"[^a-z0-9]", "_", field.lower())
            while not name or name in used_names:
                name += "_"
            used_names.add(name)
            columns[field] = StagedColumn(field, name, type_mask, first_run.isoformat())
    return list(columns.values())


def _cast_from_text(column: StagedColumn) -> Column:
    text = col(column.name)
    return (
        parse_json(text, "array<string>")
        if column.data_type == STRINGS
        else text.cast(column.data_type)
    )


def _cast_to_widened_type(column: StagedColumn) -> Column:
    """Cast a stored column to its widened type by round-tripping its values through JSON."""
    as_json = to_json(array(column.name), _JSON_TIMESTAMP_OPTIONS)
    return get(parse_json(as_json, f"array<{column.data_type.simpleString()}>"), 0)


def stage_with_inferred_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the landed records of both feeds with inferred schemas, and list the columns of the staging tables.

    The tables are ``staged_organizations`` and ``staged_memberships``. Reruns load only the new pages.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def stage_feed(feed: Feed) -> DataFrame:
        staging = InferredStagingTable(warehouse, feed)
        staging.stage(read_input(spark, data_dir, feed.pages_table))
        return staging.catalog()

    with SparkThreadPool(spark) as pool:
        return reduce(DataFrame.unionByName, pool.map(stage_feed, FEEDS))
