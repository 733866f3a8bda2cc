"""Schema definitions for the stored and input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
STRINGS = ArrayType(STRING)
TIMESTAMP = TimestampType()


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def types_of(schema: StructType) -> dict[str, DataType]:
    """Map each column name to its data type."""
    return {field.name: field.dataType for field in schema}


ORGANIZATIONS = schema_of(
    id=BIGINT,
    name=STRING,
    domain_names=STRINGS,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    details=STRING,
    notes=STRING,
    group_id=BIGINT,
    shared_tickets=BOOLEAN,
    shared_comments=BOOLEAN,
    tags=STRINGS,
    external_id=STRING,
    url=STRING,
)

EXTRA_FIELDS = schema_of(id=BIGINT, nombre_atributo=STRING, valor_atributo=STRING)

MEMBERSHIPS = schema_of(
    id=BIGINT,
    user_id=BIGINT,
    organization_id=BIGINT,
    is_default=BOOLEAN,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    organization_name=STRING,
    view_tickets=BOOLEAN,
    url=STRING,
)

PAGES = schema_of(
    page_no=BIGINT,
    run_date=DATE,
    is_start=BOOLEAN,
    request_url=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

ORG_CHANGES = schema_of(
    record_no=BIGINT,
    run_date=DATE,
    fetched_at=TIMESTAMP,
    **types_of(ORGANIZATIONS),
    organization_fields=STRING
)

# Each row is a rejected record, or an entire rejected page if record_pos is null.
REJECTS = schema_of(
    run_date=DATE, page_no=BIGINT, record_pos=INT, reason=STRING, text=STRING
)

STORED_TABLES = {
    "organizations": ORGANIZATIONS,
    "org_extra_fields": EXTRA_FIELDS,
    "org_memberships": MEMBERSHIPS,
}

INPUT_TABLES = {
    **STORED_TABLES,
    "org_pages": PAGES,
    "membership_pages": PAGES,
    "org_pages_retried": PAGES,
    "membership_pages_retried": PAGES,
    "org_changes": ORG_CHANGES,
    "membership_snapshots": schema_of(
        record_no=BIGINT, snapshot_date=DATE, **types_of(MEMBERSHIPS)
    ),
    "membership_staging": schema_of(record_no=BIGINT, **types_of(MEMBERSHIPS)),
}
