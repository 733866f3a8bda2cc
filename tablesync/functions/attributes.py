"""Parse custom attributes from a free-form JSON object.

The warehouse stores attribute values in Python notation. No built-in Spark function reproduces its quoting, shortest
float representation and key order, so this one step runs in Python as an Arrow UDF.
"""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.types import MapType, StringType

from tablesync.functions.json_parsing import map_members


def attribute_kinds(json_object: Column) -> Column:
    """Map each top-level key to the JSON type of its last value: null, boolean, integer, decimal, string or nested."""

    def infer_type(text: Column, is_string: Column) -> Column:
        return (
            when(text.isNull(), "null")
            .when(is_string, "string")
            .when(text.isin("true", "false"), "boolean")
            .when(text.startswith("[") | text.startswith("{"), "nested")
            .when(text.rlike(r"^-?[0-9]+\z"), "integer")
            .otherwise("decimal")
        )

    return map_members(json_object, infer_type)


def attribute_values(json_object: Column | str) -> Column:
    """Map each top-level key to its value as text: ``None``, ``True``, ``1.5``, ``['p', 'q']`` or an unquoted string.

    Duplicate keys keep their last value, and non-object input yields an empty map. The helpers are nested so that they
    are pickled by value and executors do not need this package installed.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def to_string_array(texts: list[str]) -> pa.Array:
        try:
            return pa.array(texts, pa.string())
        except UnicodeEncodeError:
            # Replace unpaired surrogates with "?" to match Spark's JSON parser.
            return pa.array(
                [text.encode(errors="replace") for text in texts], pa.string()
            )

    def parse_attributes(texts: pa.Array) -> pa.Array:
        decode = json.JSONDecoder(parse_constant=reject_constant).decode
        keys, values, offsets = [], [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            try:
                parsed = text and decode(text)
            except (ValueError, RecursionError):
                parsed = None
            if isinstance(parsed, dict):
                keys.extend(parsed)
                values.extend(map(str, parsed.values()))
            offsets.append(len(keys))
        return pa.MapArray.from_arrays(
            pa.array(offsets, pa.int32()),
            to_string_array(keys),
            to_string_array(values),
        )

    # Marked non-deterministic only so that a filter on the result does not evaluate the UDF twice.
    return arrow_udf(
        parse_attributes, MapType(StringType(), StringType())
    ).asNondeterministic()(json_object)
