"""Helpers for embedding lookup tables in a query plan and binding intermediate values in column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, from_json, lit


def table_literal(value: list | dict, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas.

    The value is bound as the initial accumulator of an aggregate over an empty array. Indexing a transformed array
    would also work, but Spark would then recompute the data type of the whole body for every row.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))
