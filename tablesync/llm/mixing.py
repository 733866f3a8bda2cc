"""Mix sources to target weights by hash-based sampling, using only DataFrame operations and no document sort.

Each document's sample hash is derived from its id. A source is repeated for as many full epochs as fit in its target,
and documents with a hash below a threshold are included once more. The threshold comes from a histogram of sizes
bucketed by the hash's leading bits, and only the bucket that crosses the target is refined with further bits. Hashes
are deterministic, so samples are nested: the sample for a smaller budget is a subset of the sample for a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tablesync.llm.texts import temp_column_name
from tablesync.storage.folders import Scratch, materialize

SAMPLE_HASH_BITS = 60
BITS_PER_HISTOGRAM = 12


def measure_documents(
    docs: DataFrame, size: Column, id_col: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Materialize ``(doc_id, source, size)`` to shared storage so planning never scans text. Null sizes become 0."""
    doc_size = coalesce(size.cast("bigint"), lit(0)).alias("size")
    return materialize(
        docs.select(col(id_col).alias("doc_id"), col(source).alias("source"), doc_size),
        "sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    index = (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % len(
        weights
    )
    return (
        sizes.select("source")
        .distinct()
        .withColumn("weight", lit([float(weight) for weight in weights])[index])
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """``(source, source_size, target)``: ``budget_share`` times all sizes, shared out by ``weights (source, weight)``.

    No target exceeds ``max_epochs`` times its source's size; the excess goes to the other sources, again by weight.
    Null is a source like any other, and one without a positive weight gets nothing. The windows see a row per source.
    """
    combined = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    weight = when(F.max("weight") > 0, F.max("weight").cast("double")).alias("weight")
    sources = (
        combined.groupBy("source")
        .agg(F.sum("size").alias("source_size"), weight)
        .dropna(subset="source_size")
    )
    cap = col("source_size") * float(max_epochs)

    # Water-filling: sources reach their caps in order of cap / weight. For each source, compute the size per unit of
    # weight assuming all preceding sources are capped. The maximum of these is the actual allocation level.
    fill_order = Window.orderBy(asc_nulls_last(cap / col("weight")), "source")
    all_rows = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    budget_left = budget_share * F.sum("source_size").over(all_rows) - coalesce(
        F.sum(cap).over(preceding), lit(0)
    )
    weight_left = F.sum("weight").over(all_rows) - coalesce(
        F.sum("weight").over(preceding), lit(0)
    )
    levels = sources.withColumn(
        "level", when(isnotnull("weight"), try_divide(budget_left, weight_left))
    )
    allocation = coalesce(F.max("level").over(all_rows) * col("weight"), lit(0.0))
    return levels.select(
        "source", "source_size", least(cap, allocation).alias("target")
    )


def plan_mix(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add the number of full ``epochs``, the hash ``threshold`` for one extra copy, and the ``seed`` to ``targets``.

    Documents are never split. The boundary document is included if that brings the total closer to the target, so
    each source is within half a document of its target. Rows with the same id, including null, count as one document.
    The plan is materialized to shared storage so that Spark has size statistics when joining it to the corpus.
    """
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    shortfall = col("target") - epochs * col("source_size")
    initial_cols = {
        "epochs": epochs,
        "threshold": lit(0).cast("bigint"),
        "seed": lit(seed),
        "missing": shortfall,
    }
    hashes = sizes.filter("size > 0").select(
        col("source").alias("of"),
        "size",
        _sample_hash(lit(seed), "doc_id").alias("lot"),
    )
    with Scratch(sizes.sparkSession) as scratch:
        plan, num_pending = scratch.keep_and_count(
            targets.withColumns(initial_cols), col("missing") > 0
        )
        for shift in range(
            SAMPLE_HASH_BITS - BITS_PER_HISTOGRAM, -1, -BITS_PER_HISTOGRAM
        ):
            if num_pending:
                plan, num_pending = scratch.keep_and_count(
                    _refine_boundary_buckets(plan, hashes, shift), col("missing") > 0
                )
        return materialize(plan.drop("missing"), "mix-plan")


def with_copy_counts(
    docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, along with its source's ``source_size`` and ``target``.

    Existing columns with these names are overwritten. Duplicate rows get the same count, empty texts are sampled like
    any other, and sources missing from the plan get 0 copies. Empty input produces an empty plan and an empty result.
    """
    joined, plan_col, copies = _join_plan(docs, plan, id_col, source)
    source_cols = {
        column: col(plan_col)[column] for column in ("source_size", "target")
    }
    return joined.withColumns({"copies": copies, **source_cols}).drop(plan_col)


def apply_mix(
    docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged according to its count from :func:`with_copy_counts`."""
    joined, temp_col, copies = _join_plan(docs, plan, id_col, source)
    return joined.withColumn(
        temp_col, explode(array_repeat(lit(0), copies.cast("int")))
    ).drop(temp_col)


def _sample_hash(seed: Column, id_col: str) -> Column:
    return shiftrightunsigned(xxhash64(seed, id_col), 64 - SAMPLE_HASH_BITS)


def _refine_boundary_buckets(
    plan: DataFrame, hashes: DataFrame, shift: int
) -> DataFrame:
    """Split each source's boundary bucket into buckets of width ``2 ** shift`` and pick the one crossing the target."""
    bucket_start = shiftleft(shiftright("lot", shift), shift).alias("start")
    in_boundary = (col("lot") - col("threshold")).between(
        0, (1 << shift + BITS_PER_HISTOGRAM) - 1
    )
    histogram = (
        hashes.join(
            plan.filter("missing > 0"),
            col("of").eqNullSafe(col("source")) & in_boundary,
        )
        .groupBy("of", "missing", bucket_start)
        .agg(
            F.sum("size").alias("size"),
            (F.min("lot") == F.max("lot")).alias("is_one_document"),
        )
    )
    size_before = F.sum("size").over(Window.partitionBy("of").orderBy("start")) - col(
        "size"
    )
    boundary_buckets = histogram.withColumn(
        "rest", col("missing") - size_before
    ).filter("rest > 0 AND rest <= size")
    is_included = col("is_one_document") & (2 * col("rest") >= col("size"))
    updated_cols = {
        "threshold": coalesce(
            col("start") + when(is_included, 1 << shift).otherwise(0), "threshold"
        ),
        "missing": when(~col("is_one_document"), col("rest")).otherwise(0.0),
    }
    joined = plan.join(
        boundary_buckets.drop("missing"), col("of").eqNullSafe(col("source")), "left"
    )
    return joined.withColumns(updated_cols).select(*plan.columns)


def _join_plan(
    docs: DataFrame, plan: DataFrame, id_col: str, source: str
) -> tuple[DataFrame, str, Column]:
    """Join the plan to ``docs``. Spark broadcasts it if small enough, and otherwise splits skewed partitions."""
    plan_col = temp_column_name()
    source_plan = col(plan_col)
    joined = docs.join(
        plan.select(struct("*").alias(plan_col)),
        col(source).eqNullSafe(source_plan.source),
        "left",
    )
    copies = source_plan.epochs + (
        _sample_hash(source_plan.seed, id_col) < source_plan.threshold
    ).cast("int")
    return joined, plan_col, coalesce(copies, lit(0))
