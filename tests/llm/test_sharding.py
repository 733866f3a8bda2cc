"""Tests that shards are balanced, positions are contiguous, and rebalancing moves little data."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit, octet_length

from tablesync.llm import queries
from tablesync.llm.sharding import (
    SlotLoads,
    SlotMapStore,
    measure_slots,
    with_shard_positions,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns
from tests.support import collect_dicts, read_rows, values


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "map"))


def shard_sizes(slot_map, loads):
    sizes = [0] * slot_map.shards
    for shard, size in zip(slot_map.shard_of_slot, loads.sizes):
        sizes[shard] += size
    return sizes


def assert_contiguous_positions(shard_positions):
    row_counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, position)
        for shard in sorted(row_counts)
        for position in range(row_counts[shard])
    ]


def test_sample_documents_are_sharded_evenly_without_python_udfs(
    spark, sample_dir, capsys
):
    sharded_df = queries.sharded_documents(spark, sample_dir)
    rows, sizes = collect_dicts(sharded_df), Counter()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        values(sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_contiguous_positions([(row["shard"], row["slot"]) for row in rows])
    for row in rows:
        sizes[row["shard"]] += row["size"]
    assert sorted(sizes) == list(range(24))
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    sharded_df.explain()
    assert not re.search(
        "Python|Arrow|ExistingRDD|SinglePartition", capsys.readouterr().out
    )


def test_rebalance_after_resize_or_skew_is_incremental_and_versioned(store):
    rng = random.Random(4)
    loads = SlotLoads([1] * 2_000, [rng.randrange(1, 100) for _ in range(2_000)])
    initial = store.rebalance(loads, 10)
    assert store.rebalance(loads, 10) == initial

    scaled_out = store.rebalance(loads, 11)
    scaled_in = store.rebalance(loads, 10)
    for before, after in ((initial, scaled_out), (scaled_out, scaled_in)):
        assert (
            sum(loads.sizes[slot] for slot in after.moved_since(before))
            < 1.1 * sum(loads.sizes) / 11
        )
    skewed_sizes = [
        size if shard else 2 * size
        for size, shard in zip(loads.sizes, scaled_in.shard_of_slot)
    ]
    skewed_loads = SlotLoads(loads.rows, skewed_sizes)
    rebalanced = store.rebalance(skewed_loads, 10)
    assert len(rebalanced.moved_since(scaled_in)) < 120

    for slot_map, slot_loads in (
        (initial, loads),
        (scaled_out, loads),
        (scaled_in, loads),
        (rebalanced, skewed_loads),
    ):
        assert max(shard_sizes(slot_map, slot_loads)) < 1.003 * min(
            shard_sizes(slot_map, slot_loads)
        )
    assert [store.version(version) for version in (1, 2, 3, 4)] == [
        initial,
        scaled_out,
        scaled_in,
        rebalanced,
    ]
    with pytest.raises(ValueError, match="2000 slots"):
        store.rebalance(SlotLoads([1], [1]), 10)


def test_assigns_all_edge_case_rows_and_isolates_oversized_document(
    spark, store, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + n, "copy") for n in range(60)),
        (None, "a"),
        (None, None),
    ]
    rows += 2 * [(5, "x")]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*rows, (999, "long " * 50_000)]),
        "shard",
        "slot",
        "position",
    )
    records_df = docs_df.withColumn("size", octet_length("text"))
    loads = measure_slots(records_df)
    slot_map = store.rebalance(loads, 4)
    assignments = values(
        with_shard_positions(records_df, slot_map, loads),
        "shard",
        "position",
        "doc_id",
        "slot",
        "size",
    )
    assert_contiguous_positions([row[:2] for row in assignments])
    assert (len(assignments), {row[3] for row in assignments}) == (
        len(rows) + 1,
        {"extra"},
    )
    assert [row[2] for row in assignments if row[0] == 0 and row[4]] == [999]

    write_shards(records_df, slot_map, str(tmp_path / "shards"))
    written = values(spark.read.parquet(str(tmp_path / "shards")), "shard", "doc_id")
    assert Counter(written) == Counter((row[0], row[2]) for row in assignments)


def test_heavily_duplicated_row_is_spread_across_all_shards(spark, tmp_path):
    docs_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'same' AS text"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    shard_positions = values(
        queries.sharded_documents(spark, str(tmp_path)), "shard", "slot"
    )
    assert_contiguous_positions(shard_positions)
    assert (
        len(shard_positions) == 90_000
        and max(position for _, position in shard_positions) < 1.01 * 90_000 / 24
    )


def test_empty_input_produces_balanced_slot_map(spark, store):
    records_df = make_documents_df(spark, []).withColumn("size", lit(1))
    loads = measure_slots(records_df, slots=12)
    slot_map = store.rebalance(loads, 3)
    assert Counter(slot_map.shard_of_slot) == {0: 4, 1: 4, 2: 4}
    assert with_shard_positions(records_df, slot_map, loads).collect() == []
