"""Size-balanced sharding over a fixed set of virtual slots, using only DataFrame operations.

Each record's key hashes to one of thousands of slots, and that assignment never changes. A small versioned map assigns
slots to shards. Rebalancing or changing the shard count only updates the map, so only records in reassigned slots move.
"""

import json
from bisect import bisect_left, insort
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tablesync.llm.literals import table_literal
from tablesync.llm.texts import temp_column_name
from tablesync.operators.skew import find_hot_keys
from tablesync.storage.folders import Folder, materialize

VIRTUAL_SLOTS = 8_192


@dataclass(frozen=True)
class SlotLoads:
    """Row count and size in bytes of each virtual slot."""

    rows: list[int]
    sizes: list[int]


@dataclass(frozen=True)
class SlotMap:
    """A versioned assignment of virtual slots to shards 0 through ``shards - 1``."""

    version: int
    shards: int
    shard_of_slot: list[int]

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots whose shard assignment differs from ``previous``."""
        return [
            slot
            for slot, shard in enumerate(self.shard_of_slot)
            if shard != previous.shard_of_slot[slot]
        ]


class SlotMapStore:
    """Stores each slot map version as a small, immutable file under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def version(self, number: int) -> SlotMap:
        """Load the given version of the slot map. Version numbers start at 1."""
        return SlotMap(**json.loads(self._folder.read_text(_file_name(number))))

    def latest(self) -> SlotMap | None:
        """Load the latest slot map, or return None if the store is empty."""
        num_versions = len(self._folder.names("slots-*.json"))
        return self.version(num_versions) if num_versions else None

    def rebalance(
        self, loads: SlotLoads, num_shards: int, tolerance: float = 0.002
    ) -> SlotMap:
        """Rebalance the latest map for the given loads and shard count, saving a new version if it changed.

        Slots are reassigned until the largest and smallest shards differ by at most ``tolerance`` times the mean shard
        size, or until no single move reduces the imbalance.
        """
        if num_shards < 1:
            raise ValueError("there must be at least one shard")
        latest = self.latest() or SlotMap(0, 0, [num_shards] * len(loads.sizes))
        if len(latest.shard_of_slot) != len(loads.sizes):
            raise ValueError(
                f"the stored map has {len(latest.shard_of_slot)} slots, and that number is fixed"
            )
        assignments = _rebalance_slots(
            latest.shard_of_slot, loads.sizes, num_shards, tolerance
        )
        if (num_shards, assignments) == (latest.shards, latest.shard_of_slot):
            return latest
        new_map = SlotMap(latest.version + 1, num_shards, assignments)
        self._folder.create_text(
            _file_name(new_map.version), json.dumps(asdict(new_map))
        )
        return new_map


def with_slot_keys(records: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add a ``slot_key`` column for sharding on a non-unique ``key``, and materialize the result to the shared folder.

    The slot key is a hash of ``key``, so slot assignments are stable across runs. Only rows with a hot or null key
    are salted with their input position, since they would otherwise overload a single slot.
    """
    # Any key outside the top VIRTUAL_SLOTS has fewer rows than an average slot.
    hot_keys = [
        row[0]
        for row in find_hot_keys(records, key)
        .orderBy(desc("count"))
        .take(VIRTUAL_SLOTS)
    ]
    salt = when(col(key).isin(hot_keys) | isnull(key), monotonically_increasing_id())
    return materialize(records.withColumn("slot_key", xxhash64(key, salt)), "records")


def virtual_slot(key: str, slots: int) -> Column:
    """Hash ``key`` to a virtual slot. Equal keys, including nulls, map to the same slot."""
    return pmod(xxhash64(key), lit(slots)).cast("int")


def measure_slots(
    records: DataFrame,
    key: str = "doc_id",
    size: str = "size",
    slots: int = VIRTUAL_SLOTS,
) -> SlotLoads:
    """Aggregate row counts and bytes per slot, treating null sizes as 0. Each task shuffles at most one row per slot."""
    slot_stats = records.groupBy(virtual_slot(key, slots).alias("slot")).agg(
        count("*"), F.sum(size)
    )
    loads = SlotLoads([0] * slots, [0] * slots)
    for slot, row_count, total_bytes in slot_stats.collect():
        loads.rows[slot], loads.sizes[slot] = row_count, total_bytes or 0
    return loads


def assign_shards(
    records: DataFrame, slot_map: SlotMap, key: str = "doc_id"
) -> DataFrame:
    """Add or replace the ``shard`` column using a slot map lookup, without a shuffle.

    Rows with duplicate or null keys are preserved and share a shard; see :func:`with_slot_keys` if they may cause skew.
    Only the key is hashed, so null, duplicate or very long texts and skewed sources have no effect. Empty input
    produces empty output.
    """
    shard_of_slot = table_literal(slot_map.shard_of_slot, "array<int>")
    return records.withColumn(
        "shard", shard_of_slot[virtual_slot(key, len(slot_map.shard_of_slot))]
    )


def with_shard_positions(
    records: DataFrame, slot_map: SlotMap, loads: SlotLoads, key: str = "doc_id"
) -> DataFrame:
    """Apply :func:`assign_shards` and add a contiguous, zero-based ``position`` within each shard.

    ``loads`` must be measured on the same records. It provides each slot's start offset, so rows only need to be sorted
    by key within their slot. Rows with duplicate keys get consecutive positions, ordered by a hash of the row.
    """
    slot_offsets = []
    shard_row_counts = [0] * slot_map.shards
    for shard, row_count in zip(slot_map.shard_of_slot, loads.rows, strict=True):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += row_count
    slot = virtual_slot(key, len(slot_offsets))
    row_hash_col = temp_column_name()
    index_in_slot = (
        row_number().over(Window.partitionBy(slot).orderBy(key, row_hash_col)) - 1
    )
    return (
        assign_shards(records, slot_map, key)
        .withColumn(row_hash_col, xxhash64(struct("*").cast("string")))
        .withColumn(
            "position",
            table_literal(slot_offsets, "array<bigint>")[slot] + index_in_slot,
        )
        .drop(row_hash_col)
    )


def write_shards(
    records: DataFrame, slot_map: SlotMap, path: str, key: str = "doc_id"
) -> None:
    """Write records to a new path as Parquet, partitioned by ``shard``. Large shards are split across tasks."""
    assign_shards(records, slot_map, key).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _rebalance_slots(
    shard_of_slot: list[int], sizes: list[int], num_shards: int, tolerance: float
) -> list[int]:
    """Assign slots without a valid shard to the least-loaded shard, largest first, then rebalance with few moves."""
    shard_entries = [[] for _ in range(num_shards)]
    shard_sizes = [0] * num_shards

    def assign_slot(entry: tuple[int, int], shard: int) -> None:
        insort(shard_entries[shard], entry)
        shard_sizes[shard] += entry[0]

    def move_one_slot(max_gap: float) -> bool:
        target, *sources = sorted(range(num_shards), key=shard_sizes.__getitem__)
        for source in reversed(sources):
            gap = shard_sizes[source] - shard_sizes[target]
            pivot = bisect_left(shard_entries[source], (gap / 2,))
            candidates = [
                entry
                for entry in shard_entries[source][max(pivot - 1, 0) : pivot + 1]
                if 0 < entry[0] < gap
            ]
            if gap > max_gap and candidates:
                entry = min(candidates, key=lambda entry: abs(entry[0] - gap / 2))
                shard_entries[source].remove(entry)
                shard_sizes[source] -= entry[0]
                assign_slot(entry, target)
                return True
        return False

    entries = sorted(zip(sizes, range(len(sizes))), reverse=True)
    for size, slot in entries:
        if shard_of_slot[slot] < num_shards:
            assign_slot((size, slot), shard_of_slot[slot])
    for size, slot in entries:
        if shard_of_slot[slot] >= num_shards:
            # Assign empty slots round-robin so that future records are distributed evenly.
            assign_slot(
                (size, slot),
                shard_sizes.index(min(shard_sizes)) if size else slot % num_shards,
            )
    while move_one_slot(tolerance * sum(shard_sizes) / num_shards):
        pass
    assignments = {
        slot: shard for shard, slots in enumerate(shard_entries) for _, slot in slots
    }
    return [assignments[slot] for slot in range(len(sizes))]


def _file_name(version: int) -> str:
    return f"slots-{version:06d}.json"
