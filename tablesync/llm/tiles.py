"""Batched grouped map that processes many small groups per call without splitting any group."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablesync.llm.texts import release_memory
from tablesync.operators.skew import get_shuffle_partitions

# Takes a table and an offsets array: the start index of each tile, followed by the total row count.
TileFunction = Callable[[pa.Table, np.ndarray], pa.Table]


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tile_fn: TileFunction,
    schema: str,
) -> DataFrame:
    """Apply ``tile_fn`` to batches of tiles: groups of rows with the same integer ``keys``, sorted by ``order_by``.

    Tile size must be bounded. Unlike ``applyInArrow``, this avoids a Python round trip per group, which is expensive
    with millions of tiny groups.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            key_values = np.column_stack([table[key].to_numpy() for key in keys])
            offsets = np.append(
                0, 1 + np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1))
            )
            pending_batches = table.slice(offsets[-1]).to_batches()
            if len(offsets) > 1:
                yield from tile_fn(
                    table.slice(0, offsets[-1]), offsets
                ).combine_chunks().to_batches()
        if pending_batches:
            table = pa.Table.from_batches(pending_batches)
            yield from tile_fn(
                table, np.array([0, len(table)])
            ).combine_chunks().to_batches()
        release_memory()

    return (
        df.repartition(get_shuffle_partitions(df), *keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )
