"""Jaccard similarity self-join and near-duplicate removal for documents, based on word n-grams.

Exact duplicates are first collapsed to one representative. An LSH forest then groups potentially similar documents,
and only their texts are shuffled into tiles of bounded size, where exact similarity is computed. Tasks return counts
and minimum ids instead of pairs, and the dense core of a large near-duplicate group is linked without pairwise checks.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, sha2, struct, unhex

from tablesync.llm.links import propagate_to_duplicates, cluster_linked_items
from tablesync.llm.lsh_forest import LSHForest, find_candidate_groups
from tablesync.llm.shingles import MinHasher, shingle_hashes
from tablesync.llm.texts import limit_arrow_batch_size, temp_column_name, utf8_bytes
from tablesync.llm.verification import verify_candidate_links
from tablesync.operators.skew import split_by_keys, anti_join_keys
from tablesync.storage.folders import Scratch, materialize

DEFAULT_FOREST = LSHForest()


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    words_per_shingle: int = 5,
    forest: LSHForest = DEFAULT_FOREST,
    *,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, class_id, n_links)`` for each id.

    Two documents are linked if the Jaccard similarity of their shingle sets is greater than or equal to ``threshold``.
    Each cluster is a connected component, and ``class_id`` is its minimum id.

    Words are split on ASCII whitespace and are case-sensitive. Full texts of any length are compared using 64-bit
    shingle hashes. A text with too few words forms a single shingle; null texts and texts without words are never
    linked. Rows with a null id are dropped, and rows sharing an id count as one document, with one of their texts
    chosen deterministically. Other columns are ignored, and empty input returns an empty result. The result is
    written to the shared folder.
    """
    clusters = _cluster_documents(
        docs, threshold, words_per_shingle, forest, id_col, text
    )
    return clusters.selectExpr("id AS doc_id", "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    words_per_shingle: int = 5,
    forest: LSHForest = DEFAULT_FOREST,
    *,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unmodified row for the minimum id in each cluster found by :func:`cluster_by_jaccard`.

    Rows with a null id cannot be compared and are all kept. Null and empty texts are kept once per id.
    """
    clusters = _cluster_documents(
        docs, threshold, words_per_shingle, forest, id_col, text
    )
    duplicates = clusters.filter("id != class_id OR rows > 1")
    multi_row_representatives = clusters.filter("id = class_id AND rows > 1")
    unique_docs = anti_join_keys(
        docs, duplicates.select(col("id").alias(id_col)), id_col
    )
    if multi_row_representatives.isEmpty():
        return unique_docs
    key_col = temp_column_name()
    join_condition = (col(id_col) == col(key_col).id) & (
        _digest(text) == col(key_col).digest
    )
    matched_docs = docs.join(
        multi_row_representatives.select(struct("id", "digest").alias(key_col)),
        join_condition,
        "left_semi",
    )
    return unique_docs.union(matched_docs.dropDuplicates([id_col]))


def _cluster_documents(
    docs: DataFrame,
    threshold: float,
    words_per_shingle: int,
    forest: LSHForest,
    id_col: str,
    text: str,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), utf8_bytes(text).alias("text")
    ).filter("id IS NOT NULL")
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.keep(
            _compute_sketches(
                texts, words_per_shingle, MinHasher(forest.signature_length)
            )
        )
        duplicate_groups = sketches.filter("shingles > 0").groupBy(
            "digest", "shingles", "signature"
        )
        distinct_sketches = scratch.keep(
            duplicate_groups.agg(F.min("id").alias("id"), count("*").alias("copies"))
        )

        candidate_groups = scratch.keep(
            find_candidate_groups(distinct_sketches, forest, threshold, scratch)
        )
        candidates = _get_candidate_texts(candidate_groups, texts).join(
            distinct_sketches.select("id", "copies", "shingles"), "id"
        )
        clusters = cluster_linked_items(
            verify_candidate_links(
                candidate_groups, candidates, threshold, words_per_shingle, scratch
            ),
            scratch,
        )
        result = propagate_to_duplicates(
            sketches.select("id", "digest", "rows"),
            distinct_sketches,
            clusters,
            scratch,
        )
        return materialize(result, "text-classes")


def _digest(text: str) -> Column:
    return unhex(sha2(utf8_bytes(text), 256))


def _get_candidate_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the text used for each candidate id's sketch.

    The result may include a few false positives. All other texts are filtered out before the shuffle.
    """
    possible_matches, _ = split_by_keys(texts, candidates, "id")
    rows = texts.limit(0) if possible_matches is None else possible_matches
    return rows.groupBy("id").agg(max_by("text", _digest("text")).alias("text"))


def _compute_sketches(
    texts: DataFrame, words_per_shingle: int, hasher: MinHasher
) -> DataFrame:
    """Return each id's row count, along with the digest, shingle count and MinHash signature of its text."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_counts, signatures = [], []
            for content in batch["text"]:
                shingles = shingle_hashes(content.as_py(), words_per_shingle)
                shingle_counts.append(len(shingles))
                signatures.append(hasher.signature(shingles) if len(shingles) else b"")
            sketch_columns = {
                "shingles": pa.array(shingle_counts, pa.int64()),
                "signature": pa.array(signatures, pa.binary()),
            }
            yield pa.record_batch(
                {"id": batch["id"], "digest": batch["digest"], **sketch_columns}
            )

    hashed_texts = limit_arrow_batch_size(texts).withColumn("digest", _digest("text"))
    sketches = hashed_texts.mapInArrow(
        sketch_batches, "id bigint, digest binary, shingles bigint, signature binary"
    )
    selected_sketch = F.max(struct("digest", "shingles", "signature")).alias("sketch")
    return (
        sketches.groupBy("id")
        .agg(count("*").alias("rows"), selected_sketch)
        .select("id", "rows", "sketch.*")
    )
