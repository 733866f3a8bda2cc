"""Queries that run the operators over a data directory's full ``documents``, ``labels`` and ``embeddings`` tables.

Each query takes ``(spark, data_dir)``. Classifiers exclude one fold of ids from training and flag it as ``held_out``,
so accuracy can be evaluated from the output. Tokenizer files are loaded from ``$TOKENIZER_DIR`` by default.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, sha2

from tablesync.llm import byte_bpe, mixing, neighbours, sharding
from tablesync.llm.embedding_dedup import find_near_duplicate_vectors
from tablesync.llm.jaccard_join import cluster_by_jaccard
from tablesync.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_language,
)
from tablesync.llm.quality import fit_quality_network, score_quality
from tablesync.llm.texts import utf8_bytes, word_count
from tablesync.llm.token_counts import WordBpe, count_prefix_tokens
from tablesync.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tablesync.llm.training import in_fold
from tablesync.operators.skew import repartition_small_scan
from tablesync.sources.inputs import input_path
from tablesync.storage.folders import new_work_path

# The held-out fold of each classifier, as (number of folds, fold index).
Fold = tuple[int, int]
LANGUAGE_FOLD = (3, 1)
TOXICITY_FOLD = (3, 1)
QUALITY_FOLD = (4, 2)
DECISION_THRESHOLD = 0.7

QUERY_EVERY, NEIGHBOURS = 50, 5
SHARDS, RECORD_HEADER_BYTES = 24, 8
CONTEXT_TOKENS = 2_048
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, table_name))


def language_filters(spark: SparkSession, data_dir: str) -> LanguageFilters:
    """Fit the language filters on ``documents.lang``, excluding the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    return fit_language_filters(docs, docs.filter(~in_fold("doc_id", *LANGUAGE_FOLD)))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on ``labels.toxic``, excluding the held-out fold."""
    return fit_toxicity_model(
        *_read_training_data(spark, data_dir, "toxic", TOXICITY_FOLD)
    )


def byte_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.ByteVocabulary:
    """Load the byte-level BPE vocabulary used to encode the corpus."""
    return byte_bpe.ByteVocabulary.from_rank_file(
        _tokenizer_path(tokenizer_dir, BYTE_BPE_FILE)
    )


def plan_word_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-document word counts and the mixing plan for the configured source weights and budget."""
    sizes = mixing.measure_documents(docs, word_count("text"))
    targets = mixing.compute_source_targets(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        BUDGET_SHARE,
        MAX_EPOCHS,
    )
    return sizes, mixing.plan_mix(sizes, targets)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each embedding whose id is divisible by 50, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, NEIGHBOURS)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(_read_repartitioned_texts(spark, data_dir))


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = byte_vocabulary(tokenizer_dir)
    round_trip = byte_bpe.decode(
        byte_bpe.encode(_read_repartitioned_texts(spark, data_dir), vocabulary),
        vocabulary,
    )
    return round_trip.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size. ``slot`` is a document's position within its shard.

    Reusing ``map_dir`` from a previous call updates the existing slot map, so most documents stay in the same shard.
    """
    size = length(utf8_bytes("text")).cast("bigint") + RECORD_HEADER_BYTES
    checksum = crc32(utf8_bytes("text"))
    records = _read_texts(spark, data_dir).select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    keyed = sharding.with_slot_keys(records)
    slot_loads = sharding.measure_slots(keyed, "slot_key")
    slot_map = sharding.SlotMapStore(
        spark, map_dir or new_work_path(spark, "slot-map")
    ).rebalance(slot_loads, SHARDS)
    return sharding.with_shard_positions(
        keyed, slot_map, slot_loads, "slot_key"
    ).selectExpr(
        *records.columns,
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 2,048-token context window."""
    bpe = WordBpe.from_file(_tokenizer_path(tokenizer_dir, WORD_BPE_FILE))
    return count_prefix_tokens(_read_repartitioned_texts(spark, data_dir), bpe).select(
        "doc_id",
        length(utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a 150% word budget, source weights 5, 2, 1 and at most 2 epochs."""
    mix = mixing.with_copy_counts(
        *plan_word_mix(read_table(spark, data_dir, "documents"))
    )
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its score."""
    predictions = identify_language(
        _read_repartitioned_texts(spark, data_dir), language_filters(spark, data_dir)
    )
    return predictions.select(
        "doc_id", _is_held_out(LANGUAGE_FOLD), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label at a threshold of 0.7."""
    return _select_predictions(
        score_toxicity(
            _read_repartitioned_texts(spark, data_dir), toxicity_model(spark, data_dir)
        ),
        TOXICITY_FOLD,
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and predicted label at a threshold of 0.7."""
    network = fit_quality_network(
        *_read_training_data(spark, data_dir, "quality", QUALITY_FOLD)
    )
    return _select_predictions(
        score_quality(_read_repartitioned_texts(spark, data_dir), network), QUALITY_FOLD
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate links, components and keep flags, using a cosine threshold of 0.98 within each label."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_repartitioned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(_read_texts(spark, data_dir))


def _read_training_data(
    spark: SparkSession, data_dir: str, label_col: str, fold: Fold
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").select("doc_id", label_col)
    return _read_texts(spark, data_dir), labels.filter(~in_fold("doc_id", *fold))


def _is_held_out(fold: Fold) -> Column:
    return in_fold("doc_id", *fold).alias("held_out")


def _select_predictions(scored: DataFrame, fold: Fold) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(fold), "score", predicted)


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
