"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory whose ``documents`` and ``labels``
tables are used to train the classifiers. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tablesync.llm.byte_bpe import encode
from tablesync.llm.jaccard_join import drop_near_duplicates
from tablesync.llm.language import filter_by_language
from tablesync.llm.mixing import apply_mix
from tablesync.llm.queries import (
    DECISION_THRESHOLD,
    byte_vocabulary,
    language_filters,
    read_table,
    toxicity_model,
    plan_word_mix,
)
from tablesync.llm.toxicity import drop_toxic
from tablesync.operators.skew import repartition_small_scan
from tablesync.storage.folders import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the trained languages."""
    return filter_by_language(docs, language_filters(spark, sf_dir))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), DECISION_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. Each document appears zero, one or two times."""
    _, plan = plan_word_mix(docs)
    return apply_mix(docs, plan)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with losslessly encoded ``token_ids`` and add the token count as ``n_tokens``."""
    encoded_df = encode(docs, byte_vocabulary())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
