"""Byte-level text utilities: column expressions and executor-side preprocessing for the classifiers."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, regexp_count
from pyspark.sql.pandas.types import from_arrow_type

# Long texts are processed in chunks of this many bytes to bound the size of intermediate arrays.
SPAN_BYTES = 1 << 17
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_BLANK_ASCII_NON_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def utf8_bytes(text: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text).cast("string"), lit("")).cast("binary")


def word_count(text: str) -> Column:
    """Count the words delimited by ASCII whitespace. Null text has a count of 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes, unless a limit is already configured.

    This does not affect results. With Spark's default, each core holds several copies of a 64 MB batch off-heap.
    """
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return docs


def release_memory() -> None:
    """Return unused Arrow and NumPy memory to the OS.

    Their allocators retain freed memory in separate pools, and Python workers are reused across tasks.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_text_predictions(
    docs: DataFrame,
    text: str,
    predict_fn: Callable[[bytes], tuple],
    **fields: pa.DataType,
) -> DataFrame:
    """Apply ``predict_fn`` to each full text and add its output ``fields`` as columns, replacing any existing ones.

    Only the text is sent to Python, in Arrow batches, so column pruning and predicate pushdown still apply to the rest.
    """
    result_type = pa.struct(fields)

    @arrow_udf(from_arrow_type(result_type))
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array([predict_fn(value.as_py()) for value in texts], result_type)

    result_col = temp_column_name()
    predictions = limit_arrow_batch_size(docs).withColumn(
        result_col, predict_batch(utf8_bytes(text))
    )
    return predictions.withColumns(
        {name: col(result_col)[name] for name in fields}
    ).drop(result_col)


def filter_by_text(
    docs: DataFrame, text: str, predicate: Callable[[bytes], bool]
) -> DataFrame:
    """Return the rows whose full text satisfies ``predicate``, leaving all columns unchanged."""
    flag_col = temp_column_name()
    flagged_docs = with_text_predictions(
        docs,
        text,
        lambda content: (bool(predicate(content)),),
        **{flag_col: pa.bool_()},
    )
    return flagged_docs.where(col(flag_col)).drop(flag_col)


def with_large_column(
    docs: DataFrame,
    text: str,
    output_col: str,
    data_type: str,
    make_transform: Callable[[], Callable[[list[str]], pa.Array]],
) -> DataFrame:
    """Add or replace a column that is larger than the text it is derived from. Null text is treated as empty.

    ``make_transform`` is called once per task and returns a function that maps texts to values. Unlike a scalar UDF,
    this emits small output batches regardless of the input batch size.
    """
    input_df = docs.drop(output_col)
    text_index = input_df.columns.index(text)
    renamed_df = input_df.toDF(
        *(f"column_{position}" for position in range(len(input_df.columns)))
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = make_transform()
        for batch in batches:
            offset = 0
            for texts in iter_text_batches(batch.column(text_index)):
                yield batch.take(np.arange(offset, offset + len(texts))).append_column(
                    output_col, transform(texts)
                )
                offset += len(texts)
                release_memory()
        del transform
        release_memory()

    schema = renamed_df.withColumn(output_col, lit(None).cast(data_type)).schema
    return (
        limit_arrow_batch_size(renamed_df)
        .mapInArrow(transform_batches, schema)
        .toDF(*input_df.columns, output_col)
    )


def iter_text_batches(
    text_array: pa.Array, batch_chars: int = 8 << 20
) -> Iterator[list[str]]:
    """Yield texts in order, in batches of roughly ``batch_chars`` characters. Texts are never split."""
    texts, num_chars = [], 0
    for row_number, content in enumerate(text_array.cast(pa.large_binary()), 1):
        texts.append((content.as_py() or b"").decode(errors="replace"))
        num_chars += len(texts[-1])
        if num_chars >= batch_chars or row_number == len(text_array):
            yield texts
            texts, num_chars = [], 0


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"working_{uuid4().hex}"


def normalize_words(text: bytes) -> bytes:
    """Lowercase the text, split it on ASCII non-letters, and rejoin it with one space before and after each word."""
    lowered = text.decode(errors="replace").lower().encode()
    return b" ".join([b"", *lowered.translate(_BLANK_ASCII_NON_LETTERS).split(), b""])


def byte_ngrams(text: bytes, length: int) -> Iterator[np.ndarray]:
    """Yield all n-grams of ``length`` bytes (at most 8) as little-endian integers, one array per chunk of text."""
    count = max(len(text) - length + 1, 0)
    uint64_windows = np.ndarray(count, "<u8", text + bytes(8), strides=1)
    for start in range(0, count, SPAN_BYTES):
        yield uint64_windows[start : start + SPAN_BYTES] & np.uint64(
            (1 << 8 * length) - 1
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
