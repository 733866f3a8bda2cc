"""Small test corpora and brute-force reference implementations. All texts and vectors are synthetic."""

import base64
import random
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from tablesync.llm.word_split import SPLIT_PATTERN
from tablesync.schemas import BIGINT, DOUBLE, INT, STRING, schema_of
from tablesync.sources.inputs import create_small_df

DOCUMENTS_SCHEMA = schema_of(
    doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, label=INT
)
EMBEDDINGS_SCHEMA = schema_of(vec_id=BIGINT, embedding=ArrayType(DOUBLE), label=INT)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t  x  \r\n",
    "It's we'RE they'll 'd ''s !'re don't",
    "naïve café ẹ́ İstanbul ΟΔΥΣΣΕΥΣ ẞ ǅ Å",
    "日本語のテキスト、한국어 한 и кириллица",
    "emoji 👩‍👩‍👧 🇫🇷 and \U0001e290\U0001e291's \U00016ac1",
    "no break em\u0085next\x1cfile​zero﻿\x00",
    "12345 3.14 ½ ٣٤ x2y",
    "<|endoftext|> wow!<|startoftext|><|endoftext|>x <|ENDOFTEXT|>",
    "aaaaaaa bbbbbb ======= 0000000 ....... hahahahaha",
]


def make_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text, lang, source, label)`` tuples. Trailing columns may be omitted."""
    return create_small_df(
        spark,
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def make_embeddings_df(spark, rows):
    return create_small_df(
        spark,
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows],
        EMBEDDINGS_SCHEMA,
    )


def with_clashing_columns(df, *names):
    """Add columns that collide with an operator's output and intermediate columns, plus one with a dotted name."""
    return df.withColumns(
        dict.fromkeys([*names, "id", "count", "digest", "rows", "a.b"], lit("extra"))
    )


def random_text(
    rng: random.Random,
    num_words: int,
    syllables=("ka", "to", "mi", "ren", "sul", "ba", "ne", "or", "the"),
):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def cosine_similarity(a, b):
    """Return the cosine similarity, or None unless both vectors are non-null, finite, non-zero and of equal length."""
    if a is None or b is None or len(a) != len(b) or None in a or None in b:
        return None
    a, b = np.array(a), np.array(b)
    if not (np.isfinite(a).all() and np.isfinite(b).all() and a.any() and b.any()):
        return None
    a, b = a / np.abs(a).max(), b / np.abs(b).max()
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def reference_connected_components(ids, edges):
    """Return ``(id, minimum id in its component, degree)`` for each node."""
    neighbors = {node: set() for node in ids}
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    component_ids = {}
    for start in sorted(neighbors):
        frontier = {start} - component_ids.keys()
        while frontier:
            component_ids |= dict.fromkeys(frontier, start)
            frontier = (
                set().union(*(neighbors[node] for node in frontier))
                - component_ids.keys()
            )
    return [
        (node, component_ids[node], len(neighbors[node])) for node in sorted(neighbors)
    ]


def load_tiktoken_encoding(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
