"""Small test corpora and brute-force reference helpers. All texts and vectors are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    a b block bucket cell component_id copies count draw group host kept key lane language node owner part place rank
    row score size stretch target text_hash token_ids vector weight
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "A",
    "É é İ ß   \x00 \x1c 😀 中文",
    "x" * 50_000,
    "long text " * 30_000,
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf"), 1.0],
    [float("-inf"), 1.0],
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple | dict], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from dicts or tuples. Tuples may omit trailing columns."""
    columns = ("doc_id", "text", "lang", "source", "n_chars")
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, records).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
