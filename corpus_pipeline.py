"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return only the columns of the documents table. See each stage's operator docstring for how it handles nulls,
empty or very long texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.llm import language, mixing, queries
from tallylake.llm.near_duplicates import drop_near_duplicates
from tallylake.llm.pseudonyms import pseudonymize
from tallylake.llm.vocabulary import tokenizer_path
from tallylake.sources.storage import materialize, release_materialized

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language and drop documents whose language cannot be identified."""
    return language.filter_identified_documents(
        docs.select(*COLUMNS), language.fit_profiles(docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% overlap threshold on five-word shingles."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. Text length is preserved, so ``n_chars`` remains valid."""
    return pseudonymize(docs.select(*COLUMNS), queries.get_pseudonym_key(spark)).select(
        *COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their id."""
    return mixing.mix_sources(
        docs.select(*COLUMNS),
        mixing.assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, token count, and digests of the ids and the decoded text."""
    texts = docs.select("doc_id", "lang", "source", "text")
    return queries.with_token_digests(
        texts, tokenizer_path(queries.WORD_TOKENIZER)
    ).drop("text")


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("mix_sources", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    previous = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release_materialized(*previous)
        previous = [docs]
    return docs
