"""Queries that apply the corpus operators to input tables, given a Spark session and a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import (
    bpe,
    chat,
    language,
    mixing,
    quality,
    suffix_tree,
    vector_search,
)
from tallylake.llm.embedding_duplicates import find_embedding_duplicates
from tallylake.llm.near_duplicates import find_near_duplicates
from tallylake.llm.pseudonyms import pseudonymize
from tallylake.llm.vocabulary import tokenizer_path
from tallylake.sources.storage import Folder
from tallylake.sources.tables import table_path

PSEUDONYM_KEY_CONF = "spark.tallylake.pseudonyms.secret"
SOURCE_WEIGHTS = (3, 1, 2)
WORD_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"
REPARTITION_BYTES_RANGE = range(1 << 20, 1 << 24)

_INSECURE_DEFAULT_KEY = "public key for trials"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. Tables of a few megabytes are repartitioned across all cores to avoid running as one task."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    should_repartition = Folder(spark, path).size() in REPARTITION_BYTES_RANGE
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if should_repartition
        else df
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key set in ``PSEUDONYM_KEY_CONF``, falling back to a publicly known, insecure default."""
    if not (key := spark.conf.get(PSEUDONYM_KEY_CONF, None)):
        logging.getLogger(__name__).warning(
            "%s is not set: anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()


def with_token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode each text, adding ``token_ids``, ``n_tokens`` and the SHA-256 of the ids and decoded text."""
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        bpe.encode_and_decode(docs, tokenizer_file)
        .withColumns(digests)
        .drop("packed_ids", "decoded")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on five-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), min_percent=85
    ).drop("n_rows")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the spans of the replaced PII."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark)).withColumn(
        "n_replaced", F.size("pii_spans").cast("long")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document for a data mix of 150% of the corpus size, using each text at most twice."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_digests(docs, tokenizer_path(WORD_TOKENIZER)).drop(
        "text", "token_ids"
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and document, using profiles fitted on the labeled documents."""
    docs, pages = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    null_id = F.lit(None).cast("long")
    evidence_df = language.extract_document_evidence(
        docs, F.struct("doc_id", null_id.alias("page_id"))
    ).union(
        language.extract_page_evidence(
            pages, F.struct(null_id.alias("doc_id"), "page_id")
        )
    )
    predictions_df = language.identify_languages(
        evidence_df, language.fit_profiles(docs)
    )
    return predictions_df.select(
        "key.*", "language", "confidence", "text_language", "kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a weakly supervised classifier and flag the documents to keep."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score_quality(docs, quality.fit_quality_model(docs)).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree model trained with a one-seventh holdout."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)
    )
    scores_df = suffix_tree.score_texts(
        docs, suffix_tree.fit_suffix_tree(docs.filter(~held_out))
    )
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = vector_search.build_index(embeddings, max_neighbours=20)
    return vector_search.search(
        index, embeddings.filter(F.col("vec_id") % 20 == 0), neighbours=20
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label using a cosine similarity threshold of 0.93."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), 0.93, within=F.col("label")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations and compute digests from the turns and masked text recovered from the output."""
    return chat.compute_conversation_digests(
        chat.format_conversations(turns, tokenizer_path(CHAT_TOKENIZER))
    )
