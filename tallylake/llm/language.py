"""Language identification that combines a text with its metadata.

    posterior  ~  P(text | language) * P(declared language | language) * P(language | host, domain, suffix)

The first factor comes from byte trigram profiles fitted on all labelled texts. The other two are estimated
from the input rows by summing their text-only predictions: how reliable declared languages are,
and which languages each suffix, domain and host uses. Each level is smoothed towards its parent and
excludes the child being scored, so nothing is double-counted and no row contributes to its own host prior. The text
likelihood dominates for long texts; short ones depend more on their metadata.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    to_list_array,
    flatten_bytes,
    sum_runs,
    rebatch_by_text_bytes,
)
from tallylake.llm.frames import broadcast_if_small, limit_arrow_batch_size
from tallylake.sources.storage import materialize, release_materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 512
GRAM_BITS = 16
SMOOTHING = 0.02
PRIOR_STRENGTH = 5.0
MIN_CONFIDENCE = 0.5
MIN_KNOWN_LETTER_RATIO = 0.5
KNOWN_LETTER_MIN_SHARE = 1e-4

_NUM_GRAM_BUCKETS = 1 << GRAM_BITS
_NUM_FEATURES = _NUM_GRAM_BUCKETS + 256
_HOST_LEVELS = ("suffix", "domain", "host")
# Lowercase ASCII letters, keep non-ASCII bytes unchanged, and map everything else to a space.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F else byte | 0x20 if chr(byte).isalpha() else 0x20
    for byte in range(256)
)
# Markup and boilerplate to strip: comments, scripts, styles, navigation and footers, then all tags and entities.
_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w{1,10};"
_HTML_LANG = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})\b"""
_HOST = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/@?#]*@)?([^/:?#]*)"
# The last two labels, or three for a generic second-level domain under a country-code TLD, such as co.uk.
_DOMAIN = r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?\.[^.]+)$"


class LanguageProfiles(NamedTuple):
    """Per-language feature counts: hashed byte trigrams, followed by the leading bytes of letters."""

    languages: list[str]
    counts: np.ndarray


def fit_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit profiles on every ``text`` whose ``lang`` is a language tag, using only the primary subtag.

    If no text is labelled, all texts are assigned to the single language ``und``. The result has a fixed size
    per language. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    texts = limit_arrow_batch_size(docs).select(
        _language_code(F.col("lang")).alias("lang"), "text"
    )
    tags = texts.select("lang").filter(F.col("lang").isNotNull()).distinct()
    languages = sorted(row.lang for row in tags.limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"the texts are labelled with more than {MAX_LANGUAGES} languages"
        )
    texts = (
        texts.filter(F.col("lang").isNotNull())
        if languages
        else texts.withColumn("lang", F.lit(UNDETERMINED))
    )
    languages = languages or [UNDETERMINED]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in rebatch_by_text_bytes(batches):
            for language in batch["lang"].unique():
                grams, _, letters, _ = _extract_features(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                counts = np.concatenate(
                    [
                        np.bincount(grams, minlength=_NUM_GRAM_BUCKETS),
                        np.bincount(letters, minlength=256),
                    ]
                )
                totals[language.as_py()] = totals.get(language.as_py(), 0) + counts
        for language, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": languages.index(language) * _NUM_FEATURES + nonzero,
                    "count": counts[nonzero],
                }
            )

    cells = texts.mapInArrow(count_features, "cell long, count long").groupBy("cell")
    cells = cells.agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    counts.ravel()[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    return LanguageProfiles(languages, counts)


def extract_page_evidence(pages: DataFrame, key: Column) -> DataFrame:
    """Build the input for ``identify_languages`` from the ``html`` and ``url`` of web pages."""
    return pages.select(
        key.alias("key"),
        F.regexp_replace("html", _MARKUP, " ").alias("text"),
        F.regexp_extract("html", _HTML_LANG, 1).alias("declared"),
        F.regexp_extract(F.lower(F.trim("url")), _HOST, 1).alias("host"),
    )


def extract_document_evidence(docs: DataFrame, key: Column) -> DataFrame:
    """Build the input for ``identify_languages``, using ``lang`` as the declared language and ``source`` as the host."""
    return docs.select(
        key.alias("key"),
        "text",
        F.col("lang").alias("declared"),
        F.col("source").alias("host"),
    )


def identify_languages(
    evidence: DataFrame,
    profiles: LanguageProfiles,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Predict the most probable language for each row of ``key``, ``text``, ``declared`` and ``host``.

    Returns ``key``, ``language``, ``confidence`` (its posterior), ``text_language`` (the text-only prediction) and
    ``kept``. A row is rejected if its confidence is below ``min_confidence``. Its language is null if its text is null,
    has no letters, or consists mostly of letters that the predicted language does not use.

    Null hosts and unknown declared languages are ignored. Ties are broken alphabetically.
    Texts are not truncated, and duplicate rows each get a result.
    """
    languages = F.lit(profiles.languages)
    declared_index = (
        F.nullif(
            F.array_position(languages, _language_code(F.col("declared"))), F.lit(0)
        )
        - 1
    )
    host = F.coalesce("host", F.lit(""))
    rows = evidence.select(
        "key", "text", declared_index.cast("int").alias("declared"), host.alias("host")
    )
    rows = materialize(_text_likelihoods(rows, profiles), "language-evidence")

    global_prior, reliability = _estimate_global_priors(rows, len(profiles.languages))
    rows = rows.join(_host_priors(rows, global_prior), "host", "left")
    leave_one_out_votes = F.zip_with(
        "votes", "by_text", lambda total, row_vote: total - row_vote
    )
    prior = F.coalesce(
        _dirichlet_posterior_mean(leave_one_out_votes, F.col("above")),
        F.lit(global_prior),
    )
    # Model the declared language as correct with probability ``reliability``, and uniformly random otherwise.
    joint = F.transform(
        F.zip_with(
            "by_text", prior, lambda likelihood, prior_prob: likelihood * prior_prob
        ),
        lambda prob, i: prob
        * (
            F.when(F.col("declared") == i, reliability).otherwise(0.0)
            + (1 - reliability) / len(global_prior)
        ),
    )

    best_index = _array_argmax(F.col("joint"))
    is_identifiable = F.get("familiar", best_index) >= MIN_KNOWN_LETTER_RATIO
    confidence = F.when(
        is_identifiable, F.array_max("joint") / _array_sum(F.col("joint"))
    )
    return rows.withColumn("joint", joint).select(
        "key",
        F.when(is_identifiable, F.get(languages, best_index)).alias("language"),
        confidence.alias("confidence"),
        F.when(
            is_identifiable, F.get(languages, _array_argmax(F.col("by_text")))
        ).alias("text_language"),
        F.coalesce(confidence >= min_confidence, F.lit(False)).alias("kept"),
    )


def filter_identified_documents(
    docs: DataFrame, profiles: LanguageProfiles, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the documents that ``identify_languages`` keeps, with all columns and ``lang`` set to the prediction.

    Only rejections and corrections are joined back. The join key includes a content hash, so ids may be null or duplicated.
    """
    key = F.struct(
        "doc_id",
        "lang",
        F.xxhash64("text", F.isnull("text"), "source").alias("content"),
    )
    predictions = identify_languages(
        extract_document_evidence(docs, key), profiles, min_confidence
    )
    changes = predictions.filter(
        ~F.col("kept") | ~F.col("language").eqNullSafe(F.col("key.lang"))
    )
    changes = changes.groupBy("key").agg(
        F.min("language").alias("language"), F.min("kept").alias("kept")
    )
    changes = broadcast_if_small(materialize(changes, "language-changes"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row")).join(
        changes, "key", "left"
    )
    corrected = F.col("row").withField("lang", F.coalesce("language", "row.lang"))
    return (
        rows.filter(F.coalesce("kept", F.lit(True)))
        .select(corrected.alias("row"))
        .select("row.*")
    )


def _extract_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed trigrams centred on each letter byte and the letters' leading bytes, each with per-text offsets."""
    data, text_offsets = flatten_bytes(texts)
    padded = np.insert(
        np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8),
        text_offsets,
        0x20,
    )
    middle_bytes = padded[1:]
    windows = np.ndarray(
        len(middle_bytes), "<u4", np.append(padded, np.zeros(4, np.uint8)), strides=(1,)
    )
    is_letter_byte = middle_bytes != 0x20
    starts = text_offsets + np.arange(len(text_offsets))
    is_leading_byte = is_letter_byte & (middle_bytes & np.uint8(0xC0) != 0x80)
    grams = (windows[is_letter_byte] & np.uint32(0xFFFFFF)) * np.uint32(
        0x9E3779B1
    ) >> np.uint32(32 - GRAM_BITS)
    offsets = (
        np.concatenate([[0], sum_runs(mask, starts).cumsum()])
        for mask in (is_letter_byte, is_leading_byte)
    )
    return (
        grams.astype(np.intp),
        next(offsets),
        middle_bytes[is_leading_byte],
        next(offsets),
    )


def _text_likelihoods(rows: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Compute each text's per-language likelihoods (``by_text``, summing to one) and known-letter ratios (``familiar``)."""
    gram_counts, letter_counts = np.hsplit(profiles.counts, [_NUM_GRAM_BUCKETS])
    gram_probs = gram_counts / np.maximum(gram_counts.sum(axis=1, keepdims=True), 1)
    # Each byte appears in three trigrams, so divide by 3 to avoid triple-counting it.
    weights = np.log((1 - SMOOTHING) * gram_probs + SMOOTHING / _NUM_GRAM_BUCKETS) / 3
    is_known_letter = letter_counts > KNOWN_LETTER_MIN_SHARE * letter_counts.sum(
        axis=1, keepdims=True
    )
    model_bc = rows.sparkSession.sparkContext.broadcast((weights, is_known_letter))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, is_known_letter = model_bc.value
        for batch in rebatch_by_text_bytes(batches):
            grams, gram_offsets, letters, letter_offsets = _extract_features(
                batch["text"]
            )
            log_likelihoods = np.column_stack(
                [sum_runs(row.take(grams), gram_offsets, float) for row in weights]
            )
            likelihoods = np.exp(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            )
            num_letters = np.diff(letter_offsets)
            text_probs = (
                likelihoods
                / likelihoods.sum(axis=1, keepdims=True)
                * (num_letters > 0)[:, None]
            )
            histograms = np.bincount(
                np.repeat(np.arange(len(batch)) * 256, num_letters) + letters,
                minlength=len(batch) * 256,
            )
            known_ratios = (
                histograms.reshape(-1, 256)
                @ is_known_letter.T
                / np.maximum(num_letters, 1)[:, None]
            )
            offsets = np.arange(len(batch) + 1) * len(weights)
            scores = {
                "by_text": to_list_array(text_probs.ravel(), offsets),
                "familiar": to_list_array(known_ratios.ravel(), offsets),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("key", "declared", "host")} | scores
            )

    score_cols = dict.fromkeys(
        ("by_text", "familiar"), F.lit(None).cast("array<double>")
    )
    return limit_arrow_batch_size(rows).mapInArrow(
        score_batches, rows.drop("text").withColumns(score_cols).schema
    )


def _estimate_global_priors(
    rows: DataFrame, num_languages: int
) -> tuple[list[float], float]:
    """Estimate the global language prior and the chance-corrected agreement between declared languages and texts."""
    agreement = F.when(F.array_max("by_text") > 0, F.get("by_text", "declared"))
    votes, agreement_sum, num_declared = rows.agg(
        _elementwise_sum("by_text", num_languages), F.sum(agreement), F.count(agreement)
    ).first()
    votes = [(vote or 0.0) + 1 for vote in votes]
    accuracy = ((agreement_sum or 0.0) + 1) / (num_declared + 2)
    return [vote / sum(votes) for vote in votes], max(
        0.0, (num_languages * accuracy - 1) / max(num_languages - 1, 1)
    )


def _host_priors(rows: DataFrame, global_prior: list[float]) -> DataFrame:
    """Materialize each ``host`` with its rows' summed ``votes`` and the prior from its parent levels (``above``)."""
    votes = _elementwise_sum("votes", len(global_prior))
    hosts = (
        rows.filter(F.col("host") != "")
        .groupBy("host")
        .agg(_elementwise_sum("by_text", len(global_prior)).alias("votes"))
    )
    level_cols = {
        "domain": F.regexp_extract("host", _DOMAIN, 1),
        "suffix": F.regexp_extract("host", r"\.([^.]+)$", 1),
    }
    hosts = materialize(hosts.withColumns(level_cols), "hosts")

    level = (
        hosts.groupBy("suffix")
        .agg(votes.alias("votes"))
        .withColumn("above", F.lit(global_prior))
    )
    for depth in range(1, len(_HOST_LEVELS)):
        parents = level.select(
            *_HOST_LEVELS[:depth], F.col("votes").alias("parent_votes"), "above"
        )
        level = (
            hosts.groupBy(*_HOST_LEVELS[: depth + 1])
            .agg(votes.alias("votes"))
            .join(parents, list(_HOST_LEVELS[:depth]))
        )
        sibling_votes = F.zip_with(
            "parent_votes", "votes", lambda total, child_votes: total - child_votes
        )
        level = level.withColumn(
            "above", _dirichlet_posterior_mean(sibling_votes, F.col("above"))
        )
    priors = materialize(level.select("host", "votes", "above"), "host-priors")
    release_materialized(hosts)
    return priors


def _dirichlet_posterior_mean(votes: Column, prior: Column) -> Column:
    """Return the mean of the Dirichlet posterior."""
    counts = F.zip_with(
        votes,
        prior,
        lambda vote, prior_prob: F.greatest(vote, F.lit(0.0))
        + PRIOR_STRENGTH * prior_prob,
    )
    return F.aggregate(
        counts,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(counts, lambda n: n / total),
    )


def _elementwise_sum(column: str, length: int) -> Column:
    return F.array(*(F.sum(F.get(column, i)) for i in range(length)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _array_argmax(values: Column) -> Column:
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def _language_code(tag: Column) -> Column:
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(tag)), r"^([a-z]{2,3})(?:[-_]|$)", 1), F.lit("")
    )
