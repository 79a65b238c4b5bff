"""Topic modelling for short texts: themes are clusters of words with similar co-occurrence profiles.

A comment of one or two sentences is too short to estimate a per-document topic mixture, as LDA does. Instead, each
word in the corpus gets a profile: the mean random vector of the words it co-occurs with (random indexing, after
Kanerva, Kristoferson and Holst, 2000). This covers all word pairs in a text without enumerating them.
A theme is a direction in which many profiles deviate from the global mean, found by k-means-style clustering.

Profiles and theme assignments are DataFrames over the whole vocabulary. Only fixed-size aggregates are collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.session import get_shuffle_partitions
from tallylake.sources.storage import materialize, release_materialized

DIMENSIONS = 256
RESTARTS = 12
SEED_WORDS = 512
MAX_STEPS = 300
TOLERANCE = 1e-4

_PROFILE_SCHEMA = "word string, total bigint, company array<double>"
_WORD_BATCH_SIZE = 20_000


def content_words(text: Column, stop_words: Sequence[str]) -> Column:
    """Tokenize the full text into sorted, distinct, lowercase words, dropping single letters and stop words."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}[\p{L}\p{M}]+"), 0)
    return F.sort_array(
        F.array_distinct(F.filter(words, lambda word: ~word.isin(list(stop_words))))
    )


def discover_themes(
    texts: DataFrame, words_col: str, num_themes: int, seed: int = 0
) -> DataFrame:
    """Return a materialized table of keywords (``word``, ``theme``, ``weight``); theme 1 is the strongest.

    ``texts`` is a frequency table of deduplicated word arrays. A word is a keyword if its profile is closer to
    the theme's typical profile than to the global mean, which excludes filler words. Raises ``RuntimeError``
    if the clustering does not converge.
    """
    profiles = _build_cooccurrence_profiles(texts, words_col, seed)
    global_sums = _sum_over_batches(profiles, _column_sums, DIMENSIONS + 1)
    directions, scales = _fit(
        profiles, global_sums, _seed_directions(profiles, global_sums, num_themes, seed)
    )

    def assign_themes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = batch["total"].to_numpy()
            projections = _centre_profiles(batch, global_sums) @ directions.T
            theme = projections.argmax(1)
            max_projection = projections.max(1)
            weight = np.round(totals * max_projection / scales[theme], 6)
            assignments = pa.record_batch(
                {
                    "word": batch["word"],
                    "theme": theme.astype(np.int32) + 1,
                    "weight": weight,
                }
            )
            yield assignments.filter(max_projection > scales[theme] / 2)

    keywords = materialize(
        profiles.mapInArrow(assign_themes, "word string, theme int, weight double"),
        "theme-words",
    )
    release_materialized(profiles)
    return keywords


def with_main_theme(texts: DataFrame, words_col: str, keywords: DataFrame) -> DataFrame:
    """Add the ``theme`` with the most keyword matches to a frequency table: the lowest on ties, 0 if none match."""
    word_themes = texts.withColumn("word", F.explode_outer(words_col)).join(
        keywords.drop("weight"), "word", "left"
    )
    votes = word_themes.groupBy(*texts.columns, "theme").agg(
        F.count("theme").alias("votes")
    )
    main_theme = F.max_by("theme", F.struct("votes", -F.col("theme")))
    return votes.groupBy(*texts.columns).agg(
        F.coalesce(main_theme, F.lit(0)).alias("theme")
    )


def _build_cooccurrence_profiles(
    texts: DataFrame, words_col: str, seed: int
) -> DataFrame:
    """Count each word's multi-word texts (``total``) and sum its mean context vector over them (``company``)."""

    def sum_by_word(
        words: pa.Array, totals: np.ndarray, context_vectors: np.ndarray
    ) -> pa.RecordBatch:
        encoded = words.dictionary_encode()
        order = np.argsort(encoded.indices.to_numpy(), kind="stable")
        group_starts = np.flatnonzero(
            np.diff(encoded.indices.to_numpy()[order], prepend=-1)
        )
        sums = pa.array(
            list(np.add.reduceat(context_vectors[order], group_starts)),
            pa.list_(pa.float64()),
        )
        totals = np.add.reduceat(totals[order], group_starts)
        return pa.record_batch(
            {"word": encoded.dictionary, "total": totals, "company": sums}
        )

    def merge_partials(partials: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(
            [partial.cast(partials[0].schema) for partial in partials]
        )
        return sum_by_word(
            batch["word"], batch["total"].to_numpy(), _to_matrix(batch["company"])
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.list_value_length(batch["words"]).to_numpy())
                // _WORD_BATCH_SIZE
            )
            partials = []
            for chunk in (
                batch.filter(chunk_ids == chunk_id) for chunk_id in np.unique(chunk_ids)
            ):
                sizes = pc.list_value_length(chunk["words"]).to_numpy()
                totals = chunk["total"].to_numpy()
                vectors = _random_vectors(chunk["draws"].flatten())
                context_vectors = (
                    np.add.reduceat(vectors, np.cumsum(sizes) - sizes).repeat(
                        sizes, axis=0
                    )
                    - vectors
                )
                context_vectors *= (totals / (sizes - 1)).repeat(sizes)[:, None]
                partials = [
                    merge_partials(
                        [
                            *partials,
                            sum_by_word(
                                chunk["words"].flatten(),
                                totals.repeat(sizes),
                                context_vectors,
                            ),
                        ]
                    )
                ]
                if len(partials[0]) > _WORD_BATCH_SIZE:
                    yield partials.pop()
            yield from partials

    def merge_sorted_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Merge partial sums by word. Rows are sorted, so only a batch's last word can continue in the next."""
        carryover = []
        for batch in batches:
            sums = merge_partials([*carryover, batch])
            carryover = [sums[-1:]]
            yield sums[:-1]
        yield from carryover

    def hash_word(word: Column) -> Column:
        return F.array(
            *(F.xxhash64(word, F.lit(seed), F.lit(i)) for i in range(DIMENSIONS // 64))
        )

    multiword_texts = texts.filter(F.array_size(words_col) > 1).repartition(
        get_shuffle_partitions(texts.sparkSession), words_col
    )
    df = multiword_texts.select(
        F.col(words_col).alias("words"),
        F.transform(words_col, hash_word).alias("draws"),
        "total",
    )
    df = (
        df.mapInArrow(aggregate_partition, _PROFILE_SCHEMA)
        .repartition("word")
        .sortWithinPartitions("word")
    )
    return materialize(
        df.mapInArrow(merge_sorted_batches, _PROFILE_SCHEMA).withColumn(
            "draws", hash_word(F.col("word"))
        ),
        "word-profiles",
    )


def _seed_directions(
    profiles: DataFrame, global_sums: np.ndarray, num_themes: int, seed: int
) -> np.ndarray:
    """Pick dissimilar initial directions per restart and theme from a bounded, frequency-weighted profile sample."""
    sampling_key = -F.log(
        (F.pmod(F.xxhash64(F.lit(seed), "word"), 2**30) + 1) / 2**30
    ) / F.col("total")
    sample = profiles.orderBy(sampling_key, "word").limit(SEED_WORDS).toArrow()
    directions = np.zeros((RESTARTS, num_themes, DIMENSIONS))
    if not sample.num_rows:
        return directions
    candidates = _l2_normalize(_centre_profiles(sample, global_sums))
    rng = np.random.default_rng(seed)
    for restart, theme in np.ndindex(RESTARTS, num_themes):
        dissimilarity = (1 - (candidates @ directions[restart].T).max(1)) ** 4 + 1e-12
        directions[restart, theme] = rng.choice(
            candidates, p=dissimilarity / dissimilarity.sum()
        )
    return directions


def _fit(
    profiles: DataFrame, global_sums: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best restart's directions, strongest first, and each theme's weighted mean projection (scale).

    Each iteration assigns every word to the direction with the largest projection, then updates each direction
    from its assigned words. All restarts share one pass over the data.
    """

    def compute_cluster_sums(batch: pa.RecordBatch) -> np.ndarray:
        totals = batch["total"].to_numpy()
        centred = _centre_profiles(batch, global_sums)
        projections = directions @ centred.T
        is_assigned = np.arange(projections.shape[1])[:, None] == projections.argmax(
            1, keepdims=True
        )
        return (is_assigned * np.maximum(projections, 0) * totals) @ np.column_stack(
            [centred, np.ones(len(totals))]
        )

    previous_energy = 0.0
    for _ in range(MAX_STEPS):
        sums = _sum_over_batches(
            profiles, compute_cluster_sums, (*directions.shape[:2], DIMENSIONS + 1)
        )
        energy = (sums[..., :-1] * directions).sum(2)
        best_restart = energy.sum(1).round(6).argmax()
        if energy[best_restart].sum() <= previous_energy * (1 + TOLERANCE):
            order = np.argsort(-energy[best_restart], kind="stable")
            scales = np.maximum(energy[best_restart], 1e-9) / np.maximum(
                sums[best_restart, :, -1], 1e-9
            )
            return directions[best_restart][order], scales[order]
        directions, previous_energy = (
            _l2_normalize(sums[..., :-1]),
            energy[best_restart].sum(),
        )
    raise RuntimeError(f"the themes did not settle in {MAX_STEPS} steps")


def _sum_over_batches(
    profiles: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: int | tuple,
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of profiles and sum the resulting fixed-shape arrays in Spark."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    collected = (
        profiles.mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    sums = np.zeros(shape)
    sums.ravel()[collected[0].to_numpy()] = collected[1].to_numpy()
    return sums


def _column_sums(rows: pa.RecordBatch) -> np.ndarray:
    return np.append(_to_matrix(rows["company"]).sum(0), rows["total"].to_numpy().sum())


def _centre_profiles(
    rows: pa.RecordBatch | pa.Table, global_sums: np.ndarray
) -> np.ndarray:
    """Subtract the global mean from each profile; ``global_sums`` holds the sums of ``company`` and ``total``.

    A word is excluded from its own context but not from the mean, so its contribution is added back first.
    """
    totals = rows["total"].to_numpy()[:, None]
    grand_total = global_sums[-1]
    profiles = _to_matrix(rows["company"]) / totals
    return (
        profiles
        + (totals * (_random_vectors(rows["draws"]) - profiles) - global_sums[:-1])
        / grand_total
    )


def _random_vectors(hashes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        np.unpackbits(pc.list_flatten(hashes).to_numpy().view(np.uint8)).reshape(
            -1, DIMENSIONS
        )
        - 0.5
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, DIMENSIONS)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)
