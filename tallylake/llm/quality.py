"""A weakly supervised text quality classifier that needs no labeled data.

Ten overlapping heuristic labeling functions each vote good or junk, or abstain. Expectation-maximization (EM)
estimates their reliability from their agreement across the corpus (Dawid and Skene, 1979). The resulting
probabilities are used as soft labels to train a logistic regression on hashed words and word shapes. That model
scores every text, including those on which all labeling functions abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    flatten_bytes,
    flatten_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    find_run_offsets,
    sum_runs,
    mix64,
    rebatch_by_text_bytes,
    slice_by_text_bytes,
)
from tallylake.llm.frames import limit_arrow_batch_size, bottom_k_by_hash
from tallylake.llm.words import split_words
from tallylake.sources.storage import materialize, release_materialized

TRAINING_DOCS = 20_000
FEATURE_BITS = 18
MIN_SCORE = 0.5
JUNK, ABSTAIN, GOOD = VOTES = (0, 1, 2)
# Common stop words in English, French, German and Spanish.
STOP_WORDS = "the of and to in a is that de la le et les des un der die und das ist el que y en los".split()


class LabelingFunction(NamedTuple):
    """A heuristic that votes when its metric reaches the ``good`` or ``junk`` threshold and abstains in between."""

    measure: str
    good: float
    junk: float
    min_words: int


# All metrics except the last two are fractions of the text's word count.
LABELING_FUNCTIONS = (
    LabelingFunction("with_symbols", good=0.02, junk=0.15, min_words=5),
    LabelingFunction("without_letters", good=0.03, junk=0.25, min_words=10),
    LabelingFunction("ordinary", good=0.9, junk=0.7, min_words=5),
    LabelingFunction("shouted", good=0.05, junk=0.3, min_words=5),
    LabelingFunction("piled_up_marks", good=0.01, junk=0.15, min_words=5),
    LabelingFunction("distinct", good=0.3, junk=0.15, min_words=20),
    LabelingFunction("commonest", good=0.15, junk=0.3, min_words=20),
    LabelingFunction("echoed", good=0.1, junk=0.3, min_words=10),
    LabelingFunction("stop_word_kinds", good=3, junk=1, min_words=40),
    LabelingFunction("finished_lines", good=0.8, junk=0.3, min_words=1),
)

_NUM_FEATURES = 1 << FEATURE_BITS
_EM_STEPS, _EM_TOLERANCE = 10_000, 1e-7
_BATCH_DOCS = 128
_MIN_EPOCHS = 4
_MIN_UPDATES = 600
_LEARNING_RATE = 0.5
_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = (1 << bit for bit in range(6))
_DIVERSITY_MAX_WORDS = 1_000
_STOP_WORD_HASHES = (split_words(pa.array(STOP_WORDS)).hashes >> np.uint64(28)).view(
    np.int64
)


def _classify_byte(byte: int) -> int:
    char = chr(byte)
    if byte > 0x7F or char.isalnum():
        return (
            _LOWER
            if byte > 0x7F or char.islower()
            else _UPPER if char.isupper() else _DIGIT
        )
    return (
        _STOP
        if char in ".!?"
        else _PAUSE if char in ",;:'\"()-" else 0 if char in " \t\n\v\f\r" else _SYMBOL
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class LabelModel(NamedTuple):
    """The good-class prior and vote probabilities, indexed by labeling function, true class (junk, good) and vote."""

    good_share: float
    confusion: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        log_ratios = np.log(self.confusion[:, 1] / self.confusion[:, 0])
        total_log_ratio = log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        return _logistic(
            total_log_ratio + np.log(self.good_share / (1 - self.good_share))
        )

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labeling function, excluding abstentions."""
        joint = (
            self.confusion * np.array([1 - self.good_share, self.good_share])[:, None]
        )
        return (joint[:, 0, JUNK] + joint[:, 1, GOOD]) / joint[:, :, [JUNK, GOOD]].sum(
            axis=(1, 2)
        )


class QualityModel(NamedTuple):
    """The fitted label model and the logistic regression weights of the hashed features."""

    labels: LabelModel
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame, training_docs: int = TRAINING_DOCS
) -> QualityModel:
    """Fit the label model on the votes for every ``text``, and the scorer on at most ``training_docs`` texts.

    Only the vote pattern counts (at most ``3 ** len(LABELING_FUNCTIONS)`` rows) and the weights are collected.
    Training texts are deduplicated and sampled by hash, so runs are reproducible and duplicates count once.
    """

    def encode_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            extractor = _TextFeatures(batch["text"])
            pattern = extractor.votes() @ 3 ** np.arange(len(LABELING_FUNCTIONS))
            yield pa.record_batch({"draw": batch["draw"], "pattern": pattern}).filter(
                extractor.sizes > 0
            )

    texts_df = limit_arrow_batch_size(docs).select(
        F.xxhash64("text").alias("draw"), "text"
    )
    votes_df = materialize(
        texts_df.mapInArrow(encode_votes, "draw long, pattern long"), "votes"
    )
    pattern_counts = votes_df.groupBy("pattern").count().toArrow().sort_by("pattern")
    votes = (
        pattern_counts["pattern"].to_numpy()[:, None]
        // 3 ** np.arange(len(LABELING_FUNCTIONS))
        % 3
    )
    label_model = fit_label_model(votes, pattern_counts["count"].to_numpy())
    cutoff = (
        bottom_k_by_hash(
            votes_df.select("draw").distinct(), F.col("draw"), training_docs
        )
        .agg(F.max("draw"))
        .first()[0]
    )
    release_materialized(votes_df)
    sample_df = texts_df.filter(F.col("draw") <= F.lit(cutoff)).dropDuplicates(["draw"])
    return QualityModel(label_model, _fit_scorer(sample_df, label_model))


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model with EM, given distinct vote patterns and their counts.

    Texts with at least two junk votes are initialized as junk. Smoothing with one pseudo-observation per class,
    on which every labeling function beats chance, prevents label switching and class collapse. Labeling functions
    abstain on short texts regardless of class, so abstentions are treated as uninformative.
    """
    one_hot = (votes[:, :, None] == np.array(VOTES)).astype(float)
    pseudocounts = np.array([[0.8, 0.0, 0.2], [0.01, 0.0, 0.99]])
    abstain_rate = (counts @ one_hot[:, :, ABSTAIN] + 1) / (counts.sum() + 2)
    p_good = 1 - np.minimum((votes == JUNK).sum(axis=1), 2) / 2
    for _ in range(_EM_STEPS):
        vote_counts = (
            np.einsum("ct,tlv->lcv", np.stack([1 - p_good, p_good]) * counts, one_hot)
            + pseudocounts
        )
        confusion = (
            vote_counts
            / vote_counts[:, :, [JUNK, GOOD]].sum(axis=2, keepdims=True)
            * (1 - abstain_rate)[:, None, None]
        )
        confusion[:, :, ABSTAIN] = abstain_rate[:, None]
        model = LabelModel(float((p_good @ counts + 1) / (counts.sum() + 2)), confusion)
        p_good, prev_p_good = model.posterior(votes), p_good
        if np.abs(p_good - prev_p_good).max(initial=0) < _EM_TOLERANCE:
            return model
    raise RuntimeError(f"the label model did not converge in {_EM_STEPS} steps")


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``quality`` (the predicted probability that ``text`` is good), ``weak_label`` and ``kept``.

    ``weak_label`` is the label model's posterior. Both scores are zero if the text is null or has no words.
    Rows are scored independently, without truncation or deduplication. ``kept`` is ``quality >= min_score``.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_text_bytes(texts):
                extractor = _TextFeatures(texts[rows])
                features, values, offsets = extractor.features()
                quality = _logistic(
                    sum_runs(model.weights[features] * values, offsets, float)
                )
                scores = quality, model.labels.posterior(extractor.votes())
                yield pa.StructArray.from_arrays(
                    [score * (extractor.sizes > 0) for score in scores],
                    ["quality", "weak"],
                )

    scores = F.arrow_udf(score_batches, "quality double, weak double")("text")
    return limit_arrow_batch_size(docs).withColumns(
        {
            "quality": scores["quality"],
            "weak_label": scores["weak"],
            "kept": scores["quality"] >= min_score,
        }
    )


class _TextFeatures:
    """Extracts labeling function votes and scorer features from a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        data, _ = flatten_bytes(texts)
        self._words = words = split_words(texts)
        self.sizes = np.diff(words.offsets)
        self._rows = lengths_to_run_ids(self.sizes)
        classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        self._holds = np.bitwise_or.reduceat(classes, words.starts)
        self._lengths = words.ends - words.starts
        self._last = classes[words.ends - 1]
        self._next_to_last = classes[words.ends - np.minimum(self._lengths, 2)] * (
            self._lengths > 1
        )
        self._ends_line = np.zeros(len(self._rows) + 1, bool)
        self._ends_line[
            words.starts.searchsorted(np.flatnonzero(data == ord("\n")))
        ] = True
        self._ends_line[words.offsets] = True
        self._ends_line = self._ends_line[1:]
        self._echoed = np.zeros(len(self._rows), bool)
        for lag in (1, 2):
            same_word = words.hashes[lag:] == words.hashes[:-lag]
            self._echoed[lag:] |= same_word & (self._rows[lag:] == self._rows[:-lag])

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labeling function."""
        metrics, votes = self._measures(), []
        for labeling_fn in LABELING_FUNCTIONS:
            scaled = (metrics[labeling_fn.measure] - labeling_fn.junk) / (
                labeling_fn.good - labeling_fn.junk
            )
            conditions = [self.sizes < labeling_fn.min_words, scaled >= 1, scaled <= 0]
            votes.append(np.select(conditions, [ABSTAIN, GOOD, JUNK], ABSTAIN))
        return np.column_stack(votes)

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash words, word shapes and shape bigrams into CSR indices, values (sqrt relative frequency) and offsets."""
        shapes = self._holds.astype(np.uint64)
        for attribute in (
            self._last,
            self._next_to_last,
            self._echoed,
            self._ends_line,
            np.minimum(self._lengths, 2),
        ):
            shapes = shapes << np.uint64(8) | attribute.astype(np.uint64)
        shapes = mix64(shapes)
        shape_bigrams = mix64(
            shapes * GOLDEN_RATIO_64 + np.roll(shapes, -1) * ~self._ends_line
        )
        hashed = np.concatenate(
            [self._words.hashes, shapes, shape_bigrams]
        ) >> np.uint64(64 - FEATURE_BITS)
        packed_keys = np.sort(
            np.tile(self._rows, 3) << FEATURE_BITS | hashed.view(np.int64)
        )
        run_offsets = find_run_offsets(packed_keys)
        rows, features = np.divmod(packed_keys[run_offsets[:-1]], _NUM_FEATURES)
        offsets = rows.searchsorted(np.arange(len(self.sizes) + 1))
        return (
            features.astype(np.int32),
            np.sqrt(np.diff(run_offsets) / self.sizes[rows], dtype=np.float32),
            offsets,
        )

    def _measures(self) -> dict[str, np.ndarray]:
        hashes = self._words.hashes
        num_texts = len(self.sizes)
        word_counts = np.maximum(self.sizes, 1)
        punct_mask = _STOP | _PAUSE | _SYMBOL
        letter_bits = self._holds & (_LOWER | _UPPER)
        repeated_punct = (self._last & punct_mask > 0) & (
            self._next_to_last == self._last
        )
        flags = {
            "with_symbols": self._holds & _SYMBOL > 0,
            "without_letters": letter_bits == 0,
            "ordinary": (self._holds & (_SYMBOL | _DIGIT) == 0)
            & (letter_bits > 0)
            & ~repeated_punct,
            "shouted": (letter_bits == _UPPER) & (self._lengths > 2),
            "piled_up_marks": repeated_punct,
            "echoed": self._echoed,
        }
        # Lexical diversity decreases with text length, so measure it over fixed-size word windows.
        window_in_text = (
            np.arange(len(hashes)) - self._words.offsets[self._rows]
        ) // _DIVERSITY_MAX_WORDS
        window_starts = np.flatnonzero(
            np.diff(window_in_text, prepend=-1) | np.diff(self._rows, prepend=-1)
        )
        window_ids = lengths_to_run_ids(np.diff(window_starts, append=len(hashes)))
        packed_keys = np.sort(
            window_ids << 36 | (hashes >> np.uint64(28)).view(np.int64)
        )
        run_offsets = find_run_offsets(packed_keys)
        term_windows = packed_keys[run_offsets[:-1]] >> 36
        term_hashes = packed_keys[run_offsets[:-1]] & (1 << 36) - 1
        max_term_counts = np.zeros(len(window_starts), np.int64)
        np.maximum.at(max_term_counts, term_windows, np.diff(run_offsets))
        term_rows = self._rows[window_starts][term_windows]
        punctuated_lines = np.bincount(
            self._rows,
            self._ends_line & (self._last == _STOP) & ~repeated_punct,
            num_texts,
        )
        return {
            name: sum_runs(flag, self._words.offsets) / word_counts
            for name, flag in flags.items()
        } | {
            "distinct": np.bincount(term_rows, minlength=num_texts) / word_counts,
            "commonest": np.bincount(
                self._rows[window_starts], max_term_counts, num_texts
            )
            / word_counts,
            "stop_word_kinds": np.bincount(
                term_rows, np.isin(term_hashes, _STOP_WORD_HASHES), num_texts
            ),
            "finished_lines": punctuated_lines
            / np.maximum(sum_runs(self._ends_line, self._words.offsets), 1),
        }


def _fit_scorer(sample_df: DataFrame, label_model: LabelModel) -> np.ndarray:
    """Featurize the bounded sample in parallel, then train with AdaGrad in a single task, in text hash order."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            extractor = _TextFeatures(batch["text"])
            features, values, offsets = extractor.features()
            columns = {
                "features": to_list_array(features, offsets),
                "values": to_list_array(values, offsets),
            }
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "target": label_model.posterior(extractor.votes()),
                    **columns,
                }
            )

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        batches = [
            table.slice(start, _BATCH_DOCS)
            for start in range(0, len(table), _BATCH_DOCS)
        ]
        weights = np.zeros(_NUM_FEATURES)
        squared_grad_sums = np.full(_NUM_FEATURES, 1.0)
        for step in range(max(_MIN_EPOCHS * len(batches), _MIN_UPDATES)):
            batch = batches[step % len(batches)]
            (features, lengths), (values, _) = flatten_list_array(
                batch["features"]
            ), flatten_list_array(batch["values"])
            predicted = _logistic(
                sum_runs(weights[features] * values, lengths_to_offsets(lengths), float)
            )
            errors = np.repeat(predicted - batch["target"].to_numpy(), lengths)
            gradient = np.bincount(features, errors * values, _NUM_FEATURES)[features]
            squared_grad_sums[features] += gradient**2
            weights[features] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[features])
            )
        return pa.table({"weights": [weights]})

    features_df = sample_df.mapInArrow(
        featurize, "draw long, target double, features array<int>, values array<float>"
    )
    weights_table = (
        features_df.groupBy(F.lit("all"))
        .applyInArrow(train, "weights array<double>")
        .toArrow()
    )
    return (
        flatten_list_array(weights_table["weights"])[0]
        if len(weights_table)
        else np.zeros(_NUM_FEATURES)
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
