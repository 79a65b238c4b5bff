"""Naive Bayes over categorical columns: one aggregation to train, one join per column to predict.

MLlib's classifiers need a pass to index the categories and a feature vector for every row. Here the
model is a DataFrame of counts, so it supports free-text columns of any cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.expressions import nested_literal
from tallylake.operators.frequencies import total_where, value_counts
from tallylake.sources.storage import materialize

SMOOTHING_ROWS = 10
MAX_LOG_ODDS = 30.0
BROADCAST_BYTES = 32 * 1024 * 1024

_ALL_ROWS = "_everyone"
_ROW_BYTES = 100


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model. Null and unseen feature values are ignored, and smoothing limits the effect of rare ones."""

    labels: list
    log_priors: list[float]
    evidence: dict[str, DataFrame]
    """For each feature, a lookup table of its values and their contribution to each label's log score."""

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label_col: str, labels: Sequence
    ) -> NaiveBayes:
        """Train on all rows whose ``label_col`` value is one of ``labels``.

        Only one row per feature is collected. A feature's lookup table is broadcast if its estimated size
        is below ``BROADCAST_BYTES``.
        """
        # Add a constant feature to get the label counts in the same scan.
        labelled = df.filter(F.col(label_col).isin(*labels)).withColumn(
            _ALL_ROWS, F.lit("")
        )
        counts = (
            value_counts(
                labelled, [label_col], [_ALL_ROWS, *features], "feature", "value"
            )
            .filter(F.isnotnull("value"))
            .groupBy("feature", "value")
            .agg(
                F.array(
                    *(total_where(F.col(label_col) == label) for label in labels)
                ).alias("by_label"),
                F.sum("total").alias("total"),
            )
        )
        counts = materialize(counts, "label-counts")
        size_bytes = F.sum(F.octet_length("value") + _ROW_BYTES).alias("bytes")
        feature_stats = counts.groupBy("feature").agg(
            size_bytes, F.first("by_label").alias("by_label")
        )
        feature_stats = {row["feature"]: row for row in feature_stats.collect()}
        if not feature_stats:
            return cls([], [], {})

        label_counts = feature_stats.pop(_ALL_ROWS)["by_label"]
        priors = {
            i: count / sum(label_counts)
            for i, count in enumerate(label_counts)
            if count
        }
        smoothed_counts = (
            F.col("by_label")[i] / prior + SMOOTHING_ROWS for i, prior in priors.items()
        )
        scores = F.array(
            *(
                F.log(count / (F.col("total") + SMOOTHING_ROWS))
                for count in smoothed_counts
            )
        )
        evidence = {}
        for feature in (name for name in features if name in feature_stats):
            lookup = counts.filter(F.col("feature") == feature).select("value", scores)
            evidence[feature] = (
                F.broadcast(lookup)
                if feature_stats[feature]["bytes"] < BROADCAST_BYTES
                else lookup
            )
        return cls(
            [labels[i] for i in priors],
            [log(prior) for prior in priors.values()],
            evidence,
        )

    def with_prediction(
        self, df: DataFrame, name: str, data_type: str = "string"
    ) -> DataFrame:
        """Add the most likely label; it is null only if the training data had no labelled rows."""
        if not self.labels:
            return df.withColumn(name, F.lit(None).cast(data_type))
        best_position = F.array_position("_scores", F.array_max("_scores")).cast("int")
        prediction = F.element_at(
            nested_literal(self.labels, f"array<{data_type}>"), best_position
        )
        return self._with_scores(df).select(*df.columns, prediction.alias(name))

    def with_probability(self, df: DataFrame, name: str, label: object) -> DataFrame:
        """Add the probability of one label, always strictly between 0 and 1."""
        if label not in self.labels:
            log_odds = F.lit(-MAX_LOG_ODDS if self.labels else 0.0)
            return df.withColumn(name, _logistic(log_odds))
        index = self.labels.index(label)
        scores = [F.col("_scores")[i] for i in range(len(self.labels))]
        odds_against = sum(
            (
                F.exp(score - scores[index])
                for score in scores[:index] + scores[index + 1 :]
            ),
            F.lit(0.0),
        )
        log_odds = F.greatest(
            F.least(-F.log(odds_against), F.lit(MAX_LOG_ODDS)), F.lit(-MAX_LOG_ODDS)
        )
        return self._with_scores(df).select(
            *df.columns, _logistic(log_odds).alias(name)
        )

    def _with_scores(self, df: DataFrame) -> DataFrame:
        scores = [F.lit(log_prior) for log_prior in self.log_priors]
        for feature, lookup in self.evidence.items():
            value_col, evidence_col = f"_value_of_{feature}", f"_from_{feature}"
            df = df.join(
                lookup.toDF(value_col, evidence_col),
                F.col(feature).cast("string") == F.col(value_col),
                "left",
            )
            scores = [
                score + F.coalesce(F.col(evidence_col)[i], F.lit(0.0))
                for i, score in enumerate(scores)
            ]
        return df.withColumn("_scores", F.array(*scores))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
