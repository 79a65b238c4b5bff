"""Analyses of form submissions: completion times and tokens that share devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.submissions import is_answer
from tallylake.operators.components import connected_components
from tallylake.operators.frequencies import sum_counts_by
from tallylake.operators.joins import salted_join
from tallylake.questionnaire import EDITION
from tallylake.sources.storage import materialize

DURATION_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
QUANTILE_ACCURACY = 2_000


def approx_duration_quantiles(submissions: DataFrame) -> DataFrame:
    """Compute approximate percentiles of completion time in seconds per edition, deduplicating submissions.

    Each is an observed duration with a relative rank error of at most ``1 / QUANTILE_ACCURACY``.
    """
    timed_submissions = submissions.filter(is_answer() & F.isnotnull("duration_s"))
    fractions = [percentile / 100 for percentile in DURATION_PERCENTILES]
    deduplicated = timed_submissions.select(
        "submission_id", EDITION, "duration_s"
    ).distinct()
    edition_stats = deduplicated.groupBy(EDITION).agg(
        F.count("*").alias("total"),
        F.percentile_approx("duration_s", fractions, QUANTILE_ACCURACY).alias("found"),
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(DURATION_PERCENTILES)), "found"))
    return edition_stats.select(
        "*", quantiles.alias("percentile", "duration_s")
    ).select(EDITION, "percentile", "total", "duration_s")


def linked_token_groups(submissions: DataFrame) -> DataFrame:
    """Group ids into connected components, linked directly or transitively by shared devices.

    Each id gets its group's smallest id as ``group_id``, along with the group's id and device counts.
    """
    id_devices = materialize(
        submissions.filter(F.isnotnull("id")).select("id", "device_id").distinct(),
        "device-uses",
    )
    edges = _links_to_owners(id_devices.filter(F.isnotnull("device_id")))
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "id"
    )
    members = materialize(
        _owned_devices(id_devices, edges).join(components, "id", "left"),
        "group-members",
    )

    linked = members.filter(F.isnotnull("component"))
    groups = linked.groupBy("component").agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("total"),
        F.sum("devices").alias("devices"),
    )
    grouped = salted_join(
        linked.drop("devices"), groups, ["component"], "inner", key_sizes=groups
    )
    singletons = members.filter(F.isnull("component")).withColumns(
        {"group_id": F.col("id"), "total": F.lit(1)}
    )
    return grouped.unionByName(singletons).select(
        "id", "group_id", F.col("total").alias("group_size"), "devices"
    )


def _links_to_owners(id_devices: DataFrame) -> DataFrame:
    """Link each device's other ids to its smallest id (``owner``), so n ids produce n - 1 edges instead of n^2."""
    devices = id_devices.groupBy("device_id").agg(
        F.min("id").alias("owner"), F.count("*").alias("total")
    )
    shared_devices = materialize(devices.filter(F.col("total") > 1), "shared-devices")
    with_owners = salted_join(
        id_devices, shared_devices, ["device_id"], "inner", key_sizes=shared_devices
    )
    return materialize(
        with_owners.filter(F.col("id") != F.col("owner")).select("id", "owner"), "links"
    )


def _owned_devices(id_devices: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each id's ``devices``, excluding those owned by another id so that each device is counted once."""
    increments = id_devices.select(
        "id", F.isnotnull("device_id").cast("int").alias("total")
    )
    decrements = edges.select("id", F.lit(-1).alias("total"))
    return sum_counts_by(increments.unionByName(decrements), "id", name="devices")
