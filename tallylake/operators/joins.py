"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.session import get_shuffle_partitions

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000
SKEW_SAMPLE_FRACTION = 0.002


def null_safe_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the keys using null-safe equality, so that null matches null.

    Intended for joining group totals back to aggregated rows. Null-safe keys give each side its own
    exchange, which lets adaptive query execution broadcast the lookup if it turns out small, or
    split a skewed partition if it does not.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    key_sizes: DataFrame | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run an inner, left, semi or anti join of a large DataFrame, salting hot keys to spread them across tasks.

    A hot key's rows are salted by their source partition ID, which also splits exact duplicates,
    and its lookup row is replicated for every salt. The result equals that of the unsalted join,
    regardless of which keys are treated as hot and which salt a row gets.

    ``key_sizes`` has the keys and their row count ``total``; without it the sizes are estimated from a sample.
    Only the ``MAX_HOT_KEYS`` largest keys are salted, as no other can hold 0.1% of the rows.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    if key_sizes is None:
        sampled_keys = df.select(*join_keys).sample(SKEW_SAMPLE_FRACTION, seed=0)
        key_sizes = sampled_keys.groupBy(*join_keys).agg(
            (F.count("*") / SKEW_SAMPLE_FRACTION).alias("total")
        )
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in join_keys)
    )
    hot_keys = (
        key_sizes.filter(F.col("total") >= hot_rows)
        .orderBy(F.desc("total"))
        .limit(MAX_HOT_KEYS)
    )
    is_hot = key_hash.isin([row[0] for row in hot_keys.select(key_hash).collect()])

    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(
        "_lane", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = lookup.withColumn(
        "_lane",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*join_keys, "_lane"], how).drop("_lane")
