"""The silver layer (one Parquet table per edition) and the gold layer (one table, partitioned by edition)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallylake.questionnaire import EDITION, EDITIONS, GOLD_SCHEMA, Edition
from tallylake.session import MAX_CONCURRENT_WRITERS_KEY, DEFAULT_SPARK_CONF
from tallylake.sources.rewrites import StagedRewrite, recover_pending_commits
from tallylake.sources.storage import Folder
from tallylake.sources.tables import table_path

# Prefix added by stores that do not allow column names to start with a digit.
DIGIT_PREFIX = "q_"
# Row-level lineage columns. Silver stores them with a prefix that cannot collide with a cleaned header.
TRACE_COLUMNS = {"file_name": StringType(), "record_no": LongType()}
TRACE_PREFIX = "_"
TRACED_GOLD_SCHEMA = StructType(
    [*(StructField(*column) for column in TRACE_COLUMNS.items()), *GOLD_SCHEMA]
)

# Commit log directories of Spark's file sink and the CSV ingestion stream.
SINK_LOG = "_spark_metadata"
INBOX_LOG = "_deliveries"

# Marker files that track the progress of a silver load.
_STARTED_MARKER_PREFIX = "_BEGUN_"
_LOADED_MARKER = "_LOADED"
_VERSION_MARKER_PREFIX = "_VERSION_"


def silver_path(silver_dir: str, edition: str) -> str:
    """Return the path of an edition's silver table."""
    return table_path(silver_dir, f"silver_{edition}")


def read_silver(
    spark: SparkSession, silver_dir: str, editions: Iterable[Edition] = EDITIONS
) -> dict[str, DataFrame]:
    """Read the silver tables, keyed by edition name. Raises ``ValueError`` if any load is incomplete."""
    tables = {}
    for edition in editions:
        table_folder = Folder(spark, silver_path(silver_dir, edition.name))
        load_started = Folder(spark, silver_dir).is_marked(
            _STARTED_MARKER_PREFIX + edition.name
        )
        if load_started and not table_folder.is_marked(_LOADED_MARKER):
            raise ValueError(
                f"the load of {table_folder.path} did not finish; run it again"
            )
        tables[edition.name] = spark.read.parquet(table_folder.path)
    return tables


def list_silver_editions(
    spark: SparkSession, silver_dir: str, editions: Iterable[Edition] = EDITIONS
) -> list[Edition]:
    """Return the editions that have a table in ``silver_dir``."""
    return [
        edition
        for edition in editions
        if Folder(spark, silver_path(silver_dir, edition.name)).exists()
    ]


@contextmanager
def loading_silver(
    spark: SparkSession, silver_dir: str, edition: str, version: str
) -> Iterator[str]:
    """Yield the path for overwriting an edition's table, and mark it as loaded if the block succeeds.

    ``version`` identifies the table's source data and is checked by ``has_silver``.
    """
    table_folder = Folder(spark, silver_path(silver_dir, edition))
    Folder(spark, silver_dir).mark(_STARTED_MARKER_PREFIX + edition)
    yield table_folder.path
    table_folder.mark(_LOADED_MARKER)
    table_folder.mark(_VERSION_MARKER_PREFIX + version)


def has_silver(
    spark: SparkSession, silver_dir: str, edition: str, version: str
) -> bool:
    """Return whether the given version of the edition's table was fully loaded."""
    return Folder(spark, silver_path(silver_dir, edition)).is_marked(
        _VERSION_MARKER_PREFIX + version
    )


def resolve_silver_column(silver_df: DataFrame, name: str) -> str:
    """Return the silver column name for a cleaned header."""
    prefixed = DIGIT_PREFIX + name
    return (
        prefixed
        if name[0].isdigit()
        and name not in silver_df.columns
        and prefixed in silver_df.columns
        else name
    )


def read_gold(spark: SparkSession, gold_dir: str, traced: bool = False) -> DataFrame:
    """Read the gold table, keeping the edition a string even if all partition values look numeric.

    ``traced`` adds each row's file name and record number, which are null unless recorded at load time.
    """
    return spark.read.schema(TRACED_GOLD_SCHEMA if traced else GOLD_SCHEMA).parquet(
        gold_dir
    )


def has_trace_columns(spark: SparkSession, gold_dir: str) -> bool:
    """Return whether any gold edition has the lineage columns, checking one file per partition."""
    sample_files = {
        path.rpartition("/")[0]: unquote(path)
        for path in read_gold(spark, gold_dir).inputFiles()
    }
    stored_columns = (
        spark.read.parquet(*sample_files.values(), mergeSchema=True).columns
        if sample_files
        else []
    )
    return TRACE_COLUMNS.keys() <= set(stored_columns)


def write_by_edition(df: DataFrame, path: str, split_by: Sequence[str] = ()) -> None:
    """Overwrite the whole table at ``path`` with ``df``, partitioned by edition.

    Columns in ``split_by`` become partition levels above the edition.
    """
    _overwrite_partitioned(df, path, [*split_by, EDITION], "static")


def replace_editions(df: DataFrame, gold_dir: str, editions: Iterable[str]) -> None:
    """Overwrite the given edition partitions of the gold table with ``df``, leaving other files untouched.

    The old files are kept until the new ones are written. An edition with no new rows ends up empty.
    """
    _overwrite_partitioned(df, gold_dir, [EDITION], "dynamic")
    for edition in editions:
        edition_df = df.filter(df[EDITION] == edition).drop(EDITION)
        if edition_df.isEmpty():
            edition_df.write.parquet(
                f"{gold_dir}/{EDITION}={edition}", mode="overwrite"
            )


def rewrite_editions(df: DataFrame, gold_dir: str, editions: Iterable[str]) -> None:
    """Overwrite editions like ``replace_editions``, for a DataFrame derived from the gold table itself.

    The data is written once to a staging folder and then moved into place. The replaced partitions are
    kept in the table's hidden ``_rewrites`` folder as its previous version.
    """
    rewrite = StagedRewrite(df.sparkSession, gold_dir)
    write_by_edition(df, rewrite.new.path)
    rewrite.replaces(f"{EDITION}={edition}" for edition in editions)
    rewrite.commit()


def prepare_gold_for_update(spark: SparkSession, gold_dir: str) -> None:
    """Recover an interrupted ``rewrite_editions``. Jobs that update gold in place must call this before reading it.

    Streaming sink tables are rejected, because an in-place update would invalidate the stream's commit log.
    """
    if any(map(Folder(spark, gold_dir).is_marked, (SINK_LOG, INBOX_LOG))):
        raise ValueError(
            f"{gold_dir} is written by a stream and cannot be changed in place"
        )
    recover_pending_commits(spark, gold_dir)


def _overwrite_partitioned(
    df: DataFrame, path: str, partition_cols: Sequence[str], mode: str
) -> None:
    """Overwrite using one concurrent writer per partition, avoiding Spark's default per-task sort.

    The setting is left on the session, since restoring it would break a write planned by another thread.
    """
    if df.sparkSession.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None:
        df.sparkSession.conf.set(
            MAX_CONCURRENT_WRITERS_KEY, DEFAULT_SPARK_CONF[MAX_CONCURRENT_WRITERS_KEY]
        )
    df.write.option("partitionOverwriteMode", mode).parquet(
        path, mode="overwrite", partitionBy=partition_cols
    )
