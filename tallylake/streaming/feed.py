"""Helpers for reading file streams, deduplicating them and starting streaming queries."""

from __future__ import annotations

import re
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallylake.session import session_defaults
from tallylake.sources.csv_folder import CSV_SOURCE_OPTIONS
from tallylake.sources.storage import Folder

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# State holds every id ever seen, so use RocksDB to keep it on disk instead of on the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark ignores new files that are more than a week older than the latest file it has seen.
_NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_QUERY_START_LOCK = Lock()


def get_rate_limit_options(spark: SparkSession) -> dict[str, int]:
    """Return source options that process a backlog in micro-batches of about one input split per core."""
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: int | str
) -> DataFrame:
    """Read a Parquet table as a stream with an explicit schema. ``options`` are passed to the file source."""
    # The file source requires a directory or a glob, so wrap a single file name in a glob.
    source_path = (
        re.sub(r"[^/]+$", r"{\g<0>}", path) if Folder(spark, path).is_file() else path
    )
    return (
        spark.readStream.options(**_NO_AGE_LIMIT_OPTIONS, **options)
        .schema(schema)
        .parquet(source_path)
    )


def stream_csv_paths(
    spark: SparkSession, input_dir: str, **options: int | str
) -> DataFrame:
    """Stream the ``path`` of each new CSV file under ``input_dir``, without opening the file."""
    reader = spark.readStream.format("binaryFile").options(
        **_NO_AGE_LIMIT_OPTIONS, **CSV_SOURCE_OPTIONS, **options
    )
    return reader.schema(_BINARY_FILE_SCHEMA).load(input_dir).select("path")


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null key, however far apart its duplicates arrive. Only the keys are kept in state.

    Streaming deduplication has no map-side step, so all rows of a hot key would go to one task.
    Dropping duplicates within each Arrow batch before the shuffle prevents that skew; only the
    key column is sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, value_set=keys), np.arange(len(keys)))

    return stream_df.filter(is_first_in_batch.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with the trigger interval ``every`` or, if unset, process all available data and stop.

    Restarting with the same checkpoint resumes where the query stopped. ``STATE_STORE_CONF``
    applies to this query unless the session overrides it.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on startup, so a concurrent start must not reset it at that moment.
    with _QUERY_START_LOCK, session_defaults(spark, STATE_STORE_CONF):
        return writer.option("checkpointLocation", checkpoint_dir).start()
