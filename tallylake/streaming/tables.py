"""Parquet output tables for streaming queries, with exactly-once micro-batch writes.

Growing tables are partitioned, and a batch reads and overwrites only the affected partitions. All its changes are
committed in one ``StagedRewrite`` together with the batch ID, so a replayed batch is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.operators.conform import conform
from tallylake.session import get_shuffle_partitions
from tallylake.sources.rewrites import StagedRewrite, recover_pending_commits
from tallylake.sources.storage import Folder, OwnedFolder

_LAST_BATCH = "_last_batch"


class OutputTable(NamedTuple):
    """A Parquet table in the ``name`` subdirectory of a stream's output, optionally partitioned by ``partition``."""

    name: str
    schema: str
    partition: str | None = None

    def partitions(self, spark: SparkSession, output_dir: str) -> list[str]:
        """Return the existing partition values."""
        names = (Folder(spark, output_dir) / self.name).names()
        prefix = f"{self.partition}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(
        self,
        spark: SparkSession,
        output_dir: str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the whole table or the given partitions, excluding the partition column."""
        schema = StructType.fromDDL(self.schema)
        table_dir = Folder(spark, output_dir) / self.name
        if partitions is None:
            paths = [table_dir.path] if table_dir.exists() else []
        else:
            existing_partitions = set(partitions).intersection(
                self.partitions(spark, output_dir)
            )
            paths = [
                f"{table_dir.path}/{self.partition}={value}"
                for value in sorted(existing_partitions)
            ]
        if not paths:
            return conform(spark.range(0).limit(0), {}, schema)
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def replace(
        self, rewrite: StagedRewrite, df: DataFrame, partitions: Collection[str] = ()
    ) -> None:
        """Stage an overwrite of the given partitions, or of the whole table if it is unpartitioned."""
        if self.partition:
            self._write(rewrite, df, [self.partition], len(partitions))
            rewrite.replaces(
                f"{self.name}/{self.partition}={value}" for value in partitions
            )
        else:
            df.select(StructType.fromDDL(self.schema).names).write.parquet(
                (rewrite.new / self.name).path
            )
            rewrite.replaces([self.name])

    def append(
        self,
        rewrite: StagedRewrite,
        df: DataFrame,
        partitions: Collection[str],
        batch_id: int,
    ) -> None:
        """Stage an append to the given partitions, writing to a per-batch subdirectory in each."""
        self._write(
            rewrite,
            df.withColumn("batch", F.lit(batch_id)),
            [self.partition, "batch"],
            len(partitions),
        )
        rewrite.replaces(
            f"{self.name}/{self.partition}={value}/batch={batch_id}"
            for value in partitions
        )

    def _write(
        self,
        rewrite: StagedRewrite,
        df: DataFrame,
        partition_cols: list[str],
        num_partitions: int,
    ) -> None:
        """Write one file per partition, or salt the rows across tasks when there are few partitions."""
        columns = StructType.fromDDL(self.schema).names
        num_tasks = get_shuffle_partitions(df.sparkSession)
        salt = F.pmod(
            F.hash(*columns), F.lit(max(num_tasks // max(num_partitions, 1), 1))
        )
        repartitioned_df = df.select(*columns, *partition_cols).repartition(
            num_tasks, self.partition, salt
        )
        repartitioned_df.write.parquet(
            (rewrite.new / self.name).path, partitionBy=partition_cols
        )


def make_idempotent_batch_writer(
    output_dir: str, process_batch: Callable[[DataFrame, StagedRewrite, int], None]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that updates the tables under ``output_dir`` exactly once per batch.

    ``process_batch`` receives the batch (safe to read repeatedly), the staged rewrite to write to, and the batch ID.
    Replaced directories are deleted if this run wrote all of them; otherwise they are retained as a previous version.
    """
    written_dirs: set[str] = set()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        recover_pending_commits(spark, output_dir)
        last_batch_id = max(
            map(int, (Folder(spark, output_dir) / _LAST_BATCH).names()), default=-1
        )
        if last_batch_id > batch_id:
            raise ValueError(
                f"{output_dir} is ahead of the stream; an output belongs to one checkpoint folder"
            )
        if last_batch_id == batch_id:
            # The batch is already committed, but must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("overwrite").save()
            return

        rewrite = StagedRewrite(spark, output_dir)
        batch_dir = OwnedFolder(rewrite.stage, "batch")
        batch_df.write.parquet(batch_dir.path, mode="append")
        process_batch(
            spark.read.schema(batch_df.schema).parquet(batch_dir.path),
            rewrite,
            batch_id,
        )
        batch_dir.remove()
        (rewrite.new / _LAST_BATCH).mark(str(batch_id))
        rewrite.replaces([_LAST_BATCH])
        replaces_prior_run = any(
            (rewrite.root / name).exists()
            for name in set(rewrite.folders) - written_dirs
        )
        rewrite.commit()
        written_dirs.update(name for name in rewrite.folders if "/batch=" not in name)
        if not replaces_prior_run:
            rewrite.stage.remove()

    return write_batch
