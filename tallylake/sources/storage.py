"""Hadoop file system helpers, and materialized intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
_BLOCK_FOLDERS: ContextVar[list[OwnedFolder]] = ContextVar("block_folders")


class Folder:
    """A folder on any file system that the session can access: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Folder:
        child = Folder.__new__(Folder)
        child.path, child._spark, child._files = (
            f"{self.path}/{name}",
            self._spark,
            self._files,
        )
        child._location = self._location.suffix(f"/{name}")
        return child

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the form Spark reports for input files."""
        return self._files.makeQualified(self._location).toString()

    def holds(self, other: Folder) -> bool:
        """Return whether ``other`` is this folder or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def move_to(self, target: Folder) -> None:
        """Rename this folder, if it exists. A partial move on an object store is resumed file by file."""
        if not self.exists():
            return
        if target.exists() and not self.is_file():
            for name in set(self.names()) - set(target.names()):
                (self / name).move_to(target / name)
            return
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        with closing(
            self._files.create(self._location.suffix(f"/{name}"), True)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._location.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._location).getLength()

    def mark(self, marker: str) -> None:
        """Create an empty marker file in this folder. Spark ignores names that start with ``_``."""
        self._files.create(self._location.suffix(f"/{marker}"), True).close()

    def is_marked(self, marker: str) -> bool:
        return self._files.exists(self._location.suffix(f"/{marker}"))


class OwnedFolder(Folder):
    """A uniquely named folder created by this run. Only these folders can be deleted."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent._spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._location)


def validate_no_path_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise ``ValueError`` if overwriting the output would delete an input or write files inside one."""
    target = Folder(spark, output_path)
    for source in (Folder(spark, path) for path in input_paths):
        if target.holds(source) or source.holds(target):
            raise ValueError(
                f"the output {output_path} overlaps the input {source.path}"
            )


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that the session names in ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may go without one; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallylake-"))
    return Folder(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage and return its path. It is deleted when the application exits."""
    return _create_owned_scratch_folder(spark, prefix).path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table in shared storage and read it back.

    This truncates lineage in a way that survives executor loss. It also gives the planner accurate
    size statistics, so a join broadcasts the result only if it is small.
    """
    folder = _create_owned_scratch_folder(df.sparkSession, prefix)
    _BLOCK_FOLDERS.get([]).append(folder)
    path = f"{folder.path}/rows"
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _TABLE_FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_bucketed(
    df: DataFrame, prefix: str, bucket_col: str, num_buckets: int
) -> DataFrame:
    """Like ``materialize``, but bucket the table so it is read back partitioned by ``bucket_col`` without a shuffle.

    Spark keeps bucketing metadata only in its catalog, so the table is registered there until it is resolved.
    """
    spark = df.sparkSession
    name = f"tallylake_scratch_{uuid4().hex}"
    folder = _create_owned_scratch_folder(spark, prefix)
    _BLOCK_FOLDERS.get([]).append(folder)
    df.write.bucketBy(num_buckets, bucket_col).saveAsTable(
        name, "parquet", path=f"{folder.uri}/rows"
    )
    materialized_df = spark.table(name)
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    _TABLE_FOLDERS[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. Call only once nothing will read them again."""
    for df in dfs:
        _TABLE_FOLDERS.pop(df).remove()


@contextmanager
def released_afterwards() -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block, so long-running jobs do not leak storage."""
    folders: list[OwnedFolder] = []
    token = _BLOCK_FOLDERS.set(folders)
    try:
        yield
    finally:
        _BLOCK_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()


def _create_owned_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    folder = OwnedFolder(get_shared_folder(spark), prefix)
    folder.remove_on_exit()
    return folder
