"""Directory and table utilities for the cluster's shared storage.

Intermediate results are *staged*: materialized as Parquet under `spark.checkpoint.dir`. Unlike cached blocks, they
survive executor loss, give the optimizer accurate size statistics and allow column pruning.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowrelay.sizes import is_small

SHARED_FOLDER = "spark.checkpoint.dir"
_SINGLE_MACHINE_MASTERS = ("local", "local-cluster")

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


class Folder:
    """A directory on any Hadoop file system. An instance can delete only the entries that it created."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._removable: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know Hadoop's default file system."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def holds(self, name: str = ".") -> bool:
        """Check whether the entry `name` exists. Defaults to checking the directory itself."""
        return self._files.exists(self._to_path(self / name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        return sorted(self._visible_names())

    def is_empty(self) -> bool:
        """Check whether the directory has no visible entries, without fetching every name."""
        return next(self._visible_names(), None) is None

    def size_of(self, name: str) -> int:
        """Return the total size of an entry in bytes, including nested files."""
        return self._files.getContentSummary(self._to_path(self / name)).getLength()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, and any missing parent directories, on this directory's file system."""
        with closing(self._files.create(self._to_path(path), False)) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._to_path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def save_json(self, name: str, value: object) -> None:
        """Publish a small JSON file unless it already exists."""
        self.write_once(
            name, lambda temp_path: self.write_text(temp_path, json.dumps(value))
        )

    def load_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_text(name))

    def until_exit(self) -> str:
        """Create a scratch directory that is deleted recursively when this process's Spark JVM exits."""
        path = self / f"scratch-{uuid.uuid4().hex}"
        self._files.mkdirs(self._to_path(path))
        self._files.deleteOnExit(self._to_path(path))
        return path

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique temporary path that is hidden from readers. Unpublished contents are deleted on exit."""
        name = f"_drafts/{uuid.uuid4().hex}"
        self._removable.add(name)
        try:
            yield self / name
        finally:
            self.remove(name)

    def publish(self, temp_path: str, name: str, removable: bool = False) -> None:
        """Publish `temp_path` as `name` with a single rename, the same way Spark commits its checkpoints."""
        if not self.holds():
            self._files.mkdirs(self._to_path(self.path))
        if self.holds(name) or not self._files.rename(
            self._to_path(temp_path), self._to_path(self / name)
        ):
            raise OSError(
                f"cannot publish {self / name}; is a second job writing to this folder?"
            )
        if removable:
            self._removable.add(name)

    def write_once(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` with a temporary path and publish the result as `name`, unless that entry already exists."""
        if not self.holds(name):
            with self.draft() as temp_path:
                write_fn(temp_path)
                self.publish(temp_path, name)

    def remove(self, name: str) -> None:
        """Delete an entry that this instance published as `removable`."""
        if name not in self._removable:
            raise ValueError(
                f"{self / name} was not made by this job, so it is not removed"
            )
        self._removable.remove(name)
        self._files.delete(self._to_path(self / name), True)

    def _visible_names(self) -> Iterator[str]:
        entries = (
            self._files.listStatus(self._to_path(self.path)) if self.holds() else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith(("_", ".")))


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_FOLDER, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] not in _SINGLE_MACHINE_MASTERS:
        raise RuntimeError(
            f"set {SHARED_FOLDER} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowrelay-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return _get_app_folder(spark) / f"{label}-{uuid.uuid4().hex}"


def _get_app_folder(spark: SparkSession) -> Folder:
    return Folder(spark, f"{shared_folder(spark)}/rowrelay")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fail instead of overwriting if `path` already exists."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return table.select(*rows.columns) if partition_by else table


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` in the checkpoint directory, truncating the lineage.

    The staged table is deleted when the enclosing `scratch_scope` exits, or at process exit if there is none.
    """
    scratch_dir = (
        _scratch_folder.get() or _get_app_folder(rows.sparkSession).until_exit()
    )
    return write_table(rows, f"{scratch_dir}/{uuid.uuid4().hex}", partition_by)


def stage_if_large(rows: DataFrame) -> DataFrame:
    """Stage `rows` if its sources are large, so that downstream planning uses the result's actual size."""
    return rows if is_small(rows) else stage(rows)


def stage_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage `rows` and count them during the write. If `condition` is given, count only the matching rows."""
    observation = Observation()
    count_expr = F.count_if(F.lit(True) if condition is None else condition).alias(
        "rows"
    )
    return stage(rows.observe(observation, count_expr)), observation.get["rows"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block when it exits. Results must be consumed within the block."""
    with _get_app_folder(spark).draft() as scratch_dir:
        token = _scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_folder.reset(token)
