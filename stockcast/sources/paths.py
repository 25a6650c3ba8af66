"""Paths on any Hadoop-compatible file system, and scratch space shared across the cluster."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_scoped_scratch_paths: ContextVar[list[StorePath] | None] = ContextVar(
    "short_lived", default=None
)


class StorePath:
    """A ``pathlib``-like handle for the few metadata calls that jobs make outside Spark's readers."""

    def __init__(self, spark: SparkSession, location: str | StorePath) -> None:
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StorePath:
        return StorePath(self.spark, f"{self._location}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark's readers treat every path as a glob."""
        return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self._location)

    @property
    def looks_like_glob(self) -> bool:
        """Whether the path has glob characters. One such file makes Spark's file stream read its batch twice."""
        return self.pattern != self._location

    @property
    def absolute(self) -> str:
        """The absolute path, without scheme or host."""
        fs, path = self._open()
        return fs.makeQualified(path).toUri().getPath()

    def sibling(self, name: str) -> StorePath:
        """Return the path with the given name in the same parent folder."""
        return StorePath(self.spark, self._location.removesuffix(self.name) + name)

    def draft(self) -> StorePath:
        """Return a unique, hidden sibling path for staging output before it is renamed to this path."""
        return self.sibling(f"_draft-{uuid.uuid4().hex}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._open()
        return fs.exists(path)

    def file_size(self) -> int:
        """Return the file size in bytes, or 0 for a folder."""
        fs, path = self._open()
        status = fs.getFileStatus(path)
        return status.getLen() if status.isFile() else 0

    def stamp(self) -> str:
        """Return a fingerprint of the modification time and size, which changes when a file is rewritten."""
        fs, path = self._open()
        return f"{fs.getFileStatus(path).getModificationTime()}-{fs.getContentSummary(path).getLength()}"

    def make_folder(self) -> None:
        """Create this folder if it does not exist."""
        fs, path = self._open()
        fs.mkdirs(path)

    def entries(self) -> dict[str, bool]:
        """Map each name in this folder to whether it is a folder, skipping names that Spark treats as hidden."""
        fs, path = self._open()
        if not fs.exists(path):
            return {}
        listing = {
            status.getPath().getName(): status.isDirectory()
            for status in fs.listStatus(path)
        }
        return {
            name: is_folder
            for name, is_folder in listing.items()
            if not name.startswith(("_", "."))
        }

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Atomically create a small text file."""
        staging_path = self.draft()
        fs, path = staging_path._open()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_path.move_to(self)

    def move_to(self, target: StorePath) -> None:
        """Rename within one file system. An existing target is never overwritten."""
        fs, path = self._open()
        _, destination = target._open()
        if fs.exists(destination):
            raise FileExistsError(str(target))
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not move {self} to {target}")

    def _open(self) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_folder(spark: SparkSession, prefix: str) -> StorePath:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application.

    A local session without that setting gets a temporary folder. A cluster must name a shared one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockcast-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = StorePath(spark, checkpoint_dir) / f"{prefix}-{uuid.uuid4().hex}"
    fs, path = folder._open()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(folder)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created in this context so long-running streams don't accumulate them."""
    scratch_paths: list[StorePath] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for fs, path in (folder._open() for folder in scratch_paths):
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def resolve_work_folder(
    spark: SparkSession, location: str | None, prefix: str
) -> StorePath:
    """Return a job's output folder: ``location`` if given, otherwise a new scratch folder."""
    return (
        StorePath(spark, location) if location else create_scratch_folder(spark, prefix)
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch space as Parquet and read it back.

    Downstream steps then start from a table that survives executor loss, has a known size and supports
    column pruning.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, prefix)
    df.write.mode("append").parquet(str(folder))
    return spark.read.schema(df.schema).parquet(folder.pattern)
