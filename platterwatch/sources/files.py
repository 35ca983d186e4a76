"""Folder operations for any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names passed to methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._entry().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _entry(self, name: str = "") -> JavaObject:
        return self._hadoop_path(self / name)

    @property
    def is_local(self) -> bool:
        """Whether the folder is on the local file system."""
        return self._fs.getUri().getScheme() == "file"

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._fs.isFile(self._entry())

    @property
    def qualified(self) -> str:
        """The normalized, fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._entry()).toString()

    def stamp_files(self, name: str, mtime_ms: int) -> None:
        """Set the modification time of a subfolder's files, which determines the order a file stream reads them in."""
        for file_name in self.names(name):
            self._fs.setTimes(self._entry(f"{name}/{file_name}"), mtime_ms, -1)

    def exists(self, name: str = "") -> bool:
        """Return whether an entry (by default the folder itself) exists."""
        return self._fs.exists(self._entry(name))

    def names(self, name: str = "") -> list[str]:
        """List the entry names in a subfolder in sorted order, excluding those that Spark treats as hidden."""
        statuses = self._fs.listStatus(self._entry(name)) if self.exists(name) else []
        entries = (status.getPath().getName() for status in statuses)
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def make(self, name: str = "") -> None:
        """Create a subfolder (by default the folder itself) and any missing parents."""
        self._fs.mkdirs(self._entry(name))

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._fs.deleteOnExit(self._entry(name))
        return self / name

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only for names that the caller generated and wrote in this run."""
        self._fs.delete(self._entry(name), True)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique hidden name for staging writes, and delete anything left under it on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.remove(name)

    def move_if_absent(self, source: str, target: str) -> bool:
        """Move ``source`` to ``target`` with a single rename unless ``target`` exists. Return whether it was moved."""
        if self.exists(target):
            return False
        self._fs.mkdirs(self._entry(target).getParent())
        try:
            moved = self._fs.rename(self._entry(source), self._entry(target))
        except Py4JJavaError:
            if not self.exists(target):
                raise
            return False
        if not moved and not self.exists(target):
            raise OSError(f"could not rename {self / source} to {self / target}")
        return moved

    def write_if_absent(self, name: str, content: str | bytes) -> bool:
        """Atomically create a small file unless it already exists. Return whether it was created."""
        with self.staging() as staging_file:
            stream = self._fs.create(self._entry(staging_file))
            try:
                stream.write(content.encode() if isinstance(content, str) else content)
            finally:
                stream.close()
            return self.move_if_absent(staging_file, name)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def file_stream_options(batch_limit: int | None) -> dict[str, str]:
    """Build file stream source options that read at most ``batch_limit`` files per micro-batch."""
    limit_options = (
        {} if batch_limit is None else {"maxFilesPerTrigger": str(batch_limit)}
    )
    # By default Spark ignores files modified over a week before the newest one, which could skip restored files.
    return {"maxFileAge": "36500d", **limit_options}
