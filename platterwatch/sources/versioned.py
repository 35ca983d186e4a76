"""A versioned table with atomic overwrite and merge.

Spark's overwrite mode deletes the old files before the new ones are committed, and cannot read from the table it
overwrites. Here every write goes to a hidden staging folder, and a small commit file then records which ``version=...``
subfolders hold each partition. A job that stops before committing leaves the table unchanged. After the commit,
the new subfolders are moved into place and the superseded ones are hidden, so reading the table path or a
partition path directly returns only the current data.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from platterwatch.sources.files import Folder

# Reduces a DataFrame to one row per key, preserving its schema.
Combine = Callable[[DataFrame], DataFrame]

_COMMITS = "_commits"
_PENDING = "_pending"
_SUPERSEDED = "_superseded"

# Number of commits to retain a superseded folder for, so that in-flight reads can finish.
_RETAINED_COMMITS = 10


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)
    loads: list[str] = field(default_factory=list)
    moves: dict[str, str] = field(default_factory=dict)

    def folders(self, partitions: Collection[str] | None = None) -> set[str]:
        partition_names = self.partitions if partitions is None else partitions
        return {folder for name in partition_names for folder in self.partitions[name]}

    def without(self, partition_names: Collection[str]) -> dict[str, list[str]]:
        return {
            name: folders
            for name, folders in self.partitions.items()
            if name not in partition_names
        }


class VersionedTable:
    """A table stored at ``path``, optionally partitioned by one column. Assumes a single writer at a time.

    An instance deletes only the superseded files that it wrote. ``superseded()`` lists the rest. A ``live`` table is
    read through this class while a stream writes to it, so its superseded folders stay in place for concurrent readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str | bool] | None = None,
        live: bool = False,
    ) -> None:
        self.spark = spark
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self._format = file_format
        self._options = dict(options or {})
        self._live = live
        self._head = _Commit()
        self._written: set[str] = set()
        self._retired: deque[set[str]] = deque()

    def create(self, template_df: DataFrame) -> None:
        """Create an empty table with the schema of ``template_df`` if the table does not exist."""
        if not self._latest().number:
            self._record(_Commit(1, dict(template_df.dtypes), self.partition_by))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only ``partitions`` (keys of ``locations()``). Supports partition pruning."""
        head = self._latest()
        if not head.number:
            raise FileNotFoundError(
                f"no table has been committed in {self._folder.path}"
            )
        paths = [self._folder / folder for folder in sorted(head.folders(partitions))]
        if not paths:
            null_columns = [
                lit(None).cast(dtype).alias(name)
                for name, dtype in head.columns.items()
            ]
            return self.spark.range(0).select(*null_columns)
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in head.columns.items())
        df = self.spark.read.load(
            paths, self._format, schema, basePath=self._folder.path, **self._options
        )
        return df.select(*head.columns)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that rows of ``df`` belong to. Partition values must be numbers or dates."""
        values = df.select(col(self.partition_by).cast("string")).distinct().collect()
        return {
            f"{self.partition_by}={value}" for (value,) in values
        } & self._latest().partitions.keys()

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._latest().number

    @property
    def loads(self) -> set[str]:
        """The IDs of the committed loads."""
        return set(self._latest().loads)

    def locations(self) -> dict[str, list[str]]:
        """Return the current folders of each partition, for tools that read the files directly."""
        partitions = self._latest().partitions
        return {
            name: [self._folder / folder for folder in folders]
            for name, folders in partitions.items()
        }

    def superseded(self) -> list[str]:
        """List the version folders that the latest commit no longer references."""
        active_folders = self._latest().folders()
        roots = ["", f"{_SUPERSEDED}/"]
        if self.partition_by:
            roots = [
                f"{root}{name}/" for root in roots for name in self._folder.names(root)
            ]
        versions = (
            root + name
            for root in roots
            for name in self._folder.names(root)
            if name.startswith("version=")
        )
        return [
            self._folder / version
            for version in versions
            if version not in active_folders
        ]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        head = self._latest()
        self._commit(head, df, self._write(head, df), loads=[])

    def replace_partitions(
        self, df: DataFrame, partition_names: Collection[str] = ()
    ) -> None:
        """Overwrite only the partitions present in ``df`` or listed in ``partition_names``."""
        head = self._latest()
        self._commit(
            head, df, head.without(partition_names) | self._write(head, df), head.loads
        )

    def drop_partitions(self, partition_names: Collection[str]) -> None:
        """Drop the given partitions (keys of ``locations()``) from the table."""
        head = self._latest()
        if partition_names:
            self._commit(head, self.read(()), head.without(partition_names), head.loads)

    def append(
        self, df: DataFrame, batch_key: str | None = None, retain_keys: bool = False
    ) -> None:
        """Append ``df`` to the table, skipping a retry of the last batch with the same ``batch_key``.

        Loads can be retried in any order, so they set ``retain_keys`` to keep the keys of earlier loads too.
        """
        head = self._latest()
        if batch_key not in head.loads:
            updated = {
                name: head.partitions.get(name, []) + added
                for name, added in self._write(head, df).items()
            }
            self._commit(
                head,
                df,
                head.partitions | updated,
                [*head.loads, batch_key] if retain_keys else [batch_key],
            )

    def merge(
        self,
        updates_df: DataFrame,
        combine: Combine,
        load_id: str | Collection[str] = (),
    ) -> None:
        """Merge ``updates_df``, which must match the table's schema, into the affected partitions.

        ``combine`` reduces the union of the existing rows and the updates. If it is not idempotent, pass a ``load_id``
        for the updates, or one for each of their parts, so that an already committed load is skipped.
        The updates are read twice, once just to find their partitions, so cache them if they are expensive to compute.
        """
        head = self._latest()
        load_ids = {load_id} if isinstance(load_id, str) else set(load_id)
        if load_ids.isdisjoint(head.loads):
            df = combine(
                self._touched_by(updates_df).unionByName(updates_df)
                if head.partitions
                else updates_df
            )
            self._commit(
                head,
                df,
                head.partitions | self._write(head, df),
                [*head.loads, *sorted(load_ids)],
            )
        elif not load_ids.issubset(head.loads):
            raise ValueError(f"a part of this load is in {self._folder.path} already")

    def _touched_by(self, updates_df: DataFrame) -> DataFrame:
        if self.partition_by is None:
            return self.read()
        partition_values = [
            value
            for (value,) in updates_df.select(self.partition_by).distinct().collect()
        ]
        return self.read().filter(col(self.partition_by).isin(partition_values))

    def _latest(self) -> _Commit:
        # Streams produce many commits. They are numbered consecutively, so use exponential search to find the latest.
        number, step = self._head.number, 1
        while step:
            found = self._folder.exists(_commit_file(number + step))
            number, step = (number + step, step * 2) if found else (number, step // 2)
        if number > self._head.number:
            head = _Commit(**json.loads(self._folder.read_text(_commit_file(number))))
            if head.partition_by != self.partition_by:
                raise ValueError(
                    f"{self._folder.path} is divided by {head.partition_by}, not {self.partition_by}"
                )
            self._adopt(head)
        return self._head

    def _commit(
        self,
        head: _Commit,
        df: DataFrame,
        partitions: dict[str, list[str]],
        loads: list,
    ) -> None:
        commit = _Commit(
            head.number + 1,
            dict(df.dtypes),
            self.partition_by,
            partitions,
            list(filter(None, loads)),
        )
        added = commit.folders() - head.folders()
        dropped = head.folders() - commit.folders()
        commit.moves.update({_staging_path(folder): folder for folder in added})
        commit.moves.update(
            {
                folder: self._resting_place(folder)
                for folder in dropped
                if not self._live
            }
        )
        self._record(commit)
        for version in {folder.rpartition("/")[2] for folder in added}:
            self._folder.remove(_staging_path(version))
        self._written |= added
        self._retire(dropped)

    def _record(self, commit: _Commit) -> None:
        if not self._folder.write_if_absent(
            _commit_file(commit.number), json.dumps(asdict(commit))
        ):
            raise self._overtaken()
        self._adopt(commit)

    def _overtaken(self) -> RuntimeError:
        return RuntimeError(
            f"another job changed {self._folder.path} meanwhile; run this one again"
        )

    def _adopt(self, commit: _Commit) -> None:
        """Apply a commit's folder moves. If interrupted, the next job to open the table completes them."""
        for source, target in commit.moves.items():
            if self._folder.exists(source):
                self._folder.move_if_absent(source, target)
        self._head = commit

    def _write(self, head: _Commit, df: DataFrame) -> dict[str, list[str]]:
        version = f"version={head.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        # Rebalancing writes one file for a small partition and splits a large one across many tasks.
        writer = (
            df.hint("rebalance", self.partition_by) if self.partition_by else df
        ).write
        try:
            writer.save(
                self._folder / _staging_path(version),
                self._format,
                partitionBy=self.partition_by,
                **self._options,
            )
        except Py4JJavaError as error:
            # A merge fails here if a concurrent writer has moved the version that it is reading.
            if self._folder.exists(_commit_file(head.number + 1)):
                raise self._overtaken() from error
            raise
        if self.partition_by is None:
            return {"": [version]}
        staged_partitions = {
            name: [f"{name}/{version}"]
            for name in self._folder.names(_staging_path(version))
        }
        if not staged_partitions:
            self._folder.remove(_staging_path(version))
        return staged_partitions

    def _resting_place(self, folder: str) -> str:
        return folder if self._live else f"{_SUPERSEDED}/{folder}"

    def _retire(self, folders: set[str]) -> None:
        self._retired.append(folders & self._written)
        self._written -= folders
        if len(self._retired) > _RETAINED_COMMITS:
            for folder in self._retired.popleft():
                self._folder.remove(self._resting_place(folder))


def _staging_path(folder: str) -> str:
    """Return the staging path for ``[<partition>/]<version>``. Spark nests the partition inside the version."""
    return "/".join([_PENDING, *reversed(folder.split("/"))])


def _commit_file(number: int) -> str:
    return f"{_COMMITS}/{number:012d}.json"


def store(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored contents."""
    table = VersionedTable(df.sparkSession, path, partition_by)
    table.replace(df)
    return table.read()
