"""A versioned Parquet table with atomic commits: writes are staged, then published.

Spark stages each write in a new directory. The write becomes visible only when a numbered JSON
manifest listing the table's current data directories is committed::

    <table>/write_id=<id>/section=202403/part-....parquet
    <table>/_versions/00000007.json

Data files are never renamed or modified, so this also works on object stores, and a DataFrame keeps
reading the snapshot it was created from. A table is designed for one writer at a time; a commit that
conflicts with another raises ``ConcurrentWriteError`` and can be retried.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattmart.errors import (
    ConcurrentWriteError,
    TableNotFoundError,
    SchemaMismatchError,
)
from wattmart.operators.rows import observe_metrics
from wattmart.schema.spec import Table
from wattmart.session import create_local_dataframe
from wattmart.sources.files import Location

WRITE_ID_COLUMN = "write_id"
PARTITION_COLUMN = "section"

# Partition for rows with no partition value, such as rows without a date.
DEFAULT_PARTITION = 0


class Token(NamedTuple):
    """Identifies a write so that it is applied only once, even if retried.

    ``writer`` identifies the load or stream, and ``step`` is its increasing batch number.
    """

    writer: str
    step: int = 0


class DataDirectory(NamedTuple):
    """A directory of data files, with the maximum key of the write that created it."""

    write_id: str
    section: int
    greatest_key: int | None

    @property
    def folder(self) -> str:
        return f"{WRITE_ID_COLUMN}={self.write_id}/{PARTITION_COLUMN}={self.section}"


@dataclass(frozen=True)
class TableSnapshot:
    """The state of a table at one version. ``schema`` is None if the table does not exist."""

    number: int = 0
    schema: dict | None = None
    description: str | None = None
    parts: tuple[DataDirectory, ...] = ()
    applied: dict[str, int] = field(default_factory=dict)

    def includes(self, token: Token | None) -> bool:
        return token is not None and self.applied.get(token.writer, -1) >= token.step

    def parts_of(self, sections: Collection[int] | None) -> list[DataDirectory]:
        """Return the data directories of the given partitions, or all of them if ``sections`` is None."""
        return [
            data_dir
            for data_dir in self.parts
            if sections is None or data_dir.section in sections
        ]


class StagedWrite(NamedTuple):
    """An uncommitted write, not yet visible to readers, and the snapshot it is based on."""

    base: TableSnapshot
    parts: tuple[DataDirectory, ...]
    rows: int


class StoredTable:
    """A table defined by ``spec`` and stored at ``path``. ``on_publish`` is called after every commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: Table,
        on_publish: Callable[["StoredTable"], None] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.location = Location(spark, path)
        self._on_publish = on_publish
        self._known = TableSnapshot()
        self._written: set[DataDirectory] = set()

    def current(self) -> TableSnapshot:
        """Return the latest committed snapshot."""
        version = self._known.number or (self.location / "_versions").count_matching(
            "*.json"
        )
        while self._version_file(version + 1).exists():
            version += 1
        if version != self._known.number:
            self._known = self._read_version(version)
        return self._known

    def exists(self) -> bool:
        return self.current().schema is not None

    def row_count(self) -> int:
        return self.read().count()

    def greatest_key(self) -> int:
        """Return an upper bound on the stored integer primary keys, or 0 if the table is empty."""
        return max(
            (
                data_dir.greatest_key
                for data_dir in self._live().parts
                if data_dir.greatest_key is not None
            ),
            default=0,
        )

    def has_applied(self, token: Token | None) -> bool:
        return self.current().includes(token)

    def read(self, sections: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions in ``sections``."""
        snapshot = self._live()
        return self._scan(snapshot, snapshot.parts_of(sections))

    def read_written_after(self, previous_snapshot: TableSnapshot) -> DataFrame:
        """Read the rows written after ``previous_snapshot``, without scanning that snapshot's directories."""
        snapshot = self._live()
        return self._scan(
            snapshot, sorted(set(snapshot.parts).difference(previous_snapshot.parts))
        )

    def section(self) -> Column:
        """Return the expression that computes a row's partition value."""
        partition_expr = self.spec.filed_by() if self.spec.filed_by else F.lit(None)
        return F.coalesce(partition_expr, F.lit(DEFAULT_PARTITION)).alias(
            PARTITION_COLUMN
        )

    def sections(self) -> set[int]:
        """Return the non-empty partitions."""
        return {data_dir.section for data_dir in self._live().parts}

    def sections_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that ``df`` would be written to."""
        return {
            partition for (partition,) in df.select(self.section()).distinct().collect()
        }

    def create(self) -> "StoredTable":
        """Create an empty table if it does not exist."""
        base = self.current()
        if base.schema is None:
            self._record(
                TableSnapshot(
                    base.number + 1, self.spec.schema.jsonValue(), self.spec.description
                )
            )
        return self

    def drop(self) -> None:
        """Drop the table with all its rows, if it exists."""
        base = self.current()
        if base.schema is not None:
            self._record(TableSnapshot(base.number + 1))
            self.discard_superseded(keep_versions=1)

    def append(self, df: DataFrame, token: Token | None = None) -> int:
        """Append ``df``, matching columns by name, and return the number of rows added."""
        return self.replace(df, sections=(), token=token)

    def replace(
        self,
        df: DataFrame,
        sections: Collection[int] | None = None,
        token: Token | None = None,
        base: TableSnapshot | None = None,
    ) -> int:
        """Overwrite the table, or only the partitions in ``sections``, and return the number of rows written.

        If ``df`` is derived from this table, pass the snapshot that was current before the read as
        ``base``. This is a no-op if ``token`` has already been applied.
        """
        if self.has_applied(token):
            return 0
        staged = self.write(df, base)
        return self.publish(staged, staged.base.parts_of(sections), token)

    def write(self, df: DataFrame, base: TableSnapshot | None = None) -> StagedWrite:
        """Stage ``df`` in a new directory without committing it, counting rows during the write."""
        spec, base = self.spec, base or self._live()
        if mismatched_cols := set(df.columns) ^ set(spec.columns):
            raise SchemaMismatchError(
                f"the rows and {spec.name} differ in column {', '.join(sorted(mismatched_cols))}"
            )
        write_id = f"w{uuid.uuid4().hex}"
        write_dir = self.location / f"{WRITE_ID_COLUMN}={write_id}"
        output_df, observation = observe_metrics(
            self._laid_out(df.to(spec.schema)),
            rows=F.count("*"),
            greatest_key=F.max(spec.numbered_by or F.lit(None)),
            sections=F.collect_set(PARTITION_COLUMN),
        )
        output_df.write.partitionBy(PARTITION_COLUMN).parquet(str(write_dir))
        metrics = observation.get
        data_dirs = tuple(
            DataDirectory(write_id, partition, metrics["greatest_key"])
            for partition in sorted(metrics["sections"])
        )
        self._written.update(data_dirs)
        return StagedWrite(base, data_dirs, metrics["rows"])

    def publish(
        self,
        staged: StagedWrite,
        replaced_dirs: Collection[DataDirectory] = (),
        token: Token | None = None,
    ) -> int:
        """Commit a staged write in place of ``replaced_dirs`` and return its row count."""
        base = staged.base
        if base.includes(token):
            return 0
        retained_dirs = tuple(sorted(set(base.parts).difference(replaced_dirs)))
        applied = base.applied | ({token.writer: token.step} if token else {})
        self._record(
            replace(
                base,
                number=base.number + 1,
                parts=retained_dirs + staged.parts,
                applied=applied,
            )
        )
        return staged.rows

    def compact(self, max_folders: int = 1) -> None:
        """Compact the small directories in each partition that has more than ``max_folders`` directories.

        A directory with more rows than all smaller ones combined is skipped. Each compaction therefore at
        least doubles the size of a row's directory, and a few appends do not trigger a rewrite of a large table.
        """
        snapshot, dirs_to_compact = self._live(), []
        fragmented_partitions = [
            partition
            for partition in self.sections()
            if len(snapshot.parts_of([partition])) > max_folders
        ]
        row_counts = (
            self._rows_in(snapshot.parts_of(fragmented_partitions))
            if fragmented_partitions
            else {}
        )
        for partition in fragmented_partitions:
            data_dirs = sorted(snapshot.parts_of([partition]), key=row_counts.get)
            while data_dirs and 2 * row_counts[data_dirs[-1]] > sum(
                map(row_counts.get, data_dirs)
            ):
                data_dirs.pop()
            dirs_to_compact += data_dirs
        if dirs_to_compact:
            self.publish(
                self.write(self._scan(snapshot, dirs_to_compact), snapshot),
                dirs_to_compact,
            )

    def discard_superseded(self, keep_versions: int) -> None:
        """Delete directories written by this instance that the last ``keep_versions`` snapshots do not reference."""
        latest_version = self.current().number
        unreferenced_dirs = set(self._written)
        for version in range(
            latest_version, max(latest_version - keep_versions, 0), -1
        ):
            if unreferenced_dirs:
                unreferenced_dirs.difference_update(self._read_version(version).parts)
        for data_dir in unreferenced_dirs:
            (self.location / data_dir.folder).remove()
        self._written -= unreferenced_dirs

    def unreferenced_folders(self) -> list[str]:
        """List data directories not in the current snapshot, for an operator to delete once no job is running."""
        referenced_suffixes = tuple(
            f"/{data_dir.folder}" for data_dir in self.current().parts
        )
        paths = (
            str(location)
            for location in self.location.matching(
                f"{WRITE_ID_COLUMN}=*/{PARTITION_COLUMN}=*"
            )
        )
        return sorted(path for path in paths if not path.endswith(referenced_suffixes))

    def _scan(
        self, snapshot: TableSnapshot, data_dirs: Collection[DataDirectory]
    ) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        paths = [(self.location / data_dir.folder).pattern for data_dir in data_dirs]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )

    def _rows_in(
        self, data_dirs: Collection[DataDirectory]
    ) -> dict[DataDirectory, int]:
        relative_dir = F.regexp_extract(
            "_metadata.file_path", "([^/]+/[^/]+)/[^/]+$", 1
        )
        row_counts = dict(
            self._scan(self._live(), data_dirs).groupBy(relative_dir).count().collect()
        )
        return {data_dir: row_counts[data_dir.folder] for data_dir in data_dirs}

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance partitions into evenly sized files, sorted so that filters on the sort keys skip most pages."""
        with_partition = df.select(*self.spec.columns, self.section())
        rebalanced = (
            with_partition.hint("rebalance", PARTITION_COLUMN)
            if self.spec.filed_by
            else with_partition
        )
        return rebalanced.sortWithinPartitions(PARTITION_COLUMN, *self.spec.sorted_by)

    def _record(self, snapshot: TableSnapshot) -> None:
        try:
            self._version_file(snapshot.number).write_new(json.dumps(asdict(snapshot)))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.spec.name} was changed by another writer"
            ) from exc
        self._known = snapshot
        if self._on_publish:
            self._on_publish(self)

    def _live(self) -> TableSnapshot:
        snapshot = self.current()
        if snapshot.schema is None:
            raise TableNotFoundError(
                f"there is no table {self.spec.name} at {self.location}"
            )
        return snapshot

    def _read_version(self, version: int) -> TableSnapshot:
        manifest = json.loads(self._version_file(version).read_text())
        return TableSnapshot(
            **manifest
            | {"parts": tuple(DataDirectory(*entry) for entry in manifest["parts"])}
        )

    def _version_file(self, version: int) -> Location:
        return self.location / "_versions" / f"{version:08d}.json"
