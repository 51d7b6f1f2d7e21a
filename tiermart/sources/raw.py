"""Read externally loaded bronze tables, stored as one Parquet table per source file.

Each table contains all its *versions*: the rows of every delivery in which its file changed.
Snapshot IDs are hashes, so versions are ordered by their latest load time, then by ID.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.model import BRONZE, SOURCE_TABLES, stored_schema
from tiermart.operators.frames import union_tables, aggregate_by
from tiermart.operators.validity import get_valid_rows
from tiermart.session import use_utc


@dataclass(frozen=True, order=True)
class Version:
    """Metadata for one delivery of a table. `loaded_at` is in microseconds since the Unix epoch."""

    loaded_at: int
    snapshot_id: str
    row_count: int


@dataclass(frozen=True)
class BronzeInput:
    """A bronze table's rows as of a snapshot, and the delivery that loaded them.

    Two inputs with the same `content_key` have the same rows.
    """

    rows: DataFrame
    snapshot_id: str
    row_count: int
    content_key: str | None = None


class RawTables:
    """Reader for some or all of the `raw_<name>.parquet` tables in a directory."""

    def __init__(
        self, spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES
    ):
        use_utc(spark)
        self.spark = spark
        self.folder = folder
        self.names = list(names)
        # Files are listed once, so a version's rows are stable for the lifetime of this instance.
        self._listing_id = uuid4().hex
        self._tables = {
            name: spark.read.schema(stored_schema(BRONZE, name)).parquet(
                self._path(name)
            )
            for name in self.names
        }

    def stored_columns(self, name: str) -> list[str]:
        """Return the columns present in the Parquet files. Missing columns are read as null."""
        return self.spark.read.parquet(self._path(name)).columns

    def all_rows(self, name: str) -> DataFrame:
        return self._tables[name]

    def read(self, name: str, version: Version | None) -> DataFrame:
        """Read one version, using a literal filter to prune partitions and row groups."""
        if version is None:
            return self._tables[name].limit(0)
        return self._tables[name].filter(F.col("_snapshot_id") == version.snapshot_id)

    @cached_property
    def versions(self) -> dict[str, list[Version]]:
        """Each table's versions, oldest first, computed in a single job that scans two columns."""
        versions_df = aggregate_by(
            union_tables(self._tables, "_snapshot_id", "_inserted_at"),
            ["table_name", "_snapshot_id"],
            loaded_at="unix_micros(max(_inserted_at))",
            row_count="count(*)",
        )
        versions = {name: [] for name in self.names}
        for name, snapshot_id, loaded_at, row_count in versions_df.collect():
            versions[name].append(Version(loaded_at, snapshot_id, row_count))
        return {name: sorted(history) for name, history in versions.items()}

    @cached_property
    def _snapshot_times(self) -> dict[str, int]:
        versions = sorted(
            version for history in self.versions.values() for version in history
        )
        return {version.snapshot_id: version.loaded_at for version in versions}

    @property
    def snapshots(self) -> list[str]:
        """The snapshot IDs found in any of the tables, oldest first."""
        load_times = self._snapshot_times
        return sorted(
            load_times, key=lambda snapshot_id: (load_times[snapshot_id], snapshot_id)
        )

    def newest_snapshot(self) -> str | None:
        return self.snapshots[-1] if self.snapshots else None

    def current_version(self, name: str) -> Version | None:
        return max(self.versions[name], default=None)

    def version_as_of(self, name: str, snapshot_id: str) -> Version | None:
        """Return the table's latest version loaded at or before the snapshot."""
        cutoff = self._snapshot_times.get(snapshot_id)
        if cutoff is None:
            return None
        return max(
            (v for v in self.versions[name] if v.loaded_at <= cutoff), default=None
        )

    def current(self, name: str) -> DataFrame:
        return self.read(name, self.current_version(name))

    def current_tables(self) -> dict[str, DataFrame]:
        return {name: self.current(name) for name in self.names}

    def tables_as_of(self, snapshot_id: str) -> dict[str, DataFrame]:
        return {
            name: self.read(name, self.version_as_of(name, snapshot_id))
            for name in self.names
        }

    def current_snapshot_id(self, name: str) -> str | None:
        return self.versions[name][-1].snapshot_id if self.versions[name] else None

    def current_row_count(self, name: str) -> int:
        return self.versions[name][-1].row_count if self.versions[name] else 0

    def bronze_as_of(self, snapshot_id: str) -> dict[str, BronzeInput]:
        """Return each table's input as of a snapshot, omitting tables not yet delivered."""
        return {
            name: BronzeInput(
                self.read(name, version),
                version.snapshot_id,
                version.row_count,
                f"{self._listing_id}/{name}/{version.snapshot_id}",
            )
            for name in self.names
            if (version := self.version_as_of(name, snapshot_id))
        }

    def valid(self, name: str, version: Version | None) -> DataFrame:
        return get_valid_rows(self.read(name, version), SOURCE_TABLES[name])

    def valid_history(self, name: str) -> DataFrame:
        """Return the valid rows of every version, with their `_snapshot_id`, in a single pass."""
        return get_valid_rows(
            self._tables[name], SOURCE_TABLES[name], within=["_snapshot_id"]
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/raw_{name}.parquet"
