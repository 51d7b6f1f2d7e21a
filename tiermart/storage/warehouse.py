"""Warehouse directory holding each layer's tables by snapshot, manifests and the ledger."""

import time
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tiermart.functions.ids import pack_ids, unpack_ids
from tiermart.model import (
    BRONZE,
    GOLD,
    GOLD_TABLES,
    LAYER_TABLES,
    PACKED_IDS,
    SCREENED,
    SILVER,
    stored_schema,
)
from tiermart.operators.frames import create_local_df, union_all
from tiermart.session import use_utc
from tiermart.sources.manifest import MANIFEST_SCHEMA, Manifest
from tiermart.sources.raw import BronzeInput
from tiermart.storage.catalog import PublishedLoad
from tiermart.storage.files import Files, path_segment
from tiermart.storage.keyed import KeyedTable
from tiermart.storage.ledger import Ledger
from tiermart.storage.logs import StoredLog
from tiermart.transforms.stamps import add_lineage_columns

# IDs dominate table size, and Spark's default codec compresses high-cardinality strings poorly.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class StagedLoad:
    """A load that is written but not yet published. `folder` is relative to the warehouse root."""

    folder: str
    rows: DataFrame


class Warehouse:
    """Table storage that follows the write-audit-publish pattern.

    Each load writes Parquet to its own directory, `<layer>/<table>/snapshot=<id>/<load>`. The
    data becomes visible for that snapshot once the ledger marks the load as loaded. As a result,
    a rerun replaces exactly one snapshot, a failed or rejected load leaves existing data intact,
    and readers never see a partial load. Silver or gold snapshots that build a table from the same
    files share its directory, and their lineage columns are set at read time.
    """

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = Ledger(spark, f"{self.root}/ledger")
        self.log = StoredLog(spark, f"{self.root}/logs")
        self._files = Files(spark)

    @cached_property
    def calendar(self) -> KeyedTable:
        """The append-only `dim_dates` table, shared by all snapshots."""
        table = GOLD_TABLES["dim_dates"]
        return KeyedTable(
            self.spark, f"{self.root}/{GOLD}/{table.name}", table.schema, table.key
        )

    def stage(
        self, layer: str, table_name: str, snapshot_id: str, df: DataFrame
    ) -> StagedLoad:
        """Write `df` to an unpublished directory and return a staged load that reads it back."""
        snapshot_dir = (
            f"{self.root}/{layer}/{table_name}/snapshot={path_segment(snapshot_id)}"
        )
        path = self._files.new_path(snapshot_dir, "load")
        _create_table_writer(layer, table_name, df).parquet(
            path, compression=COMPRESSION
        )
        staged_df = self.spark.read.schema(df.schema).parquet(path)
        return StagedLoad(path.removeprefix(f"{self.root}/"), staged_df)

    def discard(self, staged_load: StagedLoad) -> None:
        """Delete a staged load that will not be published."""
        self._files.remove(f"{self.root}/{staged_load.folder}")

    def published(self, layer: str, snapshot_id: str) -> dict[str, PublishedLoad]:
        """Return the current load of each table published for this exact snapshot."""
        return dict(self.ledger.catalog(layer).published.get(snapshot_id, {}))

    def snapshot(self, layer: str, snapshot_id: str) -> dict[str, DataFrame]:
        """Read all tables of a layer at a snapshot. Tables not published for it are empty."""
        loads = self.published(layer, snapshot_id)
        return {
            name: self._scan(layer, name, loads.get(name))
            for name in LAYER_TABLES[layer]
        }

    def table(self, layer: str, table_name: str) -> DataFrame:
        """Return the union of all snapshots of a table, distinguished by `_snapshot_id`."""
        loads = self._loads(layer, table_name) or [None]
        return union_all(self._scan(layer, table_name, load) for load in loads)

    def latest(self, layer: str, table_name: str) -> DataFrame:
        """Read the most recently published load of a table, regardless of snapshot."""
        return self._scan(
            layer, table_name, max(self._loads(layer, table_name), default=None)
        )

    def create_views(self, snapshot_id: str) -> None:
        """Register temp views: `<layer>_<table>` for a snapshot and `ledger_*` for the ledger."""
        logs = [
            "runs",
            "table_loads",
            "load_events",
            "check_events",
            "file_manifest",
            "lineage",
        ]
        tables_by_prefix = {
            BRONZE: {
                name: source.rows
                for name, source in self.bronze_as_of(snapshot_id).items()
            },
            SILVER: self.snapshot(SILVER, snapshot_id),
            GOLD: self.snapshot(GOLD, snapshot_id),
            "ledger": {name: getattr(self.ledger, name)() for name in logs},
        }
        for prefix, tables in tables_by_prefix.items():
            for name, df in tables.items():
                df.createOrReplaceTempView(f"{prefix}_{name}")

    def newest_snapshot(self) -> str | None:
        """Return the last delivered snapshot's ID. Correcting an older one does not change it."""
        return self.ledger.catalog(BRONZE).newest_snapshot

    def bronze_loads(self, snapshot_id: str | None) -> dict[str, PublishedLoad]:
        """Return each bronze table's load as of a snapshot, or `{}` if the snapshot has expired."""
        catalog = self.ledger.catalog(BRONZE)
        return (
            {}
            if snapshot_id in catalog.expired
            else dict(catalog.reads.get(snapshot_id, {}))
        )

    def bronze_as_of(self, snapshot_id: str) -> dict[str, BronzeInput]:
        """Read each bronze table as of a snapshot, using earlier loads for unchanged files."""
        return {
            name: BronzeInput(
                self._scan(BRONZE, name, load),
                load.snapshot_id,
                load.rows_inserted,
                load.folder,
            )
            for name, load in self.bronze_loads(snapshot_id).items()
        }

    def save_manifest(self, manifest: Manifest) -> None:
        filename = f"{time.time_ns():020d}={path_segment(manifest.snapshot_id)}.json"
        self._files.create_text(f"{self.root}/manifests/{filename}", manifest.to_json())

    def manifest(self, snapshot_id: str | None = None) -> Manifest | None:
        """Return the most recently saved manifest, optionally for a specific snapshot."""
        snapshot_pattern = "*" if snapshot_id is None else path_segment(snapshot_id)
        paths = self._files.glob(
            f"{self.root}/manifests/[0-9]*={snapshot_pattern}.json"
        )
        return Manifest.from_json(self._files.read_text(paths[-1])) if paths else None

    def deliveries(self) -> DataFrame:
        """Read all saved manifests into a DataFrame with one row per delivery and table."""
        manifest_dir = f"{self.root}/manifests"
        manifests_df = create_local_df(self.spark, [], MANIFEST_SCHEMA)
        if self._files.exists(manifest_dir):
            manifests_df = self.spark.read.json(
                manifest_dir, MANIFEST_SCHEMA, multiLine=True
            )
        return manifests_df.selectExpr(
            "*", "explode(tables) AS (table_name, file)"
        ).select("snapshot_id", "fingerprint", "extracted_at", "table_name", "file.*")

    def unused_folders(self) -> list[str]:
        """List the directories of aborted, superseded or expired loads, which can be deleted.

        Call this only when no run is active, or that run's staged loads are listed too.
        """
        layers = ",".join(LAYER_TABLES)
        return self._unused(
            self._files.glob(f"{self.root}/{{{layers}}}/*/snapshot=*/*")
        )

    def free_unused_folders(self) -> list[str]:
        """Delete the `unused_folders` written by this instance and return their paths."""
        unused_paths = self._unused(self._files.own_paths())
        for path in unused_paths:
            self._files.remove(path)
        return unused_paths

    def _unused(self, paths: list[str]) -> list[str]:
        catalogs = map(self.ledger.catalog, LAYER_TABLES)
        folders_in_use = {
            folder for catalog in catalogs for folder in catalog.folders_in_use()
        }
        return [
            path
            for path in paths
            if "/".join(path.split("/")[-4:]) not in folders_in_use
        ]

    def _loads(self, layer: str, table_name: str) -> list[PublishedLoad]:
        snapshots = self.ledger.catalog(layer).published.values()
        return [loads[table_name] for loads in snapshots if table_name in loads]

    def _scan(
        self, layer: str, table_name: str, load: PublishedLoad | None
    ) -> DataFrame:
        if table_name == "dim_dates":
            return self.calendar.read()
        schema = stored_schema(layer, table_name)
        if load is None:
            return create_local_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(f"{self.root}/{load.folder}")
        if layer not in (SILVER, GOLD):
            return df
        return add_lineage_columns(
            df, load.snapshot_id, load.run_id, datetime.fromisoformat(load.loaded_at)
        )


def _create_table_writer(layer: str, table_name: str, df: DataFrame) -> DataFrameWriter:
    """Create a writer whose data layout suits the table's common filters.

    Screened tables are partitioned by disposition, and `fact_order_items` is clustered by date.
    """
    if layer == SCREENED:
        return df.write.partitionBy("disposition")
    if table_name == "fact_order_items":
        range_cols = ["order_purchase_date", *GOLD_TABLES[table_name].key]
        packed_df = pack_ids(df, PACKED_IDS[table_name]).repartitionByRange(*range_cols)
        return unpack_ids(
            packed_df.sortWithinPartitions(range_cols[0]), PACKED_IDS[table_name]
        ).write
    return df.write
