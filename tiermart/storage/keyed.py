"""Inserts, upserts and deletes by key on plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiermart.operators.changes import changed_rows
from tiermart.operators.picks import last_per_key
from tiermart.storage.batches import Batch, BatchTable

# Compact the table once a read has to merge this many batches.
MAX_BATCHES = 16

# Batch labels: new keys only, arbitrary changes, or a full copy of the table.
_INSERT = "insert"
_CHANGE = "change"
_FULL = "full"


class KeyedTable:
    """A merge-on-read table with one row per key.

    Writes append only the changed rows and reads return the latest row per key, so merging a
    small change into a large table does not rewrite it. Key comparison is null-safe.
    Incoming rows must have unique keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.names
        self.key = list(key)
        self._rows = BatchTable(spark, folder, f"{schema}, _deleted boolean")

    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""
        batches = self._live_batches()
        base_batches = batches[:1]
        delta_batches = batches[1:]
        if all(batch.label == _INSERT for batch in delta_batches):
            return self._rows.read(batches).selectExpr(*self.columns)
        changes_df = self._rows.read(delta_batches)
        unchanged_df = self._join(
            self._rows.read(base_batches), changes_df, "left_anti"
        )
        if len(delta_batches) > 1:
            changes_df = last_per_key(changes_df, self.key, ["_batch"])
        return unchanged_df.unionByName(changes_df.filter("NOT _deleted")).selectExpr(
            *self.columns
        )

    def insert_if_absent(self, df: DataFrame) -> DataFrame:
        """Insert and return the rows with new keys. Existing rows are never updated."""
        batch = self._append(self._join(df, self.read(), "left_anti"), _INSERT)
        return self._rows.read([batch]).selectExpr(*self.columns)

    def upsert(self, df: DataFrame, update: Sequence[str] | None = None) -> None:
        """Insert new keys and overwrite the `update` columns (all by default) for existing keys."""
        if update is not None:
            preserved_columns = [
                name for name in self.columns if name not in (*self.key, *update)
            ]
            df = self._join(df, self.read(), "left", preserved_columns).withColumns(
                {
                    name: F.expr(f"if(_stored IS NULL, {name}, _stored.{name})")
                    for name in preserved_columns
                }
            )
        self._append(df, _CHANGE)

    def synchronize(self, df: DataFrame, show: Sequence[str] = ()) -> DataFrame:
        """Sync the table to `df` by writing only the differences, and return the changes.

        The result has the key, `action` and `changed_columns` from `changed_rows`, plus `old_<name>`
        and `new_<name>` for each column in `show`. It is read back from the written change batch.
        """
        aliases = {
            f"{side}_{name}": f"{side}.{name}"
            for name in show
            for side in ("old", "new")
        }
        audit_columns = ["action", "changed_columns", *aliases]
        changes_df = changed_rows(
            self.read(), df.selectExpr(*self.columns), self.key
        ).selectExpr(
            "*", "new.*", *(f"{expr} AS {name}" for name, expr in aliases.items())
        )
        batch = self._append(changes_df, _CHANGE, "action = 'delete'", audit_columns)
        return self._rows.as_written(batch).select(*self.key, *audit_columns)

    def compact(self) -> None:
        """Rewrite the whole table as a single batch, so earlier batches are no longer read."""
        self._append(self.read(), _FULL)

    def _live_batches(self) -> list[Batch]:
        batches = self._rows.batches()
        start = max(
            (i for i, batch in enumerate(batches) if batch.label == _FULL), default=0
        )
        return batches[start:]

    def _join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        how: str,
        right_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Join on the key with null-safe equality, exposing `right_columns` as struct `_stored`."""
        key_exprs = (f"{name} AS _stored_{name}" for name in self.key)
        stored_df = right_df.selectExpr(
            *key_exprs, f"struct({', '.join(right_columns)}) AS _stored"
        )
        join_condition = " AND ".join(f"{name} <=> _stored_{name}" for name in self.key)
        return left_df.join(stored_df, F.expr(join_condition), how)

    def _append(
        self,
        df: DataFrame,
        label: str,
        delete_condition: str = "false",
        audit_columns: Sequence[str] = (),
    ) -> Batch:
        batch_df = df.selectExpr(
            *self.columns, f"{delete_condition} AS _deleted", *audit_columns
        )
        batch = self._rows.append(batch_df, label)
        if len(self._live_batches()) >= MAX_BATCHES:
            self.compact()
        return batch
