"""An append-only table written in atomic batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tiermart.operators.frames import create_local_df
from tiermart.storage.files import Files


@dataclass(frozen=True)
class Batch:
    """A single write, stored in the directory `<number>-<label>`."""

    number: int
    label: str

    @classmethod
    def at(cls, path: str) -> "Batch":
        number, _, label = path.rpartition("/")[2].partition("-")
        return cls(int(number), label)


class BatchTable:
    """A table of numbered Parquet directories, each committed by Spark's `_SUCCESS` marker.

    Nothing is overwritten, so a failed write leaves the table unchanged. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self._schema = f"{schema}, _batch bigint"
        self._files = Files(spark)

    def batches(self) -> list[Batch]:
        """Return the committed batches, oldest first."""
        markers = self._files.glob(f"{self.folder}/*/_SUCCESS")
        return [Batch.at(marker.removesuffix("/_SUCCESS")) for marker in markers]

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the given batches (all by default), with the batch number in `_batch`."""
        paths = [
            self._path(batch)
            for batch in (self.batches() if batches is None else batches)
        ]
        if not paths:
            return create_local_df(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def as_written(self, batch: Batch) -> DataFrame:
        """Read one batch with all its columns, including those not in the table schema."""
        return self.spark.read.parquet(self._path(batch))

    def append(self, df: DataFrame, label: str) -> Batch:
        existing_paths = self._files.glob(f"{self.folder}/[0-9]*")
        batch = Batch(
            Batch.at(existing_paths[-1]).number + 1 if existing_paths else 1, label
        )
        writer = df.selectExpr("*", f"{batch.number}L AS _batch").write
        writer_with_marker = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer_with_marker.parquet(self._path(batch))
        return batch

    def append_once(self, df: DataFrame, label: str) -> Batch:
        """Append unless the last batch has this label, so replaying that write is idempotent."""
        batches = self.batches()
        return (
            batches[-1]
            if batches and batches[-1].label == label
            else self.append(df, label)
        )

    def _path(self, batch: Batch) -> str:
        return f"{self.folder}/{batch.number:010d}-{batch.label}"
