"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tiermart.storage.files import Files


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiermart-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that all executors can access for the lifetime of the session."""
    return Files(spark).make_temporary_folder(
        _shared_folder(spark), f"tiermart-{label}"
    )


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Like `scratch_folder`, but for large files that are only needed within a `with` block."""
    return Files(spark).temporary_folder(_shared_folder(spark), f"tiermart-{label}")


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once into a scratch table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss, truncates the lineage, and gives the
    optimizer accurate size statistics for deciding whether to use a broadcast join.
    """
    return write_and_read_back(df, f"{scratch_folder(df.sparkSession, label)}/rows")


@contextmanager
def brief_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose tables are deleted when the `with` block exits."""
    with temporary_folder(spark, label) as temp_dir:
        yield lambda df: write_and_read_back(df, f"{temp_dir}/{uuid4().hex}")
