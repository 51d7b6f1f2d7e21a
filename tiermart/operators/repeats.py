"""Exact duplicate counts that avoid shuffling the full keys of unique rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import broadcast_if_small
from tiermart.storage.scratch import brief_tables


def count_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> int:
    """Return a materialized table's row count minus its distinct key count. Nulls compare equal.

    A key whose hash occurs once is unique, so the second scan compares full keys only for rows
    that share a hash.
    """
    hashed = df.selectExpr(*keys, f"xxhash64({', '.join(keys)}) AS _hash")
    hash_counts = aggregate_by(hashed, ["_hash"], copies="count(*)")
    with brief_tables(df.sparkSession, "repeats") as materialize_temp:
        duplicate_hashes = materialize_temp(
            hash_counts.filter("copies > 1").select("_hash")
        )
        if duplicate_hashes.isEmpty():
            return 0
        candidates = hashed.join(
            broadcast_if_small(duplicate_hashes), "_hash", "left_semi"
        )
        return (
            aggregate_by(candidates, keys, copies="count(*)")
            .selectExpr("sum(copies - 1)")
            .first()[0]
        )
