"""Bloom filters built with Spark aggregations, and filter cascades for exact membership tests."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tiermart.llm.blocks import with_computed_columns
from tiermart.llm.strings import to_list_array, lengths_to_offsets
from tiermart.operators.frames import aggregate_by
from tiermart.storage.scratch import brief_tables

# The seed used by Spark's xxhash64, so that Python computes matching hashes.
SPARK_SEED = 42
# False positive rates. Level one tests the whole universe, later levels only the remaining keys.
FIRST_LEVEL_ERROR = 2**-12
LATER_LEVEL_ERROR = 2**-5


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes, with possible false positives but no false negatives."""

    words: np.ndarray
    probes: int

    @classmethod
    def of(
        cls, hashes: DataFrame, num_keys: int, fpp: float, max_bytes: int
    ) -> "BloomFilter":
        """Build a filter from the `num_keys` values in the single-column DataFrame `hashes`.

        The filter is sized for the false positive probability `fpp`. If that size exceeds
        `max_bytes`, it is capped and false positives become more likely.
        """
        bits_per_key = -math.log(fpp) / math.log(2) ** 2
        num_words = max(1, min(math.ceil(num_keys * bits_per_key / 64), max_bytes // 8))
        num_probes = max(
            1, round(min(bits_per_key, 64 * num_words / max(num_keys, 1)) * math.log(2))
        )
        bits_df = hashes.toDF("hash").selectExpr(
            "hash", f"explode(sequence(0, {num_probes - 1})) AS i"
        )
        bits_df = bits_df.selectExpr(
            f"((hash & {0xFFFFFFFF}) + i * (shiftrightunsigned(hash, 32) | 1)) % {64 * num_words} AS bit"
        )
        words_df = aggregate_by(
            bits_df, ["bit DIV 64"], word="bit_or(shiftleft(1L, int(bit % 64)))"
        )
        indices, values = (column.to_numpy() for column in words_df.toArrow().columns)
        words = np.zeros(num_words, np.uint64)
        words[indices] = values.view(np.uint64)
        return cls(words, num_probes)

    def claims(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether the filter might contain each of the unsigned `hashes`."""
        might_contain = np.ones(len(hashes), bool)
        for i in range(self.probes):
            bits = ((hashes & 0xFFFFFFFF) + i * (hashes >> 32 | 1)) % (
                64 * len(self.words)
            )
            might_contain &= (self.words[bits >> 6] >> (bits & 63) & 1).astype(bool)
        return might_contain


@dataclass(frozen=True)
class _BloomLevel:
    """A Bloom filter over string keys, salted so that collisions do not repeat across levels."""

    salt: str
    bloom: BloomFilter

    def claims(self, keys: pa.Array) -> tuple[np.ndarray]:
        salted_keys = (
            (self.salt + key).encode() for key in keys.to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            (xxh64_intdigest(key, SPARK_SEED) for key in salted_keys), np.uint64
        )
        return (self.bloom.claims(hashes),)


@dataclass(frozen=True)
class BloomCascade:
    """Exact set membership for every key in a known universe (Larisch et al., 2017).

    The first level holds the member keys, the second holds the first level's false positives, the
    third holds the members that match the second, and so on until a level has no false positives.
    A key is a member if it matches an odd number of levels before its first miss.
    """

    levels: tuple[_BloomLevel, ...]

    @classmethod
    def of(
        cls, listed: DataFrame, universe: DataFrame, max_bytes: int
    ) -> "BloomCascade":
        """Build a cascade for the members in `listed`, in one pass over `universe`.

        Both DataFrames have a single `key` column. Only keys that match the first level are
        shuffled, after deduplication within each task. Raises ValueError if the levels need more
        than `max_bytes`; each member takes about 2.2 bytes.
        """
        levels, remaining_bytes = [], max_bytes
        with brief_tables(listed.sparkSession, "cascade") as materialize_temp:
            included_df, excluded_df = materialize_temp(listed.distinct()), universe
            while num_keys := included_df.count():
                if remaining_bytes < 8:
                    raise ValueError(
                        f"the filter cascade needs more than {max_bytes} bytes"
                    )
                salt, fpp = f"{len(levels)}:", (
                    LATER_LEVEL_ERROR if levels else FIRST_LEVEL_ERROR
                )
                hashes_df = included_df.select(F.xxhash64(F.concat(F.lit(salt), "key")))
                level = _BloomLevel(
                    salt, BloomFilter.of(hashes_df, num_keys, fpp, remaining_bytes)
                )
                levels.append(level)
                remaining_bytes -= level.bloom.words.nbytes
                probed_df = with_computed_columns(
                    excluded_df, F.col("key"), level.claims, "claimed boolean"
                )
                matched_df = probed_df.filter("claimed").select("key").distinct()
                included_df, excluded_df = (
                    materialize_temp(matched_df.exceptAll(included_df)),
                    included_df,
                )
        return cls(tuple(levels))

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return whether each key is a member. The result is exact for keys in the universe."""
        is_member = np.zeros(len(keys), bool)
        candidate_indices = np.arange(len(keys))
        for level in self.levels:
            candidate_indices = candidate_indices[
                level.claims(keys.take(candidate_indices))
            ]
            is_member[candidate_indices] ^= True
        return is_member

    def with_listed(self, rows: DataFrame, keys: Column, name: str) -> DataFrame:
        """Add the column `name`, holding each row's `keys` array filtered to members of the set."""
        return with_computed_columns(
            rows, keys, self._listed_among, f"{name} array<string>", 1 << 17
        )

    def _listed_among(self, key_lists: pa.ListArray) -> tuple[pa.ListArray]:
        keys = key_lists.flatten()
        is_member = self.contains(keys)
        offsets = lengths_to_offsets(key_lists.value_lengths().to_numpy())
        return (
            to_list_array(
                lengths_to_offsets(is_member)[offsets], keys.filter(is_member)
            ),
        )
