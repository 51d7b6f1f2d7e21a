"""Byte strings stored in one flat array for vectorized processing with NumPy."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Maximum string length that `Strings.packed` encodes without truncation.
PACKED_BYTES = 15

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_set(members: bytes, non_ascii: bool = False) -> np.ndarray:
    """Build a boolean lookup table for the bytes in `members` and, optionally, all non-ASCII bytes."""
    table = np.zeros(256, bool)
    table[128:] = non_ascii
    table[list(members)] = True
    return table


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment delimited by `offsets`. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices of total size at most `limit`. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    slices = []
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        slices.append(slice(start, stop))
        start = stop
    return slices


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow array with one list per segment of `values` delimited by `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts, their byte positions, and the index of each text's first word."""

    strings: "Strings"
    starts: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Strings:
    """A flat array of byte strings, where string `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Strings":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def words(self, word_bytes: np.ndarray) -> TokenizedTexts:
        """Tokenize each string into maximal runs of bytes from the set `word_bytes`."""
        is_word_byte = word_bytes[self.data]
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        strings = Strings(self.data[is_word_byte], lengths_to_offsets(ends - starts))
        return TokenizedTexts(strings, starts, np.searchsorted(starts, self.offsets))

    def packed(self) -> tuple[np.ndarray, np.ndarray]:
        """Pack each string's first 15 bytes and its length into two 64-bit integers."""
        padded = np.concatenate([self.data, np.zeros(16, np.uint8)])
        uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        starts, lengths = self.offsets[:-1], self.lengths
        head = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        tail = uint64_windows[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
        return head, tail | np.minimum(lengths, 255).astype(np.uint64) << 56

    def code_points(
        self, positions: np.ndarray, string_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte `positions` in `data` to code point offsets within the given strings."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        char_offsets = self.offsets - np.searchsorted(continuations, self.offsets)
        return (
            positions
            - np.searchsorted(continuations, positions)
            - char_offsets[string_indices]
        )
