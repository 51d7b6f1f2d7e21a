"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches.

The library merges characters, so each byte is mapped to a printable character. The vocabulary is
loaded from a file of ranked byte sequences and converted to that alphabet, with merges derived from
the ranks. Decoding maps each token's characters back to bytes and concatenates the bytes of all
tokens before decoding them as UTF-8, because one character often spans several tokens.

Encoding and decoding are narrow transformations and require no shuffle.
"""

import base64
from array import array
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tiermart.llm.blocks import with_computed_columns
from tiermart.llm.documents import sanitize_text
from tiermart.llm.pretokens import PretokenCache, pretokenize
from tiermart.llm.strings import (
    Strings,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

# Printable Latin-1 bytes map to themselves; the rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
    byte: chr(256 + index) for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
CHAR_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHAR.items()}

_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary mapping byte-level tokens to IDs. Lower IDs are merged first."""

    ids: dict[str, int]

    @classmethod
    def from_ranks(cls, path: str) -> "ByteBpe":
        """Load a vocabulary from a local file with one Base64 token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ids = {
            base64.b64decode(token).decode("latin-1").translate(BYTE_TO_CHAR): int(rank)
            for token, rank in lines
        }
        if not CHAR_TO_BYTE.keys() <= ids.keys():
            raise ValueError(
                f"{path} has no token for some bytes, so texts would lose them"
            )
        return cls(ids)

    def tokenizer(self) -> Tokenizer:
        """Build a `Tokenizer` where two tokens merge at the rank of their concatenation, if any."""
        merges = [
            (token[:split_index], token[split_index:])
            for token in sorted(self.ids, key=self.ids.get)
            for split_index in range(1, len(token))
            if token[:split_index] in self.ids and token[split_index:] in self.ids
        ]
        tokenizer = Tokenizer(models.BPE(self.ids, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray]:
        pretokens, pretoken_offsets = pretokenize(Strings.of(texts))
        unique_encodings, indices = self._cache.get(pretokens.to_arrow())
        packed_ids = Strings.of(
            pa.array(unique_encodings, pa.large_binary()).take(indices)
        )
        return (
            to_list_array(
                packed_ids.offsets[pretoken_offsets] // 4,
                packed_ids.data.view(np.int32),
            ),
        )

    def encode_with_offsets(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        (encoded,), strings = self.encode(texts), Strings.of(texts)
        list_offsets = encoded.offsets.to_numpy()
        byte_offsets = lengths_to_offsets(
            self._token_bytes.lengths[encoded.values.to_numpy()]
        )
        text_indices = offsets_to_segment_ids(list_offsets)
        starts = strings.code_points(byte_offsets[:-1] + 1, text_indices) - 1
        spans = [starts, strings.code_points(byte_offsets[1:], text_indices)]
        return encoded, to_list_array(
            list_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
        )

    def decode(self, id_lists: pa.ListArray) -> tuple[pa.Array]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._token_bytes) - 1
        ids = np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
        token_bytes = Strings.of(self._token_bytes.to_arrow().take(ids))
        list_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        return (
            Strings(token_bytes.data, token_bytes.offsets[list_offsets]).to_arrow(),
        )

    def round_trip(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array, list[str]]:
        encoded, offsets = self.encode_with_offsets(texts)
        return encoded, *self.decode(encoded), _hash_offsets(offsets)

    @cached_property
    def _cache(self) -> PretokenCache[bytes]:
        return PretokenCache(self.tokenizer(), _pack_token_ids)

    @cached_property
    def _token_bytes(self) -> Strings:
        """Lookup table from token ID to bytes, with a final U+FFFD entry for unknown IDs."""
        table = [_REPLACEMENT_CHAR_BYTES] * (max(self.ids.values()) + 2)
        for token, token_id in self.ids.items():
            table[token_id] = bytes(map(CHAR_TO_BYTE.get, token))
        return Strings.of(pa.array(table))


def encode(
    docs_df: DataFrame,
    vocabulary: ByteBpe,
    text_column: str = "text",
    offsets: bool = False,
) -> DataFrame:
    """Add the token `ids` of each text and, optionally, their `offsets`.

    Each offset holds a token's `start` and `end` in code points; tokens that share a character
    each span the whole character. Special tokens are not recognized and are encoded as plain text.
    Null or empty text yields no tokens, and long text is never truncated. Duplicate rows get
    identical results, and other columns pass through unless an output column has the same name.
    """
    if not offsets:
        return with_computed_columns(
            docs_df, sanitize_text(text_column), vocabulary.encode, "ids array<int>"
        )
    schema_ddl = "ids array<int>, offsets array<struct<start: int, end: int>>"
    return with_computed_columns(
        docs_df, sanitize_text(text_column), vocabulary.encode_with_offsets, schema_ddl
    )


def decode(df: DataFrame, vocabulary: ByteBpe, ids_column: str = "ids") -> DataFrame:
    """Decode each array of token IDs, adding the raw `decoded_bytes` and UTF-8 `decoded_text`.

    Partial characters at either end become U+FFFD in the text, as do null and out-of-vocabulary
    IDs. A null array is treated as empty. Other columns pass through as in `encode`.
    """
    ids = F.coalesce(F.col(ids_column), F.array())
    decoded_df = with_computed_columns(
        df, ids, vocabulary.decode, "decoded_bytes binary"
    )
    return decoded_df.withColumn(
        "decoded_text", F.expr("make_valid_utf8(string(decoded_bytes))")
    )


def round_trip(
    docs_df: DataFrame, vocabulary: ByteBpe, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in one Python worker instead of two, adding `ids` and `decoded_bytes`.

    Offsets take twice the space of the IDs, so only `offsets_sha256` is returned: the digest of
    each token's start and end in order, as little-endian 32-bit integers.
    """
    schema_ddl = "ids array<int>, decoded_bytes binary, offsets_sha256 string"
    return with_computed_columns(
        docs_df, sanitize_text(text_column), vocabulary.round_trip, schema_ddl
    )


def _hash_offsets(offsets: pa.ListArray) -> list[str]:
    spans = np.column_stack(
        [field.to_numpy().astype("<i4") for field in offsets.values.flatten()]
    )
    bounds = pairwise(offsets.offsets.to_pylist())
    return [sha256(spans[start:end].tobytes()).hexdigest() for start, end in bounds]


def _pack_token_ids(encoding) -> bytes:
    return array("i", encoding.ids).tobytes()
