"""Pre-tokenization at boundaries that no token can span, so each pre-token is encoded only once.

A pre-token is a word with its leading whitespace. A small set of pre-tokens makes up most of a
corpus, and a cache lookup is much cheaper than running the tokenizer.
"""

import os
from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer

from tiermart.llm.strings import Strings, byte_set

Value = TypeVar("Value")

# About 60 MB in each Python worker.
CACHE_ENTRIES = 300_000
MAX_CACHED_LENGTH = 64

_WHITESPACE_BYTES = byte_set(b" \t\n\r")
_VISIBLE_ASCII_BYTES = byte_set(bytes(range(0x21, 0x7F)))
# Control bytes, space, and the UTF-8 lead bytes of other whitespace characters.
_WHITESPACE_LEAD_BYTES = byte_set(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_ENCODE_BATCH_SIZE = 1024


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pretokenize(texts: Strings) -> tuple[Strings, np.ndarray]:
    """Return the pre-tokens of all texts and the index of each text's first pre-token.

    Texts are split before whitespace that follows a visible ASCII character, and before a space
    that is followed by non-whitespace.
    """
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[1:-1] <= ord(" ")) + 1
    ends_word = (
        _WHITESPACE_BYTES[data[candidates]] & _VISIBLE_ASCII_BYTES[data[candidates - 1]]
    )
    is_boundary[candidates] = (
        ends_word
        | (data[candidates] == ord(" ")) & ~_WHITESPACE_LEAD_BYTES[data[candidates + 1]]
    )
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return Strings(data, offsets), np.searchsorted(offsets, texts.offsets)


def encode_pretokens(
    tokenizer: Tokenizer, pretokens: list[bytes]
) -> Iterator[Encoding]:
    """Yield the encoding of each pre-token, without adding special tokens."""
    # Spark allocates one core per task, so stop the tokenizer from starting a thread per host core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for start in range(0, len(pretokens), _ENCODE_BATCH_SIZE):
        texts = [
            pretoken.decode()
            for pretoken in pretokens[start : start + _ENCODE_BATCH_SIZE]
        ]
        yield from tokenizer.encode_batch_fast(texts, add_special_tokens=False)


class PretokenCache(Generic[Value]):
    """A bounded cache of the result of applying `extract` to each pre-token's encoding.

    When full, it evicts the newest half of its entries, since frequent pre-tokens appear early.
    """

    def __init__(self, tokenizer: Tokenizer, extract: Callable[[Encoding], Value]):
        self._tokenizer = tokenizer
        self._extract = extract
        self._known: dict[bytes, Value] = {}

    def get(self, pretokens: pa.Array) -> tuple[list[Value], np.ndarray]:
        """Return the values of the distinct `pretokens` and each pre-token's index into them."""
        dict_encoded = pretokens.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        values = list(map(self._known.get, distinct))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        misses = distinct[miss_indices].tolist()
        for index, pretoken, encoding in zip(
            miss_indices, misses, encode_pretokens(self._tokenizer, misses)
        ):
            values[index] = self._extract(encoding)
            if len(pretoken) <= MAX_CACHED_LENGTH:
                self._known[pretoken] = values[index]
        if len(self._known) > CACHE_ENTRIES:
            for _ in range(len(self._known) - CACHE_ENTRIES // 2):
                self._known.popitem()
        return values, dict_encoded.indices.to_numpy()
