"""Test the array-backed data structures against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tiermart.llm.hashtable import PackedHashTable
from tiermart.llm.strings import Strings, split_by_size, byte_set


@settings(deadline=None)
@given(st.lists(st.text("ab é.", max_size=12), max_size=6))
def test_words_do_not_cross_text_boundaries(texts):
    words = Strings.of(pa.array(["before", *texts])[1:]).words(
        byte_set(b"ab", non_ascii=True)
    )
    flat_words = words.strings.to_arrow().cast(pa.string()).to_pylist()
    words_by_text = [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert words_by_text == [re.findall("[abé]+", text) for text in texts]


@settings(deadline=None)
@given(st.sets(st.binary(max_size=15)), st.lists(st.binary(max_size=20)))
def test_packed_hash_table_matches_dict_lookup(stored, others):
    values = {key: value for value, key in enumerate(stored, start=1)}
    lookup_keys = [*stored, *others, *(key + b"\0" for key in stored)]

    def pack_keys(keys):
        return Strings.of(pa.array(list(keys), pa.binary())).packed()

    table = PackedHashTable(pack_keys(values), np.array(list(values.values()), int))
    assert table.get(pack_keys(lookup_keys)).tolist() == [
        values.get(key, 0) for key in lookup_keys
    ]


def test_split_by_size_covers_all_items_and_isolates_oversized_item():
    slices = split_by_size(np.array([2, 3, 0, 9, 1, 4, 1]), 5)
    assert [(chunk.start, chunk.stop) for chunk in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]
