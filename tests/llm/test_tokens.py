"""Test encoding, decoding and token counts against reference libraries run on full texts."""

import base64
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpus import EDGE_CASE_ROWS
from tiermart.llm import byte_bpe, pretokens, queries
from tiermart.llm.pretokens import get_tokenizer_path
from tiermart.llm.strings import Strings
from tiermart.llm.token_counts import count_tokens
from tiermart.operators.frames import create_local_df

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000asΣé\u0301'1.。©😀",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_byte_bpe()


@pytest.fixture(scope="module")
def by_ranks():
    lines = Path(get_tokenizer_path(queries.BYTE_BPE_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def offsets_digest():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True

    def hash_offsets(text: str | None) -> str:
        spans = tokenizer.encode(text or "").offsets
        return sha256(b"".join(struct.pack("<ii", *span) for span in spans)).hexdigest()

    return hash_offsets


@pytest.fixture(scope="module")
def word_tokens():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.COUNTING_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_pretokenization_preserves_token_ids(vocabulary, by_ranks, word_tokens, texts):
    column = pa.array(texts, pa.string())
    assert vocabulary.encode(column)[0].to_pylist() == list(map(by_ranks, texts))
    pretoken_texts = (
        pretokens.pretokenize(Strings.of(column))[0]
        .to_arrow()
        .cast(pa.string())
        .to_pylist()
    )
    assert sum(map(word_tokens, pretoken_texts), []) == sum(map(word_tokens, texts), [])


def test_encode_decode_round_trips_edge_case_rows(
    odd_docs, no_docs, vocabulary, by_ranks
):
    rows = byte_bpe.decode(byte_bpe.encode(odd_docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        text = row.text or ""
        assert (row.ids, row.decoded_text) == (by_ranks(text), text)
        assert row.decoded_bytes == text.encode()
    assert (
        byte_bpe.decode(byte_bpe.encode(no_docs, vocabulary), vocabulary).collect()
        == []
    )


def test_offsets_match_reference_tokenizer(odd_docs, vocabulary):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for row in byte_bpe.encode(
        odd_docs.filter("doc_id < 12"), vocabulary, offsets=True
    ).collect():
        assert list(map(tuple, row.offsets)) == tokenizer.encode(row.text or "").offsets


def test_round_trip_offsets_hash_matches_reference(
    odd_docs, vocabulary, offsets_digest
):
    rows = byte_bpe.round_trip(odd_docs, vocabulary).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert [row.offsets_sha256 for row in rows] == [
        offsets_digest(row.text) for row in rows
    ]


def test_decode_replaces_truncated_utf8_and_unknown_ids(spark, vocabulary, by_ranks):
    ids = by_ranks("a😀")
    input_rows = [(ids,), (ids[:-1],), (None,), ([ids[0], 10**6, -1, None],)]
    rows = byte_bpe.decode(
        create_local_df(spark, input_rows, "ids array<int>"), vocabulary
    ).collect()
    assert [row.decoded_text for row in rows] == [
        "a😀",
        "a\ufffd",
        "",
        "a" + 3 * "\ufffd",
    ]
    assert rows[1].decoded_bytes == "a😀".encode()[:-1]


def test_full_cache_returns_correct_counts(monkeypatch, word_tokens):
    monkeypatch.setattr(pretokens, "CACHE_ENTRIES", 4)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.COUNTING_TOKENIZER))
    cache = pretokens.PretokenCache(tokenizer, len)
    words = [f"w{n**3}" for n in range(30)] * 2
    for _ in range(2):
        counts, indices = cache.get(pa.array(words).cast(pa.binary()))
        assert [counts[index] for index in indices] == [
            len(word_tokens(word)) for word in words
        ]


def test_token_counts_are_exact_for_any_lookup_table_size(
    odd_docs, no_docs, word_tokens
):
    path = get_tokenizer_path(queries.COUNTING_TOKENIZER)
    expected = {
        text: (len((text or "").encode()), len(word_tokens(text)))
        for _, text in EDGE_CASE_ROWS
    }
    for entries in (0, 5000):
        rows = count_tokens(odd_docs, path, table_entries=entries).collect()
        assert len(rows) == len(EDGE_CASE_ROWS)
        assert all((row.n_bytes, row.n_tokens) == expected[row.text] for row in rows)
    assert count_tokens(no_docs, path).collect() == []


def test_rejects_tokenizer_that_merges_across_words(no_docs, tmp_path):
    Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).save(
        f"{tmp_path}/joined.json"
    )
    with pytest.raises(ValueError, match="independently"):
        count_tokens(no_docs, f"{tmp_path}/joined.json")


def test_queries_match_reference_tokenizers(
    spark, small_dir, by_ranks, word_tokens, offsets_digest
):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    encoded_by_doc = {
        row[0]: row[1:]
        for row in queries.byte_bpe_round_trip(spark, small_dir).collect()
    }
    counts_by_doc = {
        row[0]: row[1:] for row in queries.token_counts(spark, small_dir).collect()
    }
    for doc_id, text in texts.items():
        ids, n_tokens = by_ranks(text), len(word_tokens(text))
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        assert encoded_by_doc[doc_id] == (len(ids), *digests, offsets_digest(text))
        assert counts_by_doc[doc_id] == (len(text.encode()), n_tokens, n_tokens > 2048)
