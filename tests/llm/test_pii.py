"""Test seed PII detection against reference regexes, and identifier discovery by bootstrapping.

All addresses, numbers and account names in these tests are synthetic.
"""

import random
import re
from hashlib import sha256

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, random_text
from tiermart.llm import queries
from tiermart.llm.pii import find_personal_data

CARD = "4111 1111-1111 1111"


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def seeds(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts: list[str]) -> list[list]:
    rows = (
        find_personal_data(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [row.spans for row in rows]


def test_seed_spans_match_reference_on_fuzzed_texts(spark):
    fragments = [
        *" -.@+()_%é😀\na0",
        "b.c",
        "x@y.z",
        "12",
        "255",
        "256",
        "1.2.3",
        "0007",
        "+1 555",
        CARD,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "1.2.3." + "0" * 30,
        "0" * 19,
        "0" * 20,
    ]
    actual = [
        [span[:3] for span in spans if span.kind != "identifier"]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == list(map(seeds, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_DETECTORS)


def test_handles_long_character_runs_and_many_matches(spark):
    long_runs = [
        "a" * 10**6 + " @",
        "1" * 10**6,
        "1 " * 300_000,
        "+1" + " " * 10**6,
        "1" * 10**5 + "x",
    ]
    actual = collect_pii_spans(
        spark, [*long_runs, "a@b" + ".c" * 300_000, "é 1.2.3.4 " * 30_000]
    )
    assert actual[: len(long_runs)] == [[]] * len(long_runs) and actual[-2] == [
        ("email", 0, 600_003, 1)
    ]
    assert [span.start for span in actual[-1]] == list(range(2, 300_000, 10))


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    seed_texts = [
        f"{random_text(n, 9)} Reach me: user{n}@mail.test ok" for n in range(60)
    ]
    first_round_texts = [
        f"{random_text(n, 9)} reach me: handle_{n}x ok" for n in range(8)
    ]
    first_round_texts += [
        f"{random_text(n, 9)} my login handle_{n}x ok" for n in range(8)
    ]
    second_round_texts = ["é my login QX-99-1234, thanks", "signed QX-99-1234"]
    clean_texts = [
        "order 2024-01-15 shipped",
        "reach me: 4111 1111 1111 1112",
        "reach me soon",
    ]
    low_precision_texts = [
        f"see the box{n}@mail.test " + "see the cat " * 9 for n in range(20)
    ]
    low_precision_texts += [
        "see the model-3000 now",
        *["copied from one@mail.test"] * 30,
        "copied from ab-1234",
    ]
    all_texts = (
        seed_texts
        + first_round_texts
        + second_round_texts
        + clean_texts
        + low_precision_texts
    )
    identifiers_by_text = {
        text: [
            text[span.start : span.end] for span in spans if span.kind == "identifier"
        ]
        for text, spans in zip(all_texts, collect_pii_spans(spark, all_texts))
    }
    assert all(
        identifiers_by_text[text] == [text.split()[-2]] for text in first_round_texts
    )
    assert all(
        identifiers_by_text[text] == ["QX-99-1234"] for text in second_round_texts
    )
    assert not any(
        identifiers_by_text[text]
        for text in seed_texts + clean_texts + low_precision_texts
    )


def test_duplicate_rows_do_not_lower_pattern_precision(spark):
    texts = [*(f"reach me: user{n}@mail.test" for n in range(9)), "reach me: handle_7x"]
    result_df = find_personal_data(
        make_documents_df(spark, [*enumerate(texts)] * 6)
    ).filter("doc_id = 9")
    assert [[span[:3] for span in row.spans] for row in result_df.collect()] == 6 * [
        [("identifier", 10, 19)]
    ]


def test_handles_edge_case_rows(spark, no_docs):
    rows = EDGE_CASE_ROWS + [
        (None, f"é {CARD}"),
        (9, "a@b.c 1.1.1.1"),
        (9, "a@b.c 1.1.1.1"),
    ]
    result_rows = find_personal_data(make_documents_df(spark, rows)).collect()
    actual = [(row.doc_id, [span[:3] for span in row.spans]) for row in result_rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, seeds(text)) for doc_id, text in rows
    )
    assert find_personal_data(no_docs).collect() == []


def test_query_matches_reference_regexes(spark, small_dir):
    expected = []
    for row in queries.read_table(spark, small_dir, "documents").collect():
        spans = seeds(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        expected.append(
            (
                row.doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sort_rows(queries.personal_data(spark, small_dir).collect()) == sort_rows(
        expected
    )
