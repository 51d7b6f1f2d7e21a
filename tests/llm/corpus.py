"""Synthetic test documents, including the edge cases that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.operators.frames import create_local_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score key head record bucket kept copies fingerprint component leader ids spans label row "
    "features host path rule verdict text_hash n_tokens n_words values words kind threshold"
).split()


def random_text(
    seed: int, n_words: int, syllables: str = "ta ri mo ne su ka lo vi de ba"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


_MIXED_WHITESPACE_TEXT = "\n\n  go,\u00a0\u00a0 \u2003on \u3000x\u0085 y \x1c\x1f z"
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "Word"),
    (5, "word"),
    (6, "Two words"),
    (
        7,
        "Éa ÉA éa İstanbul ΟΔΟΣ e\u0301 \u0301x 日本語のテキスト 👩\u200d👩\u200d👧 \x00 nul",
    ),
    (8, f"It's  they'LL {_MIXED_WHITESPACE_TEXT} 12345 <|endoftext|> !  "),
    (9, random_text(9, 60)),
    (9, random_text(9, 60)),
    (10, random_text(10, 40)),
    (10, random_text(11, 40)),
    (11, random_text(9, 60).upper()),
    (None, random_text(12, 30)),
    (None, random_text(10, 40)),
    (None, None),
    (-5, "1234 5678 ..."),
    (12, random_text(13, 220_000)),
    (13, "a" * 30_000),
    (2**63 - 1, "ha " * 5000),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], lang: str | None = None
) -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, with extra columns to test name collisions."""
    docs = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    metadata_columns = {
        "lang": F.lit(lang).cast("string"),
        "source": F.lit(None).cast("string"),
    }
    return docs.withColumns(
        metadata_columns | {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
