"""Test selection of the frequent pre-tokens whose counts are broadcast."""

from tests.support import collect_sorted_rows
from tiermart.llm.token_counts import frequent_pretokens


def test_counts_pretokens_across_all_partitions(spark):
    # Each numbered word appears in two rows, in different partitions.
    texts_df = spark.range(0, 12_000, 1, 4).selectExpr(
        "concat('w', id % 6000, ' all') AS text"
    )
    expected = {f"w{n}".encode(): 2 for n in range(6000)} | {b" all": 12_000}
    assert dict(collect_sorted_rows(frequent_pretokens(texts_df, 10_000))) == expected
    assert collect_sorted_rows(frequent_pretokens(texts_df, 1)) == [(b" all", 12_000)]
