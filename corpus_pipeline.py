"""From raw documents to token IDs: drop toxic texts, copies and benchmark leaks, then encode.

Each stage takes the previous stage's output and the directory containing the other input tables.
Its result is written as Parquet to the shared checkpoint directory and read back, so losing an
executor never recomputes an earlier stage. Filter stages return retained rows unchanged, including
any extra columns. Null text is treated as empty, rows are identified by the composite key of ID
and text, and empty input produces empty output.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm import byte_bpe
from tiermart.llm.decontamination import remove_contaminated
from tiermart.llm.documents import sanitize_text, select_retained_documents
from tiermart.llm.exact_dedup import exact_duplicates
from tiermart.llm.queries import load_byte_bpe, read_table, read_training_labels
from tiermart.llm.simhash import near_duplicates
from tiermart.llm.toxicity import filter_toxic_docs
from tiermart.session import session_builder
from tiermart.storage.files import Files
from tiermart.storage.scratch import brief_tables, materialize, write_and_read_back

logger = logging.getLogger("tiermart.corpus")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return filter_toxic_docs(docs, read_training_labels(spark, sf_dir, "toxic"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return select_retained_documents(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID per SimHash connected component."""
    return select_retained_documents(
        docs, near_duplicates(docs, shingle_words=3, max_distance=3)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token `ids`, token count and a round-trip decoding flag.

    Token offsets into the text are stored as a digest in `offsets_sha256`.
    """
    tokenized_df = byte_bpe.round_trip(docs, load_byte_bpe()).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "round_trip": F.col("decoded_bytes")
            == sanitize_text("text").cast("binary"),
        }
    )
    return tokenized_df.drop("text", "decoded_bytes")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, logging the row count after each filter.

    Only the final result is retained: in the new directory `output` if given, otherwise until the
    session ends. Raises FileExistsError before any work is done if `output` exists.
    """
    if output and Files(spark).exists(output):
        raise FileExistsError(f"{output} exists already")
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with brief_tables(spark, "stages") as checkpoint:
        for name, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
            if logger.isEnabledFor(logging.INFO):
                logger.info("%s kept %d documents", name, docs.count())
        tokens_df = final_stage(spark, docs, sf_dir)
        return (
            write_and_read_back(tokens_df, output)
            if output
            else materialize(tokens_df, "corpus")
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or through `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the table of token IDs")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    run_pipeline(
        session_builder("tiermart-corpus").getOrCreate(),
        args.tables,
        output=args.output,
    )


if __name__ == "__main__":
    main()
