"""Test quality score shrinkage toward host and corpus priors, and accuracy on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, random_text
from tiermart.llm import queries
from tiermart.llm.quality import score_quality, with_site_priors
from tiermart.llm.url_filter import extract_host, extract_path
from tiermart.operators.frames import create_local_df

SCORED_SCHEMA = "host long, path long, text_score double"


def test_shrinkage_has_lower_mse_than_raw_and_global_means(spark):
    rng, path_rates, rows = random.Random(1), {}, []
    for host in range(150):
        host_rate = rng.betavariate(6, 3)
        for path in range(4 * host, 4 * host + 4):
            path_rates[path] = rng.betavariate(12 * host_rate, 12 * (1 - host_rate))
            n_docs = rng.choice([2, 4, 40])
            rows += [
                (host, path, float(rng.random() < path_rates[path]))
                for _ in range(n_docs)
            ]
    priors_by_path = with_site_priors(
        create_local_df(spark, rows, SCORED_SCHEMA)
    ).groupBy("path")
    estimates = np.array(
        priors_by_path.avg("text_score", "host_prior", "path_prior").collect()
    )
    true_rates = np.array([path_rates[path] for path in estimates[:, 0]])
    raw_mse, host_mse, path_mse = ((estimates[:, 1:] - true_rates[:, None]) ** 2).mean(
        axis=0
    )
    assert (
        path_mse < host_mse < min(raw_mse, true_rates.var()) and path_mse < raw_mse / 3
    )


def test_document_is_excluded_from_its_own_prior(spark):
    rows = [(1, 1, 0.9), (1, 1, 1.0)] * 20 + [(2, 2, 0.0), (2, 2, 0.1)] * 20
    rows += [(3, 3, 1.0), (None, None, 0.0)]
    rows_by_host = {
        row.host: row
        for row in with_site_priors(
            create_local_df(spark, rows, SCORED_SCHEMA)
        ).collect()
    }
    assert rows_by_host[1].path_prior > 0.9 and rows_by_host[2].path_prior < 0.1
    assert (rows_by_host[3].path_prior, rows_by_host[None].path_prior) == pytest.approx(
        (0.5, 0.5)
    )


def test_identical_texts_are_ranked_by_host_and_path_priors(spark):
    section_labels = {
        "good.test/a": 1,
        "mixed.test/news": 1,
        "mixed.test/ads": 0,
        "spam.test/a": 0,
    }
    rows = [
        (
            random_text(n, 50).replace(" ", " " if label else "$$$ "),
            f"http://{section}/{n}",
            label,
        )
        for section, label in section_labels.items()
        for n in range(25)
    ]
    borderline_text = random_text(0, 50).replace(" ", "$$$ ", 12)
    rows += [
        (borderline_text, f"http://{section}/x", None)
        for section in [*section_labels, "new.test/a"]
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = create_local_df(
        spark, rows_with_ids, "doc_id long, text string, url string, label int"
    )
    section = F.substring_index(extract_path(F.col("url")), "/", 2)
    scored_df = score_quality(docs, docs, extract_host(F.col("url")), section).filter(
        "doc_id >= 100"
    )
    good, news, ads, spam, unseen = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert good > news > unseen > ads > spam


@pytest.mark.parametrize(
    "given", [[], [(9, 1), (9, 1), (10, 1), (13, 0), (1, 0), (None, 0), (4, None)]]
)
def test_handles_edge_case_rows(spark, odd_docs, no_docs, given):
    labels_df = create_local_df(spark, given, "doc_id long, label int")
    rows = score_quality(
        odd_docs, labels_df, F.col("doc_id") % 2, F.col("lang")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if row.doc_id == 9}) == 1
    assert given or [row.score for row in rows] == pytest.approx([0.5] * len(rows))
    assert (
        score_quality(no_docs, labels_df, F.col("source"), F.col("lang")).collect()
        == []
    )


def test_held_out_accuracy(spark, large_dir):
    predictions_df = queries.quality(spark, large_dir).filter("held_out")
    rows = predictions_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.kept for row in rows if row.quality]) >= 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.05
