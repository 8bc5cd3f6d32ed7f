import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewtide.llm import queries
from reviewtide.llm.inputs import read_table
from reviewtide.llm.network import fit_network, fit_temperature
from reviewtide.llm.quality import QualityClassifier
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    make_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def test_classifier_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = queries.quality_scores(spark, data_dir).where("held_out")
    results = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id").toPandas()
    assert (results.predicted == results.quality).groupby(
        results.quality
    ).mean().min() > 0.9
    assert ((results.score - results.quality) ** 2).mean() < 0.02


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, corpus_dir):
    docs_df = read_table(spark, corpus_dir, "documents")
    labels_df = read_table(spark, corpus_dir, "labels")
    flipped_labels_df = labels_df.withColumn(
        "quality", F.col("quality").bitwiseXOR(queries.is_held_out().cast("int"))
    )
    baseline = queries.fit_quality_classifier(docs_df, labels_df).with_scores(docs_df)
    perturbed = queries.fit_quality_classifier(
        docs_df.repartition(5), flipped_labels_df
    ).with_scores(docs_df.repartition(3))
    baseline, perturbed = (
        dict(df.select("doc_id", "score").collect()) for df in (baseline, perturbed)
    )
    assert baseline == pytest.approx(perturbed)


def test_edge_case_rows_get_valid_probabilities(spark):
    rng = random.Random(0)
    # The uppercase texts with exclamation marks are synthetic low-quality examples.
    rows = make_edge_case_documents() + [
        (1000 + n, generate_text(rng, 40).upper().replace(" ", "!! "))
        for n in range(30)
    ]
    labels = [(doc_id, 1) for doc_id in range(60)] + [(1000 + n, 0) for n in range(20)]
    labels += [(None, 0), (1, None), (1000, 1)]
    docs_df = with_conflicting_columns(make_df(spark, rows))
    scored_rows = (
        QualityClassifier.fit(
            docs_df, make_df(spark, labels, LABELS_SCHEMA), max_training_rows=70
        )
        .with_scores(docs_df)
        .collect()
    )
    assert sort_rows(row[:-1] for row in scored_rows) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert all(
        row.score < 0.5 for row in scored_rows if row.doc_id in range(1020, 1030)
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1


def test_score_defaults_to_one_half_without_training_data(spark):
    model = QualityClassifier.fit(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert model.with_scores(make_df(spark, [])).collect() == []
    assert model.with_scores(make_df(spark, [(1, "any text")])).first().score == 0.5


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    network = fit_network(features[:2000], labels[:2000])
    assert (
        np.mean((network.probabilities(features[2000:]) >= 0.5) == labels[2000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)
