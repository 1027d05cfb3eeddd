"""Tests for the classifier's components and its accuracy on held-out documents."""

import math
import zlib

import numpy as np
import pytest

from hourahead.llm import queries
from hourahead.llm.classifier import (
    Classifier,
    ClassifierConfig,
    dual_coordinate_descent,
    fit_classifier,
    score_texts,
    with_labels,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    random_text,
    sample_dir,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

EXAMPLES_SCHEMA = "text string, label int"


def make_labelled_texts(n: int) -> list[tuple]:
    return [
        (f"{random_text(seed, 5)} {'fine' if seed % 2 else '$$$'}", seed % 2)
        for seed in range(n)
    ]


def test_accuracy_on_held_out_documents(spark):
    scores = queries.quality_scores(spark, sample_dir("sf0.01"))
    rows_by_id = {row.doc_id: row for row in scores.collect()}
    assert len(rows_by_id) == len(read_sample_rows("documents", "sf0.01"))
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [
        row
        for row in read_sample_rows("labels", "sf0.01")
        if rows_by_id[row[0]].held_out
    ]
    assert (
        np.mean(
            [rows_by_id[doc_id].predicted == label for doc_id, label, _ in held_out]
        )
        >= 0.95
    )


def test_log_count_ratios_use_document_frequency(spark):
    config = ClassifierConfig(max_gram=1, hash_bits=10)
    examples = table(
        spark, EXAMPLES_SCHEMA, [("a a a b", 1), ("a a a b", 1), ("b", 0), ("a", None)]
    )
    ratios = fit_classifier(examples, config).ratios
    assert ratios[config.indicators(b"a")] == pytest.approx(
        math.log((3 / 1028) / (1 / 1025))
    )
    assert ratios[config.indicators(b"b")] == pytest.approx(
        math.log((3 / 1028) / (2 / 1025))
    )


@pytest.mark.parametrize(("cost", "expected"), [(10, [0.5, 1.0]), (0.1, [0.25, 0.1])])
def test_coordinate_descent_converges_to_optimum(cost, expected):
    examples = [
        (np.array([i]), np.array([value]))
        for i, value in [(0, 2.0), (0, 4.0), (1, 1.0)]
    ]
    config = ClassifierConfig(tolerance=1e-9, max_epochs=200)
    weights = np.zeros(2)
    dual_coordinate_descent(examples, np.full(3, cost), np.zeros(3), weights, config)
    assert weights == pytest.approx(expected)


@pytest.mark.parametrize(
    "shard_indicators", [10**6, 250], ids=["one shard", "six shards"]
)
def test_objective_matches_reference_solver_for_any_shard_count(
    spark, shard_indicators
):
    # Flip every ninth label so that the classes are not linearly separable.
    examples = [
        (text, label ^ (n % 9 == 0))
        for n, (text, label) in enumerate(make_labelled_texts(120))
    ]
    config = ClassifierConfig(hash_bits=8, shard_indicators=shard_indicators)
    model = fit_classifier(table(spark, EXAMPLES_SCHEMA, examples), config)
    x = np.zeros((len(examples), 257))
    for row, (text, label) in zip(x, examples):
        features = config.indicators(text.encode())
        row[features], row[-1] = (
            model.ratios[features] / np.linalg.norm(model.ratios[features]),
            1,
        )
        row *= 2 * label - 1

    def objective(w: np.ndarray) -> float:
        return w @ w / 2 + np.maximum(1 - x @ w, 0).sum()

    gram, duals = x @ x.T, np.zeros(len(x))
    step_size = 1 / np.linalg.norm(gram, 2)
    for _ in range(30_000):
        duals = np.clip(duals + step_size * (1 - gram @ duals), 0, config.cost)
    model_objective = objective(np.append(model.weights, model.bias))
    assert model_objective == pytest.approx(objective(duals @ x), rel=config.max_gap)


def test_sharded_model_is_independent_of_partitioning_and_can_be_reloaded(
    spark, tmp_path
):
    examples = table(spark, EXAMPLES_SCHEMA, make_labelled_texts(200))
    config = ClassifierConfig(shard_indicators=500)
    model = fit_classifier(examples, config)
    assert np.allclose(
        fit_classifier(examples.repartition(7), config).weights, model.weights
    )
    model.save(spark, str(tmp_path / "model"))
    held_out_df = table(spark, EXAMPLES_SCHEMA, make_labelled_texts(300)[200:])
    scored_rows = score_texts(
        held_out_df, Classifier.load(spark, str(tmp_path / "model"))
    ).collect()
    assert all((row.score >= 0.5) == row.label for row in scored_rows)


def test_scores_all_edge_case_rows(spark):
    examples = [*make_labelled_texts(20), (None, 0), ("", 1), ("x", 7)]
    model = fit_classifier(table(spark, EXAMPLES_SCHEMA, examples))
    rows = [
        (None, None),
        (1, ""),
        (2, "fine"),
        (2, "fine"),
        (3, "filler " * 100_000 + "$$$"),
    ]
    scored_df = score_texts(
        add_conflicting_columns(create_documents_df(spark, rows), "score"), model
    )
    null, empty, positive, duplicate, long = (
        row.score for row in scored_df.sort("doc_id").collect()
    )
    assert null == empty and positive == duplicate > 0.5 > long


def test_labels_are_joined_on_doc_id(spark):
    docs = add_conflicting_columns(
        create_documents_df(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")]), "label"
    )
    label_rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (9, 0)]
    labelled_df = with_labels(
        docs, table(spark, "doc_id long, quality int", label_rows), "quality"
    )
    assert_rows(labelled_df, [("a", 1), ("b", 0), ("b", 1)])


def test_large_label_table_is_sampled_for_broadcast_join(spark, monkeypatch):
    monkeypatch.setattr("hourahead.session.BROADCAST_ROWS", 500)
    docs = spark.range(5000).selectExpr("id as doc_id", "string(id) as text")
    labels = spark.range(5000).selectExpr("id as doc_id", "int(id % 4 = 0) as quality")
    sampled_df = with_labels(docs, labels, "quality", sample_size=400)
    assert (
        "strategy=broadcast" in sampled_df._jdf.queryExecution().analyzed().toString()
    )
    sampled_rows = collect_rows(sampled_df)
    assert 340 <= len(sampled_rows) <= 460
    assert np.mean([label for _, label in sampled_rows]) == pytest.approx(
        0.25, abs=0.07
    )
    assert_rows(
        with_labels(docs, labels.union(labels).repartition(7), "quality", 400),
        sampled_rows,
    )
    assert with_labels(docs, labels, "quality", sample_size=5000).count() == 5000
    assert with_labels(docs, labels, "quality", sample_size=None).count() == 5000


def test_empty_and_single_class_inputs(spark):
    docs = create_documents_df(spark, [(1, "a")])
    untrained = fit_classifier(table(spark, EXAMPLES_SCHEMA, []))
    assert score_texts(docs, untrained).first().score == 0.5
    assert (
        score_texts(docs, fit_classifier(table(spark, EXAMPLES_SCHEMA, [("b", 0)])))
        .first()
        .score
        < 0.5
    )
    assert score_texts(create_documents_df(spark, []), untrained).collect() == []
