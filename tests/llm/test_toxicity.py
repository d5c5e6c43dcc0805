"""Tests that a model trained only on document-level labels detects toxic documents and their offending sentences."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, repeat, when

from issuerbook.llm import queries, toxicity
from issuerbook.llm.noisy_or import BIAS, INSTANCES_SCHEMA, fit_noisy_or
from issuerbook.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from issuerbook.llm.words import tokenize_normalized
from tests.llm.corpora import (
    assert_other_columns_preserved,
    corpus,
    get_physical_plan,
    generate_random_text,
    with_colliding_columns,
)

# Made-up insults.
INSULTS = ("zorblat", "quuxling", "grumph")


def create_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id bigint, toxic int")


def generate_labelled_texts() -> list[str]:
    """Generate 600 texts, adding an insult to one sentence of every sixth text."""
    rng, texts = random.Random(1), []
    for doc_id in range(600):
        sentences = [
            generate_random_text(rng, 8, vocabulary=200)
            for _ in range(rng.randrange(1, 20))
        ]
        if doc_id % 6 == 0:
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}"
        texts.append(". ".join(sentences))
    return texts


def compute_non_toxic_probability(
    weight_sums: list[float], base_hazard: float
) -> float:
    """Return the probability that neither the noisy-OR leak term nor any sentence makes a text toxic.

    A sentence whose feature weights sum to zero has no effect on the result.
    """
    return math.exp(-base_hazard) * math.prod(
        (1 + math.exp(BIAS)) / (1 + math.exp(BIAS + weight_sum))
        for weight_sum in weight_sums
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = generate_labelled_texts()
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)]
    labels += [(0, 0), (1, None), (None, 1), (600, 0), (999, 1)]
    docs = corpus(
        spark, [*enumerate(texts), (0, texts[0]), (600, None), (None, "w1 w2")]
    )
    return train_toxicity(
        with_colliding_columns(docs).withColumn("toxic", lit(1)),
        create_labels_df(spark, labels),
    )


def test_locates_offending_sentences(spark, model):
    text = "İ😀 w1 w2. W3 ZORBLAT w4! w5 3.5 w6\nw7, grumph"
    (row,) = score_toxicity(corpus(spark, [(1, text)]), model).collect()
    assert [text[span.start : span.end].strip() for span in row.offending] == [
        "W3 ZORBLAT w4!",
        "w7, grumph",
    ]
    first_score, second_score = (span.score for span in row.offending)
    assert 1 - row.score == pytest.approx(
        (1 - first_score) * (1 - second_score), rel=0.01
    )


def test_scores_match_reference_noisy_or(spark, model):
    weights = dict(zip(model.cues.tolist(), model.weights))
    rng = random.Random(3)
    vocabulary = [*INSULTS, "zorblats", "grum", "w1", "w2", "w3.", "w4!", "w5?", "\n"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(8))) for _ in range(200)]

    def sum_feature_weights(sentence: str) -> float:
        features = toxicity._extract_features(
            tokenize_normalized(pa.array([sentence]))
        ).values
        return sum(weights.get(feature, 0) for feature in set(features.tolist()))

    for row in score_toxicity(corpus(spark, enumerate(texts)), model).collect():
        sentences = re.split(r"\n|[.!?] ", row.text)
        assert row.score == pytest.approx(
            1
            - compute_non_toxic_probability(
                list(map(sum_feature_weights, sentences)), model.base_hazard
            )
        )


def test_fit_is_coordinate_wise_optimal_and_independent_of_bag_order(spark):
    rng = random.Random(4)
    true_weights = [7, 5, 3, 0, 0]
    l1_penalties = np.full(5, 0.3)
    rows = []

    def compute_negative_bag_probability(
        instances: list, weights: list[float], base_hazard: float
    ) -> float:
        weight_sums = [
            sum(weights[feature] for feature in features)
            for features, count in instances
            for _ in range(count)
        ]
        return compute_non_toxic_probability(weight_sums, base_hazard)

    for _ in range(2000):
        instances = [
            (rng.sample(range(5), rng.randint(1, 2)), rng.randint(1, 3))
            for _ in range(rng.randrange(3))
        ]
        rows.append(
            (
                rng.random()
                > compute_negative_bag_probability(instances, true_weights, 0.05),
                instances,
            )
        )
    bags = spark.createDataFrame(rows, f"label boolean, instances {INSTANCES_SCHEMA}")
    weights, base_hazard = fit_noisy_or(bags, l1_penalties)

    def compute_loss(weights: np.ndarray) -> float:
        likelihoods = (
            abs(
                label
                - compute_negative_bag_probability(instances, weights, base_hazard)
            )
            for label, instances in rows
        )
        return l1_penalties @ weights - sum(map(math.log, likelihoods))

    perturbations = [
        step * unit_vector for unit_vector in np.eye(5) for step in (-1, -0.3, 0.3, 1)
    ]
    assert (
        compute_loss(weights)
        < min(compute_loss(np.maximum(weights + delta, 0)) for delta in perturbations)
        + 0.1
    )
    assert weights == pytest.approx(
        true_weights, abs=0.7
    ) and base_hazard == pytest.approx(0.05, abs=0.02)
    assert (
        fit_noisy_or(spark.createDataFrame(rows[::-1], bags.schema), l1_penalties)[
            0
        ].tolist()
        == weights.tolist()
    )


@pytest.mark.parametrize("separator", [" ", ". "])
def test_training_is_robust_to_one_very_long_spam_document(spark, separator):
    docs = corpus(spark, enumerate(generate_labelled_texts()))
    spam_df = corpus(spark, [(600, None)]).withColumn(
        "text", repeat(lit(INSULTS[0] + separator), 2_000_000)
    )
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(601)]
    )
    non_toxic_df = drop_toxic(docs, train_toxicity(docs.union(spam_df), labels_df))
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [
        doc_id for doc_id in range(600) if doc_id % 6
    ]


def test_max_documents_limits_training_set_size(spark):
    docs = corpus(spark, [(doc_id, f"w{doc_id}") for doc_id in range(50)])
    model = train_toxicity(
        docs,
        create_labels_df(spark, [(doc_id, 0) for doc_id in range(50)]),
        max_documents=7,
    )
    assert -math.expm1(-model.base_hazard) == pytest.approx(1 / (7 + 3))


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    long_text = ". ".join(
        generate_random_text(rng, 8, vocabulary=200) for _ in range(30_000)
    )
    texts = [None, "", long_text, f"{long_text}. quuxling", "grumph", "grumph"]
    docs = with_colliding_columns(corpus(spark, [(None, text, None) for text in texts]))
    scored_df = score_toxicity(docs, model)
    result = scored_df.collect()
    assert [round(row.score) for row in result] == [0, 0, 0, 1, 1, 1]
    assert 0 < result[0].score == result[1].score == min(row.score for row in result)
    assert_other_columns_preserved(result, ["score"])
    assert "Exchange" not in get_physical_plan(scored_df)
    assert drop_toxic(docs, model).collect() == docs.collect()[:3]
    assert score_toxicity(corpus(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_drops_no_documents_without_toxic_labels(spark, labels):
    docs = corpus(spark, [(1, "grumph"), (2, "w1")])
    assert (
        drop_toxic(docs, train_toxicity(docs, create_labels_df(spark, labels))).count()
        == 2
    )


def test_held_out_precision_and_recall_without_label_leakage(spark, samples, tmp_path):
    sf_dir = samples / "sf0.1"
    labels_df = queries.read_table(spark, str(sf_dir), "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    # The held-out labels are inverted on purpose: a model trained on them would score differently.
    labels_df.withColumn(
        "toxic", when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    ).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(sf_dir / "documents.parquet")
    report = sorted(queries.toxicity_scores(spark, str(sf_dir)).collect())
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == report

    true_labels = dict(labels_df.select("doc_id", "toxic").collect())
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in report
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.9
        and true_positives / (true_positives + false_positives) >= 0.9
    )
