"""Tests of the models against brute-force references or synthetic data with known structure."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from orbitmart.models import clustering, dirichlet
from orbitmart.models.clustering import k_means
from orbitmart.models.naive_bayes import NaiveBayes
from orbitmart.models.regression import fit_linear
from orbitmart.models.topics import compute_topic_distributions
from orbitmart.models.word_similarity import (
    candidate_groups,
    context_vectors,
    related_terms,
)
from orbitmart.plans.impacts import MASS_CALIBRATION_TABLE, estimate_masses
from orbitmart.plans.star import event_text
from orbitmart.queries import impacts, search
from orbitmart.queries.inputs import english, read_event_documents
from orbitmart.search.analysis import Analyzer
from orbitmart.session import checkpoint
from orbitmart.sources.tables import read_table
from tests.support import assert_rows_equal, parse_datetime, collect_sorted_rows, select

SIGNALS_SQL = """
    SELECT * FROM (
        SELECT event_id, as_double(particle_mass),
            [as_double(qp_amplitude), as_double(qi_amplitude),
            as_double(qt_amplitude), as_double(qc_amplitude)] AS signals
        FROM cda)
    WHERE list_count(signals) = 4 AND list_min(signals) > 0"""


def test_mass_estimates_match_least_squares(spark, awkward_folder, warehouse):
    ids, masses, signals = zip(*select(awkward_folder, SIGNALS_SQL))
    masses = [mass if mass and mass > 0 else None for mass in masses]
    design_matrix = np.column_stack([np.ones(len(ids)), np.log10(signals)])
    train_indices = [i for i, mass in enumerate(masses) if mass]
    coefficients = np.linalg.lstsq(
        design_matrix[train_indices], np.log10([masses[i] for i in train_indices])
    )[0]
    assert_rows_equal(
        impacts.estimate_particle_mass(spark, awkward_folder),
        zip(ids, masses, (10 ** (design_matrix @ coefficients)).tolist()),
    )
    with warehouse.load() as load:
        estimate_masses(load, read_table(spark, awkward_folder, "cda"))
    assert sorted(load.read(MASS_CALIBRATION_TABLE).first()) == pytest.approx(
        sorted(coefficients)
    )


@pytest.mark.parametrize(
    ("rows", "second"), [(50, "0.1 * a + 3"), (50, "0.3D"), (2, "a * a")]
)
def test_rank_deficient_fit_returns_null_coefficients(spark, rows, second):
    df = spark.range(rows).selectExpr(
        "sqrt(id) AS a", f"{second} AS b", "double(id) AS y"
    )
    assert set(fit_linear(df, ["a", "b"], "y").values()) == {None}


def reference_k_means_cost(points, seed):
    """Return the within-cluster sum of squares of a converged run with k-means++ initialisation."""
    rng = np.random.default_rng(seed)
    centers = points[:0]
    weights = np.ones(len(points))
    for _ in range(4):
        centers = np.vstack([centers, rng.choice(points, p=weights / weights.sum())])
        weights = ((points[:, None] - centers) ** 2).sum(axis=2).min(axis=1)
    for _ in range(60):
        nearest = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        centers = np.array(
            [points[nearest == cluster_id].mean(axis=0) for cluster_id in range(4)]
        )
    return ((points - centers[nearest]) ** 2).sum()


def test_impact_clusters_are_converged_ordered_and_near_reference_cost(
    spark, sample_folder
):
    rows = np.array(
        [row[1:] for row in impacts.impact_clusters(spark, sample_folder).collect()]
    )
    points, labels = rows[:, :4], rows[:, 4]
    centers = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    nearest = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
    assert len(rows) == len(select(sample_folder, SIGNALS_SQL))
    assert (nearest == labels).mean() >= 0.998
    assert list(centers[:, 1]) == sorted(centers[:, 1])
    cost = ((points - centers[labels.astype(int)]) ** 2).sum()
    assert cost <= 1.1 * min(reference_k_means_cost(points, seed) for seed in range(10))


def test_k_means_finds_small_outlier_cluster_and_cluster_of_duplicates(spark):
    rng = random.Random(0)
    rows = [(0, -9.0, 0.0)] * 5000 + [(3, 900.0 + offset, 0.0) for offset in range(2)]
    rows += [
        (label, rng.gauss(9 * label, 0.5), rng.gauss(0, 1))
        for label in (1, 2)
        for _ in range(5000)
    ]
    df = spark.createDataFrame(rows, "planted int, x double, y double")
    for input_df in (df, df.repartition(5)):
        assert (
            k_means(input_df, ["x", "y"], 4, order_by="x")
            .where("cluster != planted")
            .isEmpty()
        )


def test_k_means_with_fewer_points_than_clusters(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (-1.0,)], "x double")
    assert_rows_equal(
        k_means(df, ["x"], 4, order_by="x"), [(5.0, 1), (5.0, 1), (-1.0, 0)]
    )


def test_k_means_reinitialises_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        clustering, "_starting_centers", lambda *_: np.array([[0.0], [99.0]])
    )
    df = spark.createDataFrame([(0.0,), (1.0,), (9.0,)], "x double")
    assert_rows_equal(
        k_means(df, ["x"], 2, order_by="x"), [(0.0, 0), (1.0, 0), (9.0, 1)]
    )


def reference_naive_bayes(train_rows):
    class_counts = Counter(label for label, _ in train_rows)
    token_counts = Counter(
        (label, token) for label, tokens in train_rows for token in tokens
    )
    token_totals = Counter(label for label, tokens in train_rows for _ in tokens)
    vocabulary = {token for _, token in token_counts}

    def score(label, tokens):
        return math.log(class_counts[label]) + sum(
            math.log(
                (token_counts[label, token] + 1)
                / (token_totals[label] + len(vocabulary))
            )
            for token in tokens
            if token in vocabulary
        )

    return lambda tokens: {label: score(label, tokens) for label in class_counts}


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_predicted_event_types_match_reference_naive_bayes(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events_sql = """
        SELECT e.id, t.id, time_stamp, tokens_of(e.description, title)
        FROM known_events e LEFT JOIN stored_event_types t ON t.id = event_type_id"""
    events = {}
    for event_id, label, timestamp, tokens in select(data_dir, events_sql):
        role = (
            "untyped"
            if label is None
            else "train" if timestamp < parse_datetime("2014-01-01") else "test"
        )
        events[event_id] = (role, label, tokens)
    score_classes = reference_naive_bayes(
        [event[1:] for event in events.values() if event[0] == "train"]
    )

    predictions = search.predict_event_type(spark, data_dir).collect()
    assert sorted(row.id for row in predictions) == sorted(events)
    for event_id, role, predicted in predictions:
        scores = score_classes(events[event_id][2])
        assert role == events[event_id][0]
        assert scores[predicted] == pytest.approx(max(scores.values()), abs=1e-5)

    is_correct = [
        events[event_id][1] == predicted
        for event_id, role, predicted in predictions
        if role == "test"
    ]
    report_df = search.event_type_accuracy(spark, data_dir).where("role = 'test'")
    assert_rows_equal(
        report_df, [("test", len(is_correct), sum(is_correct) / len(is_correct))]
    )


def test_predictions_are_independent_of_broadcast_threshold(spark, sample_folder):
    events_df = read_table(spark, sample_folder, "stored_events")
    documents_df = events_df.select(
        "id", events_df.event_type_id.alias("label"), event_text()
    ).dropna()
    broadcast_model = NaiveBayes.fit(documents_df)
    split_model = NaiveBayes.fit(documents_df, broadcast_cells=50_000)
    assert (
        broadcast_model.rare_gains is None
        and 0 < split_model.common_gains.count() < 1000
    )
    assert_rows_equal(
        split_model.predict(documents_df),
        collect_sorted_rows(broadcast_model.predict(documents_df)),
    )


@pytest.fixture(scope="module")
def themed_documents(spark):
    """Return documents each drawn from one of three topics, plus three with no informative terms."""
    rng = random.Random(0)
    vocabularies = [
        [f"{topic}{i}" for i in range(12)] for topic in ("ice", "ring", "dust")
    ]
    texts = [
        " ".join(rng.choices(vocabularies[doc_id % 3], k=25)) for doc_id in range(300)
    ]
    rows = enumerate([*texts, "", None, "unique"])
    return spark.createDataFrame(list(rows), "id bigint, text string").coalesce(2)


def test_topic_model_recovers_synthetic_topics(themed_documents):
    distributions = {}
    for row in compute_topic_distributions(
        themed_documents, Analyzer(), topics=5
    ).collect():
        distributions.setdefault(row.id, []).append((row.weight, row.top_terms))
    assert len(distributions) == 303
    assert all(
        sum(weight for weight, _ in dist) == pytest.approx(1)
        for dist in distributions.values()
    )
    for doc_id in range(300):
        assert max(distributions[doc_id])[1].startswith(
            ("ice", "ring", "dust")[doc_id % 3]
        )


def test_topic_model_keeps_rare_words_in_large_vocabulary(spark):
    texts = [
        " ".join(f"w{doc_id}x{word_id}" for word_id in range(100))
        for doc_id in range(250)
    ]
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), "id bigint, text string"
    )
    max_weights_df = (
        compute_topic_distributions(documents_df, Analyzer(), topics=4, steps=3)
        .groupBy("id")
        .max("weight")
    )
    assert max_weights_df.where("`max(weight)` > 0.25").count() == 250


@pytest.mark.parametrize(("documents", "seed"), [(400, 0), (400, -7), (2, 1)])
def test_topics_and_topic_distributions_match_mllib(spark, documents, seed):
    rng = random.Random(0)
    lengths = [0, 90, *(rng.randint(1, 30) for _ in range(documents - 2))]
    term_counts = [Counter(rng.choices(range(100), k=length)) for length in lengths]
    rows = [
        (doc_id, Vectors.sparse(100, dict(counts)))
        for doc_id, counts in enumerate(term_counts)
    ]
    num_partitions = spark.sparkContext.defaultParallelism + 3
    vectors_df = checkpoint(
        spark.createDataFrame(rows, ["id", "features"]).repartition(
            num_partitions, "id"
        )
    )
    lda = LDA(k=4, maxIter=6, seed=seed, subsamplingRate=1.0, learningOffset=1.0)
    model = lda.setOptimizeDocConcentration(False).fit(vectors_df)

    bag_of_words_df = vectors_df.select(
        "id", F.unwrap_udt("features").alias("bag")
    ).select("id", "bag.*")
    weights = dirichlet.fit_topics(
        bag_of_words_df, words=100, topics=4, steps=6, seed=seed
    )
    assert weights == pytest.approx(model.topicsMatrix().toArray().T, rel=1e-6)
    distributions = dict(
        dirichlet.infer_topic_distributions(bag_of_words_df, weights).collect()
    )
    assert len(distributions) == documents and distributions[0] == [0.25] * 4
    for row in model.transform(vectors_df).where("id > 0").collect():
        assert distributions[row.id] == pytest.approx(
            list(row.topicDistribution), abs=1e-6
        )


def test_topic_model_iterations_run_on_arrow_batches(themed_documents, recorded):
    with recorded() as recording:
        compute_topic_distributions(
            themed_documents, Analyzer(), topics=3, steps=2
        ).collect()
    assert len(recording.nodes("MapInArrow")) == 2 + 1


def test_batches_of_long_documents_are_split_without_losing_rows():
    batch = pa.record_batch({"id": range(300), "indices": [np.arange(4000)] * 300})
    sub_batches = list(dirichlet._split_batches(iter([batch]), topics=12))
    assert max(map(len, sub_batches)) < 100
    assert pa.Table.from_batches(sub_batches).equals(pa.table(batch))


def test_sample_events_with_same_dominant_topic_share_type_above_chance(
    spark, sample_folder
):
    doc_topics = search.event_topics(spark, sample_folder).groupBy("id")
    doc_topics = doc_topics.agg(
        F.max_by("topic", "weight").alias("topic"), F.sum("weight").alias("total")
    )
    events = (
        read_table(spark, sample_folder, "stored_events")
        .join(doc_topics, "id", "left")
        .collect()
    )
    assert [row.total for row in events] == pytest.approx([1] * len(events))

    def count_pairs(*columns):
        group_sizes = Counter(
            tuple(row[column] for column in columns) for row in events
        )
        return sum(math.comb(size, 2) for size in group_sizes.values())

    assert (
        count_pairs("topic", "event_type_id") / count_pairs("topic")
        > count_pairs("event_type_id") / count_pairs()
    )


@pytest.mark.parametrize("group", [8, 128])
def test_related_terms_share_topic_regardless_of_group_size(themed_documents, group):
    rows = collect_sorted_rows(
        related_terms(themed_documents, Analyzer(), top=3, group=group)
    )
    assert len(rows) == 36 * 3
    assert all(
        term != related and term[:3] == related[:3] for term, _, related, _ in rows
    )


def test_related_terms_approximate_brute_force_on_sample_data(spark, sample_folder):
    documents_df = read_event_documents(spark, sample_folder)
    analyzer = english(spark, sample_folder)
    vectors = sorted(context_vectors(documents_df, analyzer, window=6).collect())
    matrix = np.zeros((len(vectors), 2048), np.float32)
    for row, (_, indices, values) in zip(matrix, vectors):
        row[indices] = values / np.linalg.norm(values)
    similarities = matrix @ matrix.T
    term_index = {row.term: i for i, row in enumerate(vectors)}
    fifth_best = np.sort(similarities, axis=1)[:, -6]

    actual = search.related_terms(spark, sample_folder).collect()
    expected = [
        similarities[term_index[row.term], term_index[row.related]] for row in actual
    ]
    assert [row.similarity for row in actual] == pytest.approx(expected, abs=1e-4)
    assert {row.term for row in actual} == term_index.keys()
    true_positives = sum(
        row.similarity >= fifth_best[term_index[row.term]] - 1e-4 for row in actual
    )
    assert true_positives >= 0.9 * 5 * len(vectors)


def test_related_terms_maintain_recall_on_larger_vocabulary(spark, sample_folder):
    data_dir = sample_folder.removesuffix("sf0.01") + "sf0.1"
    vectors = context_vectors(
        read_event_documents(spark, data_dir), english(spark, data_dir), window=6
    )
    vectors = sorted(vectors.collect())
    matrix = np.zeros((len(vectors), 2048), np.float32)
    for row, (_, indices, values) in zip(matrix, vectors):
        row[indices] = values / np.linalg.norm(values)
    fifth_best = np.sort(matrix[::10] @ matrix.T, axis=1)[:, -6]
    thresholds = {
        row.term: similarity - 1e-4
        for row, similarity in zip(vectors[::10], fifth_best)
    }

    actual = search.related_terms(spark, data_dir).collect()
    true_positives = sum(
        row.similarity >= thresholds[row.term]
        for row in actual
        if row.term in thresholds
    )
    assert len(vectors) > 9_000 and true_positives >= 0.97 * 5 * len(thresholds)


def test_candidate_groups_cover_all_terms_and_have_bounded_size(spark):
    texts = [f"common a{i} b{i}" for i in range(11_000)]
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), "id bigint, text string"
    )
    groups_df = candidate_groups(
        context_vectors(documents_df, Analyzer(), window=2), tables=3, group=50
    )
    assert_rows_equal(
        groups_df.groupBy("term").count().groupBy("count").agg(F.count("*")),
        [(3, 22_001)],
    )
    assert groups_df.groupBy("group").count().agg(F.max("count")).first()[0] == 50
