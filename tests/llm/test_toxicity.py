import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from accesslake.llm import plans
from accesslake.llm.block_max import BlockMaxIndex
from accesslake.llm.toxicity import fit_toxicity, platt_scaling, score_toxicity
from tests.llm.support import make_documents, generate_words, with_conflicting_columns

# Synthetic toxic terms.
INSULTS = ("grobnak", "zilchwit", "snarfle", "blorp")
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 800 documents and labels for the first 600. Every eighth document is toxic."""
    rng, rows = random.Random(15), []
    for doc_id in range(800):
        insults = rng.choices(INSULTS, k=rng.randint(1, 3)) if doc_id % 8 == 0 else []
        rows.append(
            (doc_id, " ".join(generate_words(rng, rng.randint(5, 150), 800) + insults))
        )
    labels = spark.createDataFrame(
        [(n, int(n % 8 == 0)) for n in range(600)], LABEL_SCHEMA
    )
    return make_documents(spark, rows), labels


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus)


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(16)
    dense = rng.integers(1, 4, (4000, 60)) * (rng.random((4000, 60)) < 0.05) / 4
    dense[:, 0] = 0.25
    dense = dense[np.lexsort(dense.T)]
    sparse = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index, scored = BlockMaxIndex(sparse, 61), []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored.append(original_score(*args)) or scored[-1],
    )
    for query_id in range(0, 4000, 50):
        dot_products = dense @ dense[query_id]
        neighbor_ids, scores = index.nearest(sparse[query_id], 5)
        assert (
            neighbor_ids.tolist()
            == np.argsort(-dot_products, kind="stable")[:5].tolist()
        )
        assert scores.tolist() == dot_products[neighbor_ids].tolist()
    assert sum(len(candidate_ids) for candidate_ids, _ in scored) < 0.6 * 80 * 4000
    assert len(index.nearest((np.array([60]), np.ones(1)), 5)[0]) == 0


def test_platt_scaling_recovers_sigmoid_parameters():
    rng = np.random.default_rng(17)
    votes = rng.random(50_000)
    labels = (rng.random(50_000) < 1 / (1 + np.exp(3 - 5 * votes))).astype(int)
    assert platt_scaling(votes, labels, np.ones(50_000)) == pytest.approx(
        (5, -3), abs=0.15
    )


def test_classifies_unlabelled_documents_with_evidence(corpus, model):
    for row in score_toxicity(corpus[0].filter("doc_id >= 600"), model).collect():
        is_toxic = row.doc_id % 8 == 0
        assert (row.score >= 0.3) == is_toxic
        assert set(row.terms) == {
            f"{word[:4]}*" for word in INSULTS if word in row.text
        }
        assert sum(neighbor.votes for neighbor in row.evidence) == 7
        assert (
            row.evidence[0].doc_id < 600
            and (row.evidence[0].doc_id % 8 == 0) == is_toxic
        )


def test_idf_includes_unlabelled_documents(corpus, model):
    doc_frequency = corpus[0].filter(col("text").contains("blorp")).count()
    idf = model.idf[model.vocabulary.terms.index("blor*")]
    assert idf == pytest.approx(np.log(801 / (doc_frequency + 1)) + 1)


def test_scores_edge_case_documents(spark, model):
    long_text = "w1 w2 " * 500_000 + "GROBNAK, zilchwit!" * 20
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "blorp w1"),
        (4, "w1"),
        (4, "w1"),
        (5, long_text),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "label", "score")
    scored_df = score_toxicity(docs, model)
    assert scored_df.columns == [*docs.columns[:-1], "score", "terms", "evidence"]
    scored_rows = scored_df.collect()
    assert [row[:2] for row in scored_rows] == rows and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.score >= 0.3] == [None, 5]


def test_fit_ignores_invalid_and_duplicate_labels_and_caps_sample_size(spark, corpus):
    docs, labels = corpus
    edge_case_labels = spark.createDataFrame(
        [(None, 1), (601, None), (602, 7), (0, 0), (9999, 1)], LABEL_SCHEMA
    )
    docs = with_conflicting_columns(
        docs.union(docs).union(make_documents(spark, [(1, None)])), "label", "weight"
    )
    model = fit_toxicity(
        docs, with_conflicting_columns(labels.union(labels).union(edge_case_labels)), 80
    )
    clean_count, toxic_count = model.label_counts.sum(axis=0)
    assert toxic_count == 75 and clean_count in (80, 81)


@pytest.mark.parametrize(
    "known, low, high", [("false", 0, 0), ("toxic = 0", 0, 0.01), ("toxic = 1", 0.9, 1)]
)
def test_handles_empty_or_single_class_labels(corpus, known, low, high):
    docs, labels = corpus
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels.filter(known)))
    assert scored_df.filter(col("score").between(low, high)).count() == 800


def test_empty_input_returns_no_rows(spark, corpus):
    assert plans.with_toxicity(make_documents(spark, []), corpus[1]).collect() == []


def test_held_out_f1_score(spark, sample_dir):
    """Use the larger sample because the smaller one has almost no non-English toxic examples."""
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = plans.read_table(spark, data_dir, "labels")
    rows = plans.toxicity_scores(spark, data_dir).join(labels, "doc_id").collect()
    held_out = {row.doc_id: row for row in rows if row.held_out}
    assert not held_out.keys() & {
        neighbor.doc_id for row in rows for neighbor in row.evidence
    }
    true_positives = sum(row.toxic * row.predicted for row in held_out.values())
    assert (
        2 * true_positives / sum(row.toxic + row.predicted for row in held_out.values())
        >= 0.9
    )
