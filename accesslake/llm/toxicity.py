"""Score documents for toxicity with a k-nearest-neighbour vote over labelled examples.

Texts are TF-IDF vectors over discriminative terms only; with all words, topic and language would
dominate similarity. The examples are a bounded sample, so their index is broadcast and scoring
takes a single pass without a shuffle. Document frequencies are computed over the whole corpus.
"""

from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, ifnull, lit, xxhash64

from accesslake.llm.arrays import flat_values, list_column
from accesslake.llm.block_max import BlockMaxIndex, SparseVector
from accesslake.llm.documents import wrap_rows, map_texts, unwrap_rows
from accesslake.llm.terms import (
    Vocabulary,
    inverse_document_frequencies,
    select_discriminative_terms,
)
from accesslake.sources.storage import checkpoint_dataframe

# Added to a neighbour's cosine distance to keep its inverse-distance weight finite.
_DISTANCE_FLOOR = 0.05
_CALIBRATION_STEPS = 50
_RESULT_SCHEMA = (
    "score double, terms array<string>,"
    "evidence array<struct<doc_id: long, cosine: double, votes: int, toxic_share: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of examples. Identical vectors share one entry with a count per label."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    label_counts: np.ndarray
    neighbours: int
    calibration: tuple[float, float] = (0.0, -np.inf)

    def vote(
        self, entry_ids: np.ndarray, cosines: np.ndarray, counts: np.ndarray
    ) -> tuple[float, list]:
        """Return the weighted share of toxic votes and the contributing neighbours.

        The share is 0 if there are no neighbours. An entry with more examples than remaining votes
        casts only the remaining votes, using its overall toxic share.
        """
        remaining = self.neighbours
        toxic_weight = 0.0
        total_weight = 0.0
        evidence = []
        for doc_id, cosine, (n_clean, n_toxic) in zip(
            self.doc_ids[entry_ids].tolist(), cosines.tolist(), counts.tolist()
        ):
            if votes := min(remaining, n_clean + n_toxic):
                weight = votes / (1 - cosine + _DISTANCE_FLOOR)
                share = n_toxic / (n_clean + n_toxic)
                remaining = remaining - votes
                toxic_weight = toxic_weight + weight * share
                total_weight = total_weight + weight
                evidence.append((doc_id, min(cosine, 1.0), votes, share))
        return (toxic_weight / total_weight if total_weight else 0.0), evidence

    def judge(self, texts: pa.Array) -> dict[str, tuple]:
        cache, results = {}, []
        for vector in _build_tfidf_vectors(*self.vocabulary.count(texts), self.idf):
            if (key := _vector_key(vector)) not in cache:
                entry_ids, cosines = self.index.nearest(vector, self.neighbours)
                vote, evidence = self.vote(
                    entry_ids, cosines, self.label_counts[entry_ids]
                )
                terms = [
                    self.vocabulary.terms[term_id] for term_id in vector[0] if term_id
                ]
                cache[key] = (
                    _logistic(np.polyval(self.calibration, vote)),
                    terms,
                    evidence,
                )
            results.append(cache[key])
        return dict(zip(("score", "terms", "evidence"), zip(*results)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_label: int = 20_000,
    max_terms: int = 2_000,
    neighbours: int = 7,
    false_discovery_rate: float = 0.05,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    For each label, the `max_examples_per_label` ids with the smallest hashes are sampled. Together
    with `max_terms`, this bounds the model size. Identical texts are deduplicated. Other label
    values, null ids and ids without a document are ignored, and an id with both labels is treated
    as toxic. All scores are near 0 without toxic examples, and near 1 without clean ones.
    """
    texts = docs.select(
        col("doc_id").cast("long"), ifnull("text", lit("")).alias("text")
    )
    examples = checkpoint_dataframe(
        _sample_examples(texts, labels, max_examples_per_label)
    )
    vocabulary = select_discriminative_terms(examples, max_terms, false_discovery_rate)
    idf = inverse_document_frequencies(texts, vocabulary)
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_terms(batch: pa.Array) -> dict[str, pa.Array]:
        terms, counts, offsets = broadcast_vocabulary.value.count(batch)
        return {
            "terms": list_column(terms, offsets),
            "counts": list_column(counts, offsets),
        }

    sample = map_texts(
        examples, count_terms, "terms array<int>, counts array<int>"
    ).toArrow()
    return _build_model(sample.sort_by("doc_id"), vocabulary, idf, neighbours)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each row's `score`, discriminative `terms` and contributing neighbours (`evidence`).

    The score estimates the probability of a toxic label from the full text alone. Null or empty
    text has no neighbours and is scored as having no toxic votes. Ties between equidistant
    examples are broken deterministically. Null and duplicate ids pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = map_texts(
        wrap_rows(docs),
        lambda texts: broadcast_model.value.judge(texts),
        _RESULT_SCHEMA,
        keep_text=True,
    )
    return unwrap_rows(scored, docs, "score", "terms", "evidence")


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return a sample of texts stratified by `label`, with the inverse sampling rate as `weight`."""
    valid_labels = checkpoint_dataframe(
        labels.select("doc_id", col("toxic").cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id").hint("merge"), "doc_id", "semi")
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    clean, toxic = (
        valid_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
        .withColumn("weight", lit(max(1.0, label_counts.get(label, 0) / limit)))
        for label in (0, 1)
    )
    return (
        texts.join(broadcast(clean.union(toxic)), "doc_id")
        .groupBy("text", "label", "weight")
        .agg(F.min("doc_id").alias("doc_id"))
    )


def _build_tfidf_vectors(
    terms: np.ndarray, counts: np.ndarray, offsets: np.ndarray, idf: np.ndarray
) -> list[SparseVector]:
    weights = (1 + np.log(counts)) * idf[terms]
    rows = map(slice, offsets[:-1], offsets[1:])
    return [(terms[row], weights[row] / np.linalg.norm(weights[row])) for row in rows]


def _vector_key(vector: SparseVector) -> tuple:
    return tuple(vector[0].tolist()), tuple(vector[1].tolist())


def _build_model(
    sample: pa.Table, vocabulary: Vocabulary, idf: np.ndarray, neighbours: int
) -> ToxicityModel:
    terms, offsets = flat_values(sample["terms"].combine_chunks())
    counts, _ = flat_values(sample["counts"].combine_chunks())
    vectors = _build_tfidf_vectors(terms, counts, offsets, idf)
    labels = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    rows_by_vector = defaultdict(list)
    for row, vector in enumerate(vectors):
        rows_by_vector[_vector_key(vector)].append(row)
    # Sorting puts entries with the same terms in the same blocks, keeping block-max bounds tight.
    entries = [rows for _, rows in sorted(rows_by_vector.items())]
    first_rows = [rows[0] for rows in entries]
    model = ToxicityModel(
        vocabulary,
        idf,
        BlockMaxIndex([vectors[row] for row in first_rows], len(idf)),
        sample["doc_id"].to_numpy()[first_rows],
        np.array([np.bincount(labels[rows], minlength=2) for rows in entries]).reshape(
            -1, 2
        ),
        neighbours,
    )
    if not entries:
        return model

    # Calibrate on leave-one-out votes, so each example is scored as if it were unseen.
    votes = np.zeros(len(labels))
    for entry_id, rows in enumerate(map(np.array, entries)):
        entry_ids, cosines = model.index.nearest(vectors[rows[0]], neighbours + 1)
        for label in np.unique(labels[rows]):
            neighbour_counts = model.label_counts[entry_ids]
            neighbour_counts[entry_ids == entry_id, label] -= 1
            votes[rows[labels[rows] == label]] = model.vote(
                entry_ids, cosines, neighbour_counts
            )[0]
    return replace(model, calibration=platt_scaling(votes, labels, weights))


def platt_scaling(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic vote-to-probability curve with Newton's method.

    Targets are smoothed by class size (Platt, 1999), so the fit is finite under perfect separation.
    """
    negatives, positives = np.bincount(labels, minlength=2)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        probs = _logistic(design @ coefficients)
        hessian = design.T @ (design * (weights * probs * (1 - probs))[:, None])
        coefficients += (
            np.linalg.pinv(hessian) @ design.T @ (weights * (targets - probs))
        )
    return float(coefficients[0]), float(coefficients[1])


def _logistic(value: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(value / 2)) / 2
