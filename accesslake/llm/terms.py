"""Term extraction, feature selection for binary labels, and TF-IDF weighting.

A term is a case-folded word, or a word prefix used as a language-independent approximate stem.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import count
from math import erfc, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, when, zeroifnull

from accesslake.llm.arrays import offsets_to_row_indices, chunk_texts
from accesslake.llm.piece_cache import PieceCache
from accesslake.llm.words import Words
from accesslake.sources.shipping import distribute_package
from accesslake.sources.storage import checkpoint_dataframe

STEM_LENGTHS = range(4, 8)
# Placeholder for out-of-vocabulary words. It lets a vector distinguish one discriminative word in
# a long text from one in a short text, and ensures that any text with words has neighbours.
OTHER_WORDS = "<other>"

_WORD = re.compile(r"\w+")
_MIN_DOC_FREQUENCY = 5
_MIN_ODDS_RATIO = 20
_MAX_BUFFERED_TERMS = 300_000


def word_terms(word: str) -> list[str]:
    return [
        word,
        *(word[:length] + "*" for length in STEM_LENGTHS if len(word) >= length),
    ]


def _extract_words(piece: bytes) -> list[str]:
    return _WORD.findall(piece.decode(errors="replace").casefold())


class Vocabulary:
    """Maps the selected terms to ids starting at 1 and counts them in texts. Id 0 is `OTHER_WORDS`.

    Each word is counted once, under its matching term with the lowest id.
    """

    def __init__(self, terms: Sequence[str]) -> None:
        self.terms = [OTHER_WORDS, *terms]

    def __getstate__(self) -> dict:
        return {"terms": self.terms}

    @cached_property
    def _cache(self) -> PieceCache:
        get_term_id = {term: term_id for term_id, term in enumerate(self.terms)}.get
        min_stem_length = STEM_LENGTHS[0]
        prefixes = {term[:min_stem_length] for term in self.terms}

        def encode_word(word: str) -> int:
            if word[:min_stem_length] not in prefixes:
                return 0
            return min(filter(None, map(get_term_id, word_terms(word))), default=0)

        return PieceCache(
            lambda pieces: (map(encode_word, _extract_words(piece)) for piece in pieces)
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's sorted distinct term ids, their counts, and the per-text offsets."""
        return _count_terms(texts, self._cache)


def _count_terms(
    texts: pa.Array, cache: PieceCache
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words.of(texts)
    term_ids, offsets = cache.ids(words.column())
    keys, counts = np.unique(
        offsets_to_row_indices(offsets[words.offsets]) << 32 | term_ids,
        return_counts=True,
    )
    return (
        keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(keys >> 32, np.arange(len(texts) + 1)),
    )


def inverse_document_frequencies(
    texts: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Compute smoothed IDF over all rows of `texts`. Each task emits one count per term."""
    distribute_package(texts.sparkSession)
    vocab_size = len(vocabulary.terms)
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            doc_freqs[vocab_size] += len(batch)
            for chunk in chunk_texts(batch["text"]):
                term_ids, _, _ = broadcast_vocab.value.count(batch["text"][chunk])
                doc_freqs += np.bincount(term_ids, minlength=vocab_size + 1)
        yield pa.record_batch({"term": np.arange(vocab_size + 1), "holders": doc_freqs})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "term long, holders long"
    )
    doc_freqs = np.zeros(vocab_size + 1)
    for term_id, total in partial_counts.groupBy("term").sum("holders").collect():
        doc_freqs[term_id] = total
    return np.log((1 + doc_freqs[vocab_size]) / (1 + doc_freqs[:vocab_size])) + 1


def select_discriminative_terms(
    examples: DataFrame, max_terms: int, false_discovery_rate: float
) -> Vocabulary:
    """Select terms that occur far more often in texts with `label` 1 than in those with label 0.

    Terms are ranked by a likelihood-ratio test and filtered with the Benjamini-Hochberg procedure.
    """
    distribute_package(examples.sparkSession)
    label_counts = dict(examples.groupBy("label").count().collect())
    negatives = label_counts.get(0, 0)
    positives = label_counts.get(1, 0)
    if not negatives or not positives:
        return Vocabulary([])
    pos_freq = col("hits")
    neg_freq = col("misses")
    candidates = checkpoint_dataframe(
        examples.select("text", "label")
        .mapInArrow(_count_doc_frequencies, "term string, misses long, hits long")
        .groupBy("term")
        .agg(F.sum("hits").alias("hits"), F.sum("misses").alias("misses"))
        .filter(pos_freq + neg_freq >= _MIN_DOC_FREQUENCY)
    )
    odds_ratio = (
        (pos_freq + 0.5)
        / (positives - pos_freq + 0.5)
        * (negatives - neg_freq + 0.5)
        / (neg_freq + 0.5)
    )
    g_statistic = 2 * (
        _log_likelihood(pos_freq, positives)
        + _log_likelihood(neg_freq, negatives)
        - _log_likelihood(pos_freq + neg_freq, positives + negatives)
    )
    scored = candidates.filter(odds_ratio >= _MIN_ODDS_RATIO).select(
        "term", g_statistic.alias("gain")
    )
    top_terms = scored.orderBy(desc("gain"), "term").limit(max_terms).collect()
    threshold_step = false_discovery_rate / max(1, candidates.count())
    p_values = [erfc(sqrt(max(row.gain, 0) / 2)) / 2 for row in top_terms]
    significant_ranks = [
        rank
        for rank, p_value in enumerate(p_values, 1)
        if p_value <= rank * threshold_step
    ]
    return Vocabulary(
        [row.term for row in top_terms[: max(significant_ranks, default=0)]]
    )


def _log_likelihood(doc_freq: Column, total: int) -> Column:
    summands = (
        when(freq > 0, freq * log(freq / total))
        for freq in (doc_freq, total - doc_freq)
    )
    return sum(map(zeroifnull, summands))


class _DocFrequencyCounter:
    """Accumulates per-label document frequencies for the terms currently buffered by a task."""

    def __init__(self) -> None:
        self.numbers = term_to_id = defaultdict(count().__next__)
        self._holders = np.zeros(0, np.int64)
        self._cache = PieceCache(
            lambda pieces: (
                [
                    term_to_id[term]
                    for word in _extract_words(piece)
                    for term in word_terms(word)
                ]
                for piece in pieces
            )
        )

    def add(self, examples: pa.RecordBatch) -> None:
        term_ids, _, offsets = _count_terms(examples["text"], self._cache)
        flat_indices = (
            2 * term_ids + examples["label"].to_numpy()[offsets_to_row_indices(offsets)]
        )
        doc_freqs = np.bincount(flat_indices, minlength=2 * len(self.numbers))
        doc_freqs[: len(self._holders)] += self._holders
        self._holders = doc_freqs

    def rows(self) -> pa.RecordBatch:
        terms = pa.array(list(self.numbers), pa.string())
        neg_freqs, pos_freqs = self._holders.reshape(-1, 2).T
        return pa.record_batch({"term": terms, "misses": neg_freqs, "hits": pos_freqs})


def _count_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counter = _DocFrequencyCounter()
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            counter.add(batch[chunk])
            if len(counter.numbers) > _MAX_BUFFERED_TERMS:
                yield counter.rows()
                counter = _DocFrequencyCounter()
    yield counter.rows()
