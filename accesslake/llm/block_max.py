"""Exact nearest-neighbour search over sparse vectors, using a block-max inverted index."""

from collections.abc import Sequence

import numpy as np

from accesslake.llm.arrays import ranges, run_offsets

SparseVector = tuple[np.ndarray, np.ndarray]

_BLOCK_SIZE = 16
_INITIAL_BATCH_SIZE = 32


class BlockMaxIndex:
    """An index for top-k dot product search. All weights must be positive.

    Consecutive vectors are grouped into blocks, and each term's posting list stores its maximum
    weight per block. A search sums these into an upper bound for each block, then scores blocks in
    descending bound order until no remaining block can change the result. Similar vectors should
    be adjacent in the input for effective pruning.
    """

    def __init__(self, vectors: Sequence[SparseVector], term_count: int) -> None:
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(terms) for terms, _ in vectors]
        )
        terms = np.concatenate([np.empty(0, int), *(terms for terms, _ in vectors)])
        weights = np.concatenate([np.empty(0), *(weights for _, weights in vectors)])
        order = np.argsort(terms, kind="stable")
        terms, self._numbers, self._weights = (
            terms[order],
            vector_ids[order],
            weights[order],
        )

        # A span holds the postings for one term within one block.
        self._span_offsets = run_offsets(terms, self._numbers // _BLOCK_SIZE)
        span_starts = self._span_offsets[:-1]
        self._span_blocks = self._numbers[span_starts] // _BLOCK_SIZE
        self._span_maxima = np.maximum.reduceat(self._weights, span_starts)
        self._term_offsets = np.searchsorted(
            terms[span_starts], np.arange(term_count + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and dot products of the top `k` vectors sharing a term with the query.

        Results are sorted by descending score, with ties broken by lowest index.
        """
        terms, weights = query
        lengths = self._term_offsets[terms + 1] - self._term_offsets[terms]
        spans = ranges(self._term_offsets[terms], lengths)
        query_weights = np.repeat(weights, lengths)
        blocks = self._span_blocks[spans]
        bounds = np.bincount(blocks, query_weights * self._span_maxima[spans])
        block_order = np.argsort(-bounds)
        block_ranks = np.argsort(block_order)[blocks]

        vector_ids = np.empty(0, int)
        scores = np.empty(0)
        start = 0
        while start < len(bounds) and (
            len(scores) < k or bounds[block_order[start]] >= scores[-1]
        ):
            end = max(_INITIAL_BATCH_SIZE, 3 * start)
            in_batch = (block_ranks >= start) & (block_ranks < end)
            batch_ids, batch_scores = self._score(
                spans[in_batch], query_weights[in_batch]
            )
            vector_ids = np.append(vector_ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((vector_ids, -scores))[:k]
            vector_ids = vector_ids[top_k]
            scores = scores[top_k]
            start = end
        return vector_ids, scores

    def _score(
        self, spans: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._span_offsets[spans + 1] - self._span_offsets[spans]
        postings = ranges(self._span_offsets[spans], lengths)
        products = self._weights[postings] * np.repeat(query_weights, lengths)
        scores = np.bincount(self._numbers[postings], products)
        matched_ids = np.flatnonzero(scores > 0)
        return matched_ids, scores[matched_ids]
