"""Substring deduplication: remove passages that also appear in an earlier document.

Texts are hash-partitioned once into small shards, and three passes reuse that shuffle.

1. Recompress each shard and compare its symbols across the corpus. A high-level symbol found in an
   earlier document confirms a whole passage as a duplicate. Low-level symbols anchor the windows
   and identify candidates for shorter duplicates or the edges of long ones.
2. Hash and individually compare only the candidate windows that are still unconfirmed.
3. Remove the words covered by duplicate windows.

This shuffles about one symbol per five words instead of one per word, with no false negatives.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from accesslake.llm.arrays import (
    binary_column,
    coverage_mask,
    list_column,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from accesslake.llm.documents import wrap_rows, unwrap_rows
from accesslake.llm.recompression import (
    hash_pair,
    recompress,
    find_window_anchors,
    hash_words,
)
from accesslake.llm.sightings import (
    LATER,
    OCCURRENCES_SCHEMA,
    WANTS_FIRST,
    read_spans,
    pack_by_bucket,
    resolve_duplicate_spans,
    build_occurrences,
)
from accesslake.llm.words import Words
from accesslake.operators.joins import get_shuffle_partitions, estimate_total_bytes
from accesslake.sources.shipping import distribute_package

SHARD_BYTES = 2 * 1024 * 1024

# A symbol is high-level if it spans at least this many window lengths.
_HIGH_LEVEL_WINDOWS = 4
_SHARDS_PER_BUCKET = 8
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller doc_id.

    Returns each row with its deduplicated `text`, plus `n_words`, `n_removed`, and the `removed`
    spans of word indices (end exclusive). Windows are matched against the original input. Each
    removal includes its trailing whitespace, or its leading whitespace at the end of a text. All
    other bytes are preserved.

    A null text stays null and has no words, and texts shorter than a window are unchanged. Repeats
    within one text, or between rows with the same id, are ignored. Rows with a null id are excluded
    from matching. Passages are compared by 64-bit hashes within buckets of about a million entries,
    assigned by a second hash, so the false positive rate is one in 10^13 per hash regardless of
    corpus size.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    distribute_package(docs.sparkSession)
    wrapped = wrap_rows(docs)
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_shards = max(num_partitions, estimate_total_bytes(wrapped) // shard_bytes)
    num_buckets = max(num_partitions, num_shards // _SHARDS_PER_BUCKET)
    shard_id = pmod(xxhash64("doc_id", "text"), lit(num_shards)).cast("int")
    shards = wrapped.withColumn("shard", shard_id)

    def emit_symbols(rows: pa.Table) -> pa.Table:
        shard = _Shard.of(rows, window)
        return pack_by_bucket(*shard.symbols(), shard.number, num_buckets)

    def emit_candidate_windows(rows: pa.Table, resolved: pa.Table) -> pa.Table:
        shard = _Shard.of(rows, window)
        return pack_by_bucket(
            *shard.doubtful_windows(read_spans(resolved)), shard.number, num_buckets
        )

    def remove_spans(rows: pa.Table, resolved: pa.Table) -> pa.Table:
        return _Shard.of(rows, window).without(read_spans(resolved))

    def resolve_and_apply(
        occurrences: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        texts = shards.toDF(*shards.columns).groupBy("shard")
        return texts.cogroup(
            resolve_duplicate_spans(occurrences).groupBy("shard")
        ).applyInArrow(func, schema)

    symbols = shards.groupBy("shard").applyInArrow(emit_symbols, OCCURRENCES_SCHEMA)
    windows = resolve_and_apply(symbols, emit_candidate_windows, OCCURRENCES_SCHEMA)
    result = resolve_and_apply(
        windows,
        remove_spans,
        StructType.fromDDL(_RESULT_SCHEMA).add(shards.schema["row"]),
    )
    return unwrap_rows(result, docs, "n_words", "n_removed", "removed")


@dataclass(frozen=True)
class _Shard:
    """A shard's texts in deterministic order, so that word indices are stable across passes.

    A window is identified by the index of its first word.
    """

    rows: pa.Table
    words: Words
    window: int

    @classmethod
    def of(cls, rows: pa.Table, window: int) -> "_Shard":
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(rows, Words.of(rows["text"]), window)

    @property
    def number(self) -> int:
        return self.rows["shard"][0].as_py()

    def symbols(self) -> tuple[np.ndarray, np.ndarray]:
        """Return occurrences and bucket hashes for the high-level symbols and window anchors."""
        words = self.words
        word_hashes = hash_words(self.words)
        has_id = (
            self.rows["doc_id"]
            .is_valid()
            .to_numpy()[offsets_to_row_indices(words.offsets)]
        )
        is_window_start = has_id & (words.remaining() >= self.window)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes)])

        anchors = np.zeros(len(words), np.uint64)
        occurrences = []
        bucket_hashes = []
        for level, (runs, pairs) in enumerate(recompress(word_hashes, words.offsets)):
            if level == 0:
                anchors = find_window_anchors(words, word_hashes, pairs, self.window)
            for symbols in (runs, pairs):
                high_level = symbols[
                    symbols.ends - symbols.starts >= _HIGH_LEVEL_WINDOWS * self.window
                ]
                high_level = high_level[has_id[high_level.starts]]
                window_counts = high_level.ends - high_level.starts - self.window + 1
                occurrences.append(
                    self._sightings(high_level.names, high_level.starts, window_counts)
                )
                bucket_hashes.append(
                    prefix_sums[high_level.ends] - prefix_sums[high_level.starts]
                )

        starts, counts = self._runs(is_window_start, anchors)
        anchor_occurrences = self._sightings(
            anchors[starts], starts, counts, WANTS_FIRST
        )
        # A window without an anchor cannot be ruled out, so it is always a candidate.
        anchor_occurrences["flags"][anchors[starts] == 0] |= LATER
        bucket_hashes.append(anchors[starts])
        return np.concatenate([*occurrences, anchor_occurrences]), mix64(
            np.concatenate(bucket_hashes)
        )

    def doubtful_windows(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return occurrences and bucket hashes for the candidate windows.

        Confirmed duplicates are passed through as resolved spans. They are never a first
        occurrence, so no other window needs to be compared with them.
        """
        is_anchor = spans["flags"] & WANTS_FIRST > 0
        is_confirmed = self._covered(spans[~is_anchor])
        starts = np.flatnonzero(self._covered(spans[is_anchor]) & ~is_confirmed)
        word_hashes = hash_words(self.words)
        keys = word_hashes[starts]
        bucket_hashes = word_hashes[starts]
        for offset in range(1, self.window):
            next_hashes = word_hashes[starts + offset]
            keys = hash_pair(keys, next_hashes)
            bucket_hashes = bucket_hashes + next_hashes
        confirmed = self._sightings(0, *self._runs(is_confirmed), LATER)
        return (
            np.concatenate([self._sightings(keys, starts, 1), confirmed]),
            np.concatenate([mix64(bucket_hashes), confirmed["key"]]),
        )

    def without(self, spans: np.ndarray) -> pa.Table:
        """Return the shard's result rows with the duplicate windows in `spans` removed."""
        words = self.words
        starts, counts = self._runs(self._covered(spans, beyond=self.window - 1))
        ends = starts + counts
        doc_indices = self._doc_of(starts)
        is_suffix = ends == words.offsets[doc_indices + 1]
        is_prefix = starts == words.offsets[doc_indices]
        prev_word_ends = np.where(
            is_prefix, words.text_offsets[doc_indices], words.ends[starts - 1]
        )
        next_word_starts = words.starts[np.minimum(ends, len(words) - 1)]
        byte_starts = np.where(is_suffix, prev_word_ends, words.starts[starts])
        byte_ends = np.where(
            is_suffix, words.text_offsets[doc_indices + 1], next_word_starts
        )

        bounds = np.r_[
            0, np.column_stack([byte_starts, byte_ends]).ravel(), len(words.data)
        ]
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        span_offsets = np.searchsorted(starts, words.offsets)
        text_offsets = (
            words.text_offsets
            - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
        )
        texts = (
            binary_column(words.data[keep_mask], text_offsets)
            .cast(pa.binary())
            .view(pa.string())
        )
        nullable_indices = pa.array(
            np.arange(len(texts)), mask=self.rows["text"].is_null().to_numpy()
        )
        removed = pa.StructArray.from_arrays(
            [starts - words.offsets[doc_indices], ends - words.offsets[doc_indices]],
            ["start", "end"],
        )
        return pa.table(
            {
                "text": texts.take(nullable_indices),
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(lengths_to_offsets(counts)[span_offsets]),
                "removed": list_column(removed, span_offsets),
                "row": self.rows["row"],
            }
        )

    def _doc_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, word_indices, "right") - 1

    def _sightings(
        self,
        keys: np.ndarray | int,
        starts: np.ndarray,
        counts: np.ndarray | int,
        flags: int = 0,
    ) -> np.ndarray:
        doc_ids = self.rows["doc_id"].fill_null(0).to_numpy()[self._doc_of(starts)]
        return build_occurrences(keys, doc_ids, starts, counts, flags)

    def _covered(self, spans: np.ndarray, beyond: int = 0) -> np.ndarray:
        return coverage_mask(
            spans["start"], spans["start"] + spans["count"] + beyond, len(self.words)
        )

    def _runs(
        self, mask: np.ndarray, *group_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of True runs in `mask`, split by text and `group_keys`."""
        offsets = run_offsets(
            mask, offsets_to_row_indices(self.words.offsets), *group_keys
        )
        is_selected = mask[offsets[:-1]]
        return offsets[:-1][is_selected], np.diff(offsets)[is_selected]
