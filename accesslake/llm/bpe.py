"""Byte-level BPE: encode text to token ids using a merge ranks file, and decode ids to bytes.

Both directions run in a single pass without a shuffle. Each chunk of texts is pre-tokenized into
pieces with vectorized operations, and only pieces missing from the worker's cache are merged.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from accesslake.llm.arrays import (
    CHUNK_BYTES,
    binary_column,
    flat_bytes,
    flat_values,
    list_column,
    lengths_to_offsets,
    slice_by_size,
)
from accesslake.llm.documents import map_texts, sanitize_text
from accesslake.llm.piece_cache import PieceCache
from accesslake.llm.pretokenize import split_pieces
from accesslake.llm.tokenizer_files import read_vocabulary
from accesslake.sources.shipping import distribute_package


class BytePairCodec:
    """A BPE encoder and decoder based on merge ranks. Special tokens are treated as plain text."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        distribute_package(spark)
        self._vocabulary = spark.sparkContext.broadcast(_Vocabulary(dict(ranks)))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "BytePairCodec":
        """Load a `.tiktoken` file, which has one Base64-encoded token and its rank per line."""
        lines = (
            line.split() for line in read_vocabulary(spark, path).splitlines() if line
        )
        return cls(spark, {base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row, returning doc_id, token `ids` and their starting byte `offsets`.

        Null or empty text yields no tokens, and long text is never truncated. Null and duplicate
        doc_ids pass through; other columns are ignored. Pairs of equal rank merge left to
        right.
        """
        vocabulary = self._vocabulary
        return map_texts(
            docs.select("doc_id", sanitize_text().alias("text")),
            lambda texts: vocabulary.value.encode(texts),
            "ids array<int>, offsets array<int>",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes, or to null if it is null or has an unknown id.

        The result is binary because a token sequence may start or end mid-character.
        """
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def decode_ids(column: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [vocabulary.value.decode(chunk) for chunk in _chunk_ids(column)]
            )

        return decode_ids(ids)


def packed_ids(ids: Column | str) -> Column:
    """Serialize an array of token ids as little-endian uint32, the format of training files."""

    @arrow_udf("binary")
    def pack_ids(column: pa.Array) -> pa.Array:
        values, offsets = flat_values(column)
        return binary_column(values.astype("<i4", copy=False), offsets * 4).cast(
            pa.binary()
        )

    return pack_ids(ids)


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a piece, lowest rank first. A heap keeps this O(n log n)."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Parts are indexed by start offset. An end of 0 marks a part merged into its left neighbour.
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    pairs = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(pairs)
    while pairs:
        _, start, middle, end = heappop(pairs)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := get_rank(piece[previous[start] : end])) is not None:
            heappush(pairs, (rank, previous[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(pairs, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _chunk_ids(ids: pa.Array) -> Iterator[pa.Array]:
    sizes = 4 * ids.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return (ids[chunk] for chunk in slice_by_size(sizes, CHUNK_BYTES))


class _Vocabulary:
    """The broadcast merge ranks. Each worker lazily builds its own cache and lookup tables."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks

    @cached_property
    def _cache(self) -> PieceCache:
        ranks = self._ranks
        return PieceCache(
            lambda pieces: (merge_pairs(piece, ranks) for piece in pieces)
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id. The last entry is a null sentinel for out-of-range ids."""
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        pieces, piece_offsets = split_pieces(texts)
        ids, id_offsets = self._cache.ids(pieces)
        offsets = id_offsets[piece_offsets]
        starts = lengths_to_offsets(np.diff(flat_bytes(self._tokens)[1])[ids])
        starts = starts[:-1] - np.repeat(starts[offsets[:-1]], np.diff(offsets))
        return {
            "ids": list_column(ids, offsets),
            "offsets": list_column(starts.astype(np.int32), offsets),
        }

    def decode(self, column: pa.Array) -> pa.Array:
        ids, offsets = flat_values(column)
        unk_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unk_id), ids, unk_id).astype(int)
        )
        data, token_offsets = flat_bytes(tokens)
        unk_positions = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        is_null = column.is_null().to_numpy(zero_copy_only=False)
        is_null[np.searchsorted(offsets, unk_positions, "right") - 1] = True
        texts = binary_column(data, token_offsets[offsets]).cast(pa.binary())
        return texts.take(pa.array(np.arange(len(column)), mask=is_null))
