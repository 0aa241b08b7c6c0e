"""Tokenise documents with a `tokenizers` file and split them into sequence-sized pieces."""

import json
from codecs import charmap_decode
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from accesslake.llm.arrays import (
    binary_column,
    flat_values,
    list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from accesslake.llm.documents import map_texts, sanitize_text
from accesslake.llm.piece_cache import PieceCache
from accesslake.llm.pretokenize import split_pieces
from accesslake.llm.tokenizer_files import read_vocabulary


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per piece: doc_id, `piece` (zero-based), `start`, `length` and `ids`.

    Each document is tokenised and terminated with `end_id`. It is split only if it exceeds
    `capacity` tokens, and only its first piece may be shorter than `capacity`. `ids` holds
    little-endian unsigned 32-bit integers.

    Null or empty text yields only `end_id`. Special token strings are encoded as ordinary text.
    Every row is treated as a document, even with a null or duplicate id. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        _Encoder(read_vocabulary(spark, tokenizer_path))
    )

    def tokenize_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids, offsets = encoder.value.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_indices = offsets_to_row_indices(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        ends = (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        pieces = pa.StructArray.from_arrays(
            [
                piece_indices,
                ends - lengths,
                lengths,
                binary_column(ids, 4 * lengths_to_offsets(lengths)),
            ],
            ["piece", "start", "length", "ids"],
        )
        return {"pieces": list_column(pieces, piece_offsets)}

    return map_texts(
        docs.select("doc_id", sanitize_text().alias("text")),
        tokenize_batch,
        "pieces array<struct<piece: int, start: long, length: long, ids: binary>>",
    ).selectExpr("doc_id", "inline(pieces)")


class _Encoder:
    """A broadcastable tokenizer definition, loaded lazily on each worker.

    Plain byte-level tokenizers use a per-worker piece cache and call the model only on a cache
    miss. All other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._is_byte_level = _is_plain_byte_level(json.loads(definition))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _cache(self) -> PieceCache:
        tokenize = self._tokenizer.model.tokenize
        alphabet = _byte_alphabet()

        def encode(piece: bytes) -> list[int]:
            return [
                token.id
                for token in tokenize(charmap_decode(piece, "strict", alphabet)[0])
            ]

        return PieceCache(lambda pieces: map(encode, pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._is_byte_level:
            pieces, piece_offsets = split_pieces(texts)
            ids, offsets = self._cache.ids(pieces)
            return ids, offsets[piece_offsets]
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return flat_values(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )


def _byte_alphabet() -> str:
    """Build the byte-to-character table: visible bytes map to themselves, others to U+0100 up."""
    characters = set(ByteLevel.alphabet())
    substitutes = map(chr, count(0x100))
    return "".join(
        chr(byte) if chr(byte) in characters else next(substitutes)
        for byte in range(256)
    )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
