import base64
import hashlib
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from accesslake.llm import piece_cache, plans
from accesslake.llm.bpe import BytePairCodec, merge_pairs
from accesslake.llm.pretokenize import split_pieces
from accesslake.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.support import (
    make_documents,
    get_executed_plan,
    with_conflicting_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "'''stmdrvelL  \n\t\x1c\x85\xa0\u3000a7٣½!é\u0301字😀\x00"


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = Path(resolve_tokenizer_path(plans.RANKS_FILE)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec.from_file(spark, resolve_tokenizer_path(plans.RANKS_FILE))


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), max_size=4))
def test_pretokenizer_matches_regex(texts):
    pieces, offsets = split_pieces(pa.array(texts, pa.string()))
    pieces = [piece.decode() for piece in pieces.to_pylist()]
    actual = [pieces[start:end] for start, end in zip(offsets, offsets[1:])]
    assert actual == [regex.findall(PRETOKENIZER_PATTERN, text) for text in texts]


def test_pretokenizer_matches_tiktoken_across_code_points():
    """Use ranks that merge `a`, `1` or `!` with the next byte only within the same piece."""
    byte_tokens = [bytes([byte]) for byte in range(256)]
    tokens = byte_tokens + [
        prefix + byte for prefix in (b"a", b"1", b"!") for byte in byte_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "probe", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 61),
    ]
    text = "".join(f"a{chr(cp)}\n1{chr(cp)}\n!{chr(cp)}\n" for cp in code_points)
    pieces = split_pieces(pa.array([text]))[0].to_pylist()
    assert [
        rank for p in pieces for rank in merge_pairs(p, ranks)
    ] == reference.encode_ordinary(text)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, codec, library):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 5000,
        "ab" * 999,
        "so long, " * 300_000,
    ]
    texts += ["".join(rng.choices(EDGE_CASE_CHARS, k=200)) for _ in range(50)]
    rows = [*enumerate(texts), (3, "again"), (3, "again"), (None, "no id")]
    encoded = codec.encode(
        with_conflicting_columns(make_documents(spark, rows), "ids", "offsets")
    )
    actual = encoded.withColumn("decoded", codec.decode("ids")).collect()
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        ids = library.encode_ordinary(text or "")
        lengths = map(len, library.decode_tokens_bytes(ids))
        assert row == (
            doc_id,
            ids,
            [0, *accumulate(lengths)][:-1],
            (text or "").encode(),
        )


def test_replaces_invalid_utf8_bytes(spark, codec):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(1).select(col("id").alias("doc_id"), lit(b"a\xff").alias("text"))
    encoded = codec.encode(docs.withColumn("text", col("text").cast("string")))
    assert encoded.select(codec.decode("ids")).first()[0].decode() == "a\ufffd"


def test_unknown_ids_decode_to_null(spark, codec, ranks):
    valid_id = ranks[b"a"]
    rows = [
        ([valid_id],),
        (None,),
        ([],),
        ([valid_id, 10**6],),
        ([-1],),
        ([None, valid_id],),
    ]
    decoded = (
        spark.createDataFrame(rows, "ids array<int>")
        .coalesce(1)
        .select(codec.decode("ids"))
    )
    assert [row[0] for row in decoded.collect()] == [b"a", None, b"", None, None, None]


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        codec.encode(make_documents(spark, [])).select(codec.decode("ids")).collect()
        == []
    )


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec(spark, {b"a": 0})


def test_full_cache_evicts_newest_half(monkeypatch):
    monkeypatch.setattr(piece_cache, "_MAX_PIECES", 4)
    cache_misses = []
    cache = piece_cache.PieceCache(
        lambda pieces: cache_misses.extend(pieces) or map(list, pieces)
    )
    pieces = pa.array([b"a", b"b", b"a", b"c", b"d", b"ee"])
    for _ in range(2):
        assert bytes(cache.ids(pieces)[0].tolist()) == b"abacdee"
    assert b"".join(cache_misses) == b"abcdee" + b"cdee"


def test_sample_round_trips_without_shuffle(spark, sample_dir, library):
    expected = {}
    for doc in plans.read_table(spark, sample_dir, "documents").collect():
        ids = np.array(library.encode_ordinary(doc.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), doc.text.encode())
        )
        expected[doc.doc_id] = (len(ids), *digests)
    result = plans.bpe_round_trip(spark, sample_dir)
    assert {row[0]: row[1:] for row in result.collect()} == expected
    assert "Exchange" not in get_executed_plan(result)
