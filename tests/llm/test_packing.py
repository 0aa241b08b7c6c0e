import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from accesslake.llm import plans
from accesslake.llm.packing import assemble_sequences, pack_pieces
from accesslake.llm.token_pieces import tokenize_into_pieces
from accesslake.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.support import make_documents, to_sorted_tuples, with_conflicting_columns

EDGE_CASE_CHARS = "'stre  \n\n\t\x1c\x85\xa0\u2003\u3000aB7.,!?é字😀<|>"


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(rows: list, capacity: int) -> int:
    """Count sequences, asserting they have consecutive IDs, no gaps and fit within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def expected_chunks(
    tokenizer_file: str, rows: list[tuple], capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    pieces = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (doc_id, piece_idx, start, end - start, ids[start:end].tobytes())
            )
    return pieces


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.randint(1, 512),
        lambda rng: rng.randint(1, 20),
        lambda rng: rng.choice([175, 1, 1]),
        lambda rng: min(512, int(rng.lognormvariate(4.5, 0.9)) + 1),
    ],
    ids=["uniform", "short", "two_hot_lengths", "skewed"],
)
def test_packing_efficiency_is_close_to_sequential_best_fit(spark, as_if_large, draw):
    rng = random.Random(4)
    lengths = [draw(rng) for _ in range(3000)]
    pieces = spark.createDataFrame(enumerate(lengths), "doc_id long, length long")
    rows = pack_pieces(pieces, 512).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert count_sequences(rows, 512) <= 1.01 * sequential_best_fit(lengths, 512) + 1


def test_selects_best_fit_and_resolves_conflicts_by_rank(spark):
    pieces = spark.createDataFrame(
        enumerate([6, 7, 3, 3, 3]), "doc_id long, length int"
    )
    rows = (
        pack_pieces(pieces, 10)
        .orderBy("doc_id")
        .select("sequence_id", "offset")
        .collect()
    )
    assert rows == [(1, 0), (0, 0), (0, 7), (1, 6), (2, 0)]


def test_handles_edge_case_pieces(spark):
    rows = [(1, 5), (1, 5), (None, 4), (2, None), (3, 0), (4, 11)]
    pieces = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, length int"), "offset", "gap"
    )
    packed = pack_pieces(pieces, 10).collect()
    assert to_sorted_tuples(row[:2] for row in packed) == to_sorted_tuples(rows)
    assert {row.doc_id for row in packed if row.sequence_id is None} == {2, 3, 4}
    assert count_sequences([row for row in packed if row.offset is not None], 10) == 2
    assert {row.key for row in packed} == {"extra"}
    assert pack_pieces(pieces.limit(0), 10).collect() == []


@pytest.mark.parametrize("name", [plans.PACKING_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(5)
    texts = [
        None,
        "",
        "<|endoftext|>",
        " a" * 15,
        " a" * 16,
        " a" * 31,
        "long text. " * 20_000,
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(40))) for _ in range(1500)
    ]
    rows = [*enumerate(texts), (None, "no id"), (2, "twice"), (2, "twice")]
    docs = with_conflicting_columns(make_documents(spark, rows), "pieces", "length")
    actual = tokenize_into_pieces(
        docs, resolve_tokenizer_path(name), capacity=16, end_id=0
    )
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(
        expected_chunks(name, rows, 16)
    )
    assert (
        tokenize_into_pieces(
            docs.limit(0), resolve_tokenizer_path(name), 16, 0
        ).collect()
        == []
    )


def test_assembled_sequences_preserve_every_piece(spark):
    docs = make_documents(spark, ((n, "some words " * n) for n in range(12)))
    packed = pack_pieces(
        tokenize_into_pieces(
            docs, resolve_tokenizer_path(plans.PACKING_TOKENIZER_FILE), 16, 0
        ),
        16,
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert len(sequence.ids) == 4 * sequence.length
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_packs_sample_without_dropping_tokens(spark, sample_dir):
    docs = (
        plans.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    pieces = expected_chunks(plans.PACKING_TOKENIZER_FILE, docs, 2048)
    rows = plans.best_fit_packing(spark, sample_dir).collect()
    expected = ((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(expected)
    assert count_sequences(rows, 2048) <= 1.01 * sequential_best_fit(
        [p[3] for p in pieces], 2048
    )
