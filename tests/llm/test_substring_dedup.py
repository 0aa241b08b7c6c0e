import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from accesslake.llm import plans
from accesslake.llm.recompression import recompress, hash_words
from accesslake.llm.substring_dedup import remove_duplicate_substrings
from accesslake.llm.words import Words
from tests.llm.support import (
    make_documents,
    get_executed_plan,
    generate_words,
    to_sorted_tuples,
    with_conflicting_columns,
)


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram, results = {}, []
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        removed = set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if first_doc_by_ngram[tuple(words[start : start + window])] < doc_id:
                removed.update(range(start, start + window))
        retained_words = [word for i, word in enumerate(words) if i not in removed]
        results.append((doc_id, len(words), len(removed), retained_words))
    return to_sorted_tuples(results)


def collect_results(result) -> list[tuple]:
    rows = result.collect()
    counts = ((row.doc_id, row.n_words, row.n_removed) for row in rows)
    return to_sorted_tuples(
        (*stats, (row.text or "").encode().split()) for stats, row in zip(counts, rows)
    )


@pytest.mark.parametrize(
    "window, vocabulary", [(13, 5000), (13, 2), (5, 6), (1, 900), (50, 40)]
)
def test_overlapping_documents_match_brute_force(
    spark, as_if_large, window, vocabulary
):
    rng = random.Random(window + vocabulary)
    texts = [[]]
    for _ in range(250):
        words = []
        for _ in range(rng.randrange(6)):
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            length = rng.choice([window - 1, window, window + 1, 3 * window, 400])
            repeated = generate_words(rng, rng.choice([1, 2]), 3) * rng.randrange(70)
            new_words = generate_words(rng, rng.randrange(90), vocabulary)
            words += rng.choice(
                [source[start : start + length], source, repeated, new_words, new_words]
            )[:500]
        texts.append(words)
    ids = rng.sample(range(-500, 500), len(texts))
    rows = [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(t))
        for doc_id, t in zip(ids, texts)
    ]
    result = remove_duplicate_substrings(
        make_documents(spark, rows), window, shard_bytes=8000
    )
    assert collect_results(result) == brute_force_dedup(rows, window)


def test_frequent_duplicates_and_long_text_match_brute_force(spark):
    rng = random.Random(2)
    long_text = generate_words(rng, 400_000)
    passage = " ".join(generate_words(rng, 60))
    rows = [
        (n, passage if n % 3 == 0 else " ".join(generate_words(rng, 30)))
        for n in range(900)
    ]
    rows += [(900, " ".join(long_text)), (901, " ".join(["new", *long_text[-13:]]))]
    assert collect_results(
        remove_duplicate_substrings(make_documents(spark, rows))
    ) == brute_force_dedup(rows, 13)


def test_preserves_remaining_whitespace_and_reports_removed_spans(spark):
    texts = ["a b c", " x\n\na  b c\ty ", "v\na b c \n", " a b c ", "a b c z a b c"]
    result = (
        remove_duplicate_substrings(make_documents(spark, enumerate(texts)), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == ["a b c", " x\n\ny ", "v", "", "z"]
    assert [row.removed for row in result] == [
        [],
        [(1, 4)],
        [(1, 4)],
        [(0, 3)],
        [(0, 3), (4, 7)],
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b a b a b"),
        (4, "a b a b a b"),
        (4, "a b c"),
    ]
    rows += [
        (None, "a b x y"),
        (5, "x y"),
        (6, "b c é\u00a0d"),
        (6, "b c é\u00a0d"),
        (None, None),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "N_WORDS")
    result = remove_duplicate_substrings(docs, 2)
    assert collect_results(result) == brute_force_dedup(rows, 2)
    assert result.columns == [*docs.columns[:-1], "n_words", "n_removed", "removed"]
    assert (
        result.filter("text IS NULL AND row = 'extra' AND `odd.name` = 'extra'").count()
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []


def test_duplicate_passages_share_interior_symbols():
    rng = random.Random(3)
    passage = generate_words(rng, 2000)
    texts = [
        " ".join([*generate_words(rng, prefix_len), *passage, "end"])
        for prefix_len in (3, 50)
    ]
    words = Words.of(pa.array(texts))
    lengths = [{}, {}]
    for _, pairs in recompress(hash_words(words), words.offsets):
        for symbol, start, end in zip(pairs.names, pairs.starts, pairs.ends):
            lengths[int(start >= words.offsets[1])][symbol] = end - start
    shared = lengths[0].keys() & lengths[1].keys()
    assert len(shared) > 0.95 * len(passage)
    assert np.max([lengths[0][symbol] for symbol in shared]) > 100


def test_sample_matches_reference_sql_and_shuffles_text_once(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    result = plans.substring_dedup(spark, sample_dir)
    expected = conn.sql(plans.SUBSTRING_DEDUP_SQL).fetchall()
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)
    assert get_executed_plan(result).count("ReusedExchange") == 2
