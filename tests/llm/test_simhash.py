import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import shiftleft, xxhash64
from xxhash import xxh64_intdigest

from accesslake.llm import pigeonhole, plans
from accesslake.llm.components import connected_components
from accesslake.llm.simhash import drop_near_duplicates, group_by_simhash
from tests.llm.support import (
    make_documents,
    generate_words,
    find_connected_components,
    to_sorted_tuples,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(
    ids: list[int], codes: np.ndarray, max_distance: int
) -> list[tuple[int, int]]:
    index_pairs = np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= max_distance)
    return [(ids[a], ids[b]) for a, b in index_pairs if a < b]


def assert_matches_brute_force(actual: list, rows: list[tuple]) -> None:
    ids = [row[0] for row in rows]
    codes = np.array([reference_simhash(r[1]) for r in rows], np.uint64)
    roots = find_connected_components(ids, find_near_duplicate_pairs(ids, codes, 4))
    assert sorted(actual) == sorted(
        (i, int(code), roots[i]) for i, code in zip(ids, codes)
    )


def test_sample_matches_brute_force(spark, sample_dir):
    docs = (
        plans.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = plans.simhash_near_dedup(spark, sample_dir).collect()
    assert all(row.fingerprint == f"{int(row.fingerprint, 16):016x}" for row in rows)
    assert_matches_brute_force([(r[0], int(r[1], 16), r[2]) for r in rows], docs)


def test_frequent_near_duplicates_and_edge_cases_match_brute_force(spark, as_if_large):
    rng = random.Random(6)
    base = generate_words(rng, 300)
    texts = [
        None,
        "",
        " \t",
        "One",
        "oNE",
        "É a",
        "é a",
        " ".join(generate_words(rng, 130_000)),
    ]
    for i in range(600):
        words = generate_words(rng, 9) if i % 3 else base + generate_words(rng, i % 7)
        texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    actual = group_by_simhash(
        with_conflicting_columns(make_documents(spark, rows), "first", "fingerprint")
    ).collect()
    assert_matches_brute_force([(r[0], r[1] % 2**64, r[2]) for r in actual], rows)


@pytest.mark.parametrize("widths", [[13, 13, 13, 13, 12], [22, 21, 21], [32, 32]])
def test_components_of_skewed_codes_match_brute_force(spark, monkeypatch, widths):
    monkeypatch.setattr(pigeonhole, "partition_widths", lambda count, distance: widths)
    rng = random.Random(7)
    codes = {rng.getrandbits(26) << 38 for _ in range(700)}
    codes |= {rng.getrandbits(64) for _ in range(99)}
    for code in rng.sample(sorted(codes), 300):
        codes.add(
            code ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([4, 5])))
        )
    unsigned = np.array(sorted(codes), np.uint64)
    ids = unsigned.view(np.int64).tolist()
    df = spark.createDataFrame([(code,) for code in ids], "code long")
    actual = connected_components(pigeonhole.find_hamming_edges(df, 4, tile_side=64))
    roots = find_connected_components(ids, find_near_duplicate_pairs(ids, unsigned, 4))
    assert dict(actual.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_skips_constant_bit_partitions(spark):
    codes = spark.range(40_000).select(shiftleft(xxhash64("id"), 26).alias("code"))
    partitioning = pigeonhole.Partitioning.fit(codes, 4)
    thresholds = partitioning.thresholds(np.array([row.code for row in codes.take(50)]))
    constant_partitions = [
        i for i, bits in enumerate(partitioning.partitions) if bits.max() < 26
    ]
    assert (
        len(constant_partitions) == 2 and (thresholds[constant_partitions] == -1).all()
    )
    assert (thresholds.sum(axis=0) == 4 - len(partitioning.partitions) + 1).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(8).random((3, 40, 5)).cumsum(axis=2)
    candidates = [units for units in product(range(5), repeat=3) if sum(units) == 4]
    for code, units in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(units) == min(
            candidates, key=lambda alloc: costs[range(3), code, alloc].sum()
        )


def test_larger_corpus_uses_wider_partitions():
    assert [
        len(pigeonhole.partition_widths(10**power, 4)) for power in (5, 8, 11)
    ] == [5, 3, 2]


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (2, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (None, "a b"),
        (None, "alone"),
        (1, "other"),
    ]
    docs = with_conflicting_columns(make_documents(spark, [*rows, (3, None), (4, "")]))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = [(1, "A  b"), (1, "other"), (3, None), (None, "alone")]
    assert to_sorted_tuples(row[:2] for row in deduped.collect()) == to_sorted_tuples(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_connected_components_of_chain_and_star_graphs(spark, as_if_large):
    chain = random.Random(9).sample(range(-300, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
    ]
    actual = connected_components(
        spark.createDataFrame(edges * 2, "node long, parent long")
    )
    roots = find_connected_components([node for edge in edges for node in edge], edges)
    assert dict(actual.collect()) == {
        node: root for node, root in roots.items() if node != root
    }
