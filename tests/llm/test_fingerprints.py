import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from accesslake.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from tests.llm.support import with_conflicting_columns

SCHEMA = "old string, new string"


def make_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph number {number}." for number in numbers)


def reference_set_diff(old: str | None, new: str | None) -> tuple:
    before, after = (
        set(np.array(paragraph_digests(text or ""), np.uint64).view(np.int64).tolist())
        for text in (old, new)
    )
    jaccard = len(before & after) / len(before | after) if before | after else 1.0
    return jaccard, sorted(before - after), sorted(after - before)


def test_compare_versions_recovers_exact_paragraph_diff(spark):
    rng = random.Random(13)
    pairs = [(None, None), (None, ""), ("", " \n"), (None, "é")]
    pairs += [("a\na", "a"), ("a\nb", "b \r\n\na")]
    for _ in range(300):
        pairs.append(
            tuple(
                make_paragraphs(rng.choices(range(60), k=rng.randrange(90)))
                for _ in "ab"
            )
        )
    versions = with_conflicting_columns(
        spark.createDataFrame(pairs * 2, SCHEMA), "similarity"
    )
    actual = versions.select(compare_versions("old", "new")).collect()
    assert [row[0][:3] for row in actual] == [
        reference_set_diff(*pair) for pair in pairs * 2
    ]
    assert (
        versions.limit(0)
        .select(fingerprint("old"), compare_versions("old", "new"))
        .count()
        == 0
    )


def test_cell_count_scales_with_diff_size_not_text_size(spark):
    long_text = make_paragraphs(range(100_000))
    pairs = [
        (long_text, make_paragraphs(range(shift, 100_000 + shift)))
        for shift in (3, 3000)
    ]
    fingerprint_diff = compare_fingerprints(fingerprint("old"), fingerprint("new"))
    versions = spark.createDataFrame(pairs, SCHEMA)
    small_diff, large_diff = versions.select(
        fingerprint_diff, compare_versions("old", "new")
    ).collect()
    assert small_diff[0] == small_diff[1] == (*reference_set_diff(*pairs[0]), 32)
    assert large_diff[0] is None and large_diff[1] == (
        *reference_set_diff(*pairs[1]),
        8192,
    )


def test_equal_texts_have_equal_fingerprints(spark):
    texts = spark.createDataFrame(
        [("a",), ("b",), ("a",), (None,), ("",)], "text string"
    )
    a, b, duplicate_a, null, empty = (
        row[0] for row in texts.select(fingerprint("text")).collect()
    )
    assert a == duplicate_a != b and null == empty == bytes(512)


def test_missing_and_invalid_fingerprints_compare_to_null(spark):
    # Deliberately malformed fingerprints.
    invalid_rows = [(None,), (b"short",), (random.Random(14).randbytes(512),)]
    invalid_df = spark.createDataFrame(invalid_rows, "other binary")
    actual = invalid_df.select(
        compare_fingerprints(fingerprint(lit("a")), "other")
    ).collect()
    assert actual == [(None,)] * 3
    with pytest.raises(ValueError, match="multiple"):
        fingerprint("text", cells=30)


def test_editing_end_of_long_paragraph_preserves_earlier_digests():
    paragraph = " ".join(f"Sentence number {number}." for number in range(200))
    assert reference_set_diff(paragraph, paragraph[:-9])[0] > 0.85
