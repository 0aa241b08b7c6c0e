import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accesslake.llm import plans
from accesslake.llm.line_dedup import remove_shared_lines
from accesslake.llm.patience import find_common_blocks, find_shared_blocks
from tests.llm.support import make_documents, to_sorted_tuples, with_conflicting_columns


def long_line(name: object) -> str:
    return f"This is line {name}, which is long enough to be a block."


def run_line_dedup(spark, texts: list[list[str]], **options) -> list[list[str]]:
    docs = make_documents(spark, enumerate(map("\n".join, texts)))
    rows = remove_shared_lines(docs, **options).orderBy("doc_id").collect()
    return [row.text.split("\n") if row.n_lines > row.n_removed else [] for row in rows]


def brute_force_dedup(texts: list[list[str]]) -> list[list[str]]:
    seen, deduped = set(), []
    for text in texts:
        spans = [(start, end) for end in range(len(text) + 1) for start in range(end)]
        blocks = {(start, end): tuple(text[start:end]) for start, end in spans}
        removed = {
            i for span, block in blocks.items() if block in seen for i in range(*span)
        }
        deduped.append([line for i, line in enumerate(text) if i not in removed])
        seen.update(block for block in blocks.values() if len("".join(block)) >= 40)
    return deduped


@settings(deadline=None, database=None)
@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
def test_common_blocks_match_and_are_ordered(old, new):
    blocks = find_common_blocks(old, new)
    prev_ends = (0, 0)
    assert bool(blocks) == bool(set(old) & set(new))
    for left, right, length in blocks:
        assert old[left : left + length] == new[right : right + length]
        assert left >= prev_ends[0] and right >= prev_ends[1]
        prev_ends = (left + length, right + length)


@settings(deadline=None, database=None)
@given(st.permutations(range(12)))
def test_unique_items_align_as_longest_common_subsequence(new):
    lcs_lengths = []
    for i, item in enumerate(new):
        lcs_lengths.append(
            1 + max((lcs_lengths[j] for j in range(i) if new[j] < item), default=0)
        )
    assert sum(length for _, _, length in find_common_blocks(range(12), new)) == max(
        lcs_lengths
    )


def test_alignment_prefers_unique_items_as_anchors():
    assert find_common_blocks("xU}}}y", "z}}}Uw") == [(1, 4, 1)]


@settings(deadline=None, database=None)
@given(st.text("ABCde ", max_size=25), st.text("ABCde ", max_size=25))
def test_shared_items_meeting_min_block_size_match_exactly_once(old, new):
    sizes = [3 if item.isupper() else len(item.strip()) for item in new]
    matched = []
    for left, right, length in find_shared_blocks(old, new, sizes, 3):
        assert old[left : left + length] == new[right : right + length]
        assert sum(sizes[right : right + length]) >= 3
        matched += range(right, right + length)
    assert len(matched) == len(set(matched))
    assert set(matched) >= {
        i for i, item in enumerate(new) if item.isupper() and item in old
    }


def test_removes_reordered_and_repeated_blocks(spark):
    menu, legal = ([f"{name} item {i}" for i in range(4)] for name in ("menu", "legal"))
    texts = [
        [*menu, "first", *legal],
        [*legal, "own", *menu, "more", *legal, "last", menu[1]],
    ]
    assert run_line_dedup(spark, texts) == [texts[0], ["own", "more", "last", menu[1]]]


def test_removes_short_lines_only_within_duplicate_blocks(spark):
    block = ["def area(side):", "", "    return side * side  # square", "}"]
    texts = [
        ["first", *block, "Thanks."],
        ["second", *block, "own"],
        ["}", "third", "Thanks."],
    ]
    assert run_line_dedup(spark, texts) == [texts[0], ["second", "own"], texts[2]]


def test_deduplicates_against_multiple_source_documents(spark):
    a, b, c, d = map(long_line, "abcd")
    texts = [[a, b], [c, d], [d + " \r", "own", "  " + a], [b, a]]
    assert run_line_dedup(spark, texts) == [[a, b], [c, d], ["own"], []]


def test_keeps_one_copy_of_frequent_duplicates_and_boilerplate(spark, as_if_large):
    menu = [f"menu item {i}" for i in range(6)]
    texts = [
        menu if n % 3 == 0 else [long_line(n), long_line("footer")] for n in range(600)
    ]
    expected = [[] if n % 3 == 0 else [long_line(n)] for n in range(600)]
    assert run_line_dedup(spark, texts, rare=5) == [*texts[:2], *expected[2:]]


def test_removes_frequent_block_adjacent_to_rare_shared_line(spark):
    menu = [f"menu item {i}" for i in range(4)]
    texts = [*([*menu, f"own {n}"] for n in range(60)), ["Thanks."], [*menu, "Thanks."]]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        *(text[-1:] for text in texts[1:]),
    ]


def test_removes_block_whose_lines_first_appeared_separately(spark):
    a = "a" * 25
    b = "b" * 25
    c = long_line("c")
    licence = "Free to use."
    sources = [[a], [b], [c], [licence], [a, b]]
    texts = [*sources, [a, b], [a, b], [c, licence], [c, licence]]
    assert run_line_dedup(spark, texts) == [*sources, [], [], [licence], []]


@pytest.mark.parametrize("options", [{}, {"rare": 0, "page_lines": 2}])
def test_blocks_of_frequent_lines_match_brute_force(spark, as_if_large, options):
    rng = random.Random(20)
    lines = [
        letter * size
        for letter, size in zip("abcdefghi", (0, 1, 5, 9, 14, 20, 20, 39, 40))
    ]
    texts = [rng.choices(lines, k=rng.randint(1, 25)) for _ in range(200)]
    texts += [[f"own {n}", "y" * 20, *[""] * 20, "z" * 20] for n in range(2)]
    assert run_line_dedup(spark, texts, **options) == brute_force_dedup(texts)


def test_deduplicates_very_long_documents(spark):
    lines = [long_line(i) for i in range(40_000)]
    edited = [line if i % 1000 else f"edit {i}" for i, line in enumerate(lines)]
    assert run_line_dedup(spark, [lines, edited, lines[::-1]]) == [
        lines,
        edited[::1000],
        [],
    ]


@pytest.mark.parametrize("page_lines", [4, 7])
def test_removes_short_line_blocks_across_page_boundaries(spark, page_lines):
    def make_lines(name: str, count: int) -> list[str]:
        return [f"{name}, line {i}" for i in range(count)]

    texts, expected = [], []
    for shift in range(8):
        for length in (3, 4, 30):
            block = make_lines(f"{shift}-{length:02}", length)
            source = [*make_lines(f"source {len(texts)}", 3 * shift), *block]
            before, after = (
                make_lines(f"{side} {len(texts)}", shift) for side in ("head", "tail")
            )
            texts += [source, [*before, *block, *after]]
            expected += [
                source,
                texts[-1] if len("".join(block)) < 40 else before + after,
            ]
    assert run_line_dedup(spark, texts, page_lines=page_lines) == expected


def test_long_documents_sharing_lines_with_thousands_of_others(spark):
    count = 10_000
    book, notes = ([long_line((name, i)) for i in range(count)] for name in "bn")
    texts = [book, *map(list, zip(book, notes)), ["own", *notes]]
    docs = make_documents(spark, enumerate(map("\n".join, texts)))
    rows = remove_shared_lines(docs).collect()
    book_row, *quoting_rows, notes_row = sorted(rows)
    assert (book_row.n_removed, notes_row.text) == (0, "own")
    assert [row.text for row in quoting_rows] == notes
    assert [row.blocks for row in quoting_rows] == [
        [(0, 1, 0, i)] for i in range(count)
    ]
    assert notes_row.blocks == [(i, 1, i, 1) for i in range(1, count + 1)]


def test_handles_edge_case_rows(spark):
    a, b = map(long_line, "ab")
    unchanged = [
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, "", 1, 0),
        (4, f"{a}\n{a}", 2, 0),
        (4, a, 1, 0),
    ]
    unchanged += [(None, f"{a}\n{b}", 2, 0), (5, b, 1, 0), (6, "own", 1, 0)]
    rows = [row[:2] for row in unchanged] + [(6, f"own\n{b}")] * 2
    docs = with_conflicting_columns(make_documents(spark, rows), "kept", "blocks")
    result = remove_shared_lines(docs)
    actual = result.select("doc_id", "text", "n_lines", "n_removed").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        unchanged + [(6, "own", 2, 1)] * 2
    )
    assert result.columns == [*docs.columns[:-1], "n_lines", "n_removed", "blocks"]
    deduped_row = result.filter("n_removed > 0").first()
    assert (deduped_row.lines, deduped_row.blocks) == ("extra", [(1, 1, 5, 0)])
    assert remove_shared_lines(docs.limit(0)).collect() == []


def test_removes_only_duplicate_lines_from_sample(spark, sample_dir):
    docs = plans.read_table(spark, sample_dir, "documents").collect()
    lines = {doc.doc_id: doc.text.split("\n") for doc in docs}
    seen, n_duplicates = set(), 0
    for row in plans.line_dedup(spark, sample_dir).orderBy("doc_id").collect():
        doc_lines, removed = [line.strip() for line in lines[row.doc_id]], set()
        for start, length, source_id, source_start in row.blocks:
            source = lines[source_id][source_start : source_start + length]
            assert source_id < row.doc_id
            assert doc_lines[start : start + length] == [
                line.strip() for line in source
            ]
            removed.update(range(start, start + length))
        retained_lines = [
            line for i, line in enumerate(lines[row.doc_id]) if i not in removed
        ]
        assert (row.text, row.n_removed) == ("\n".join(retained_lines), len(removed))
        duplicates = {
            i for i, line in enumerate(doc_lines) if len(line) >= 40 and line in seen
        }
        assert duplicates <= removed
        n_duplicates += len(duplicates)
        seen.update(doc_lines)
    assert n_duplicates > 500
