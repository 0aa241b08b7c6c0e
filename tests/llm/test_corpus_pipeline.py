import random

import pytest

import corpus_pipeline
from accesslake.llm.plans import build_training_sequences
from tests.llm.support import generate_words, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC, COPY, BORROWS_LINE, NEAR_COPY, BORROWS_PASSAGE, NULL, EMPTY = range(1000, 1007)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write 200 labelled documents (every tenth has a fake toxic word) plus one case per stage."""
    rng = random.Random(19)

    def generate_text(n_words: int) -> str:
        return " ".join(generate_words(rng, n_words))

    texts = {
        n: f"{generate_text(400)}\n{generate_text(60)}" + " grobnak" * 5 * (n % 10 == 0)
        for n in range(200)
    }
    texts |= {
        TOXIC: generate_text(100) + " grobnak grobnak",
        COPY: texts[1],
        BORROWS_LINE: "own line\n" + texts[2].split("\n")[1],
        NEAR_COPY: texts[3].upper(),
        BORROWS_PASSAGE: " ".join(["before", *texts[4].split()[100:160], "after"]),
        NULL: None,
        EMPTY: "",
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, text, None, "web", text and len(text) or 0) for n, text in texts.items()
    ]
    spark.createDataFrame(rows + rows[5:6], DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(n, int(n % 10 == 0)) for n in range(200)]
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    docs = with_conflicting_columns(docs, "score", "n_removed")
    stage_diffs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = {row.doc_id: row for row in docs.collect()}
        result = stage(spark, docs, planted_dir)
        assert result.dtypes == docs.dtypes
        rows = result.collect()
        changed = {
            row.doc_id: (row.text, row.n_chars)
            for row in rows
            if row != before[row.doc_id]
        }
        stage_diffs.append((before.keys() - {row.doc_id for row in rows}, changed))
        docs = spark.createDataFrame(rows, result.schema)
    assert stage_diffs == [
        ({TOXIC, *range(0, 200, 10)}, {}),
        ({COPY}, {BORROWS_LINE: ("own line", 8)}),
        ({NEAR_COPY, EMPTY}, {}),
        (set(), {BORROWS_PASSAGE: ("before after", 12)}),
    ]


def test_resumed_run_packs_each_retained_document_once(
    spark, planted_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:2])
        corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    checkpoint_files = set(tmp_path.rglob("part-*"))
    layout = corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    assert checkpoint_files < set(tmp_path.rglob("part-*"))
    retained_ids = [
        *(n for n in range(200) if n % 10),
        BORROWS_LINE,
        BORROWS_PASSAGE,
        NULL,
    ]
    assert (
        sorted(row.doc_id for row in layout.filter("piece = 0").collect())
        == retained_ids
    )

    sequences = build_training_sequences(
        spark.read.parquet(f"{tmp_path}/substring_dedup")
    )
    actual = sequences.selectExpr("sequence_id", "inline(arrays_zip(doc_ids, offsets))")
    expected = layout.select("sequence_id", "doc_id", "offset")
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
