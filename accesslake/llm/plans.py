"""Corpus processing pipelines over a directory of tables, configured with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    struct,
)

from accesslake.llm.bpe import BytePairCodec, packed_ids
from accesslake.llm.embedding_dedup import group_embeddings
from accesslake.llm.line_dedup import remove_shared_lines
from accesslake.llm.packing import assemble_sequences, pack_pieces
from accesslake.llm.simhash import group_by_simhash
from accesslake.llm.substring_dedup import remove_duplicate_substrings
from accesslake.llm.token_pieces import tokenize_into_pieces
from accesslake.llm.tokenizer_files import resolve_tokenizer_path
from accesslake.llm.toxicity import fit_toxicity, score_toxicity
from accesslake.llm.url_filter import (
    parse_host_and_path,
    classify_urls,
    learn_url_templates,
)
from accesslake.llm.words import normalize_whitespace
from accesslake.operators.joins import salted_join

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
TOXIC_SCORE = 0.3
REPEAT_WORDS = 13
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.9
# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    codec = BytePairCodec.from_file(spark, resolve_tokenizer_path(RANKS_FILE))
    return codec.encode(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(packed_ids("ids"), 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of doc ids held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a toxicity model on `docs`, excluding held-out labels, and score every document."""
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~is_held_out())))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score with the contributing terms and examples."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_toxicity(docs, read_table(spark, sf_dir, "labels")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "terms",
        "evidence",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate substrings and return per-document word counts and a digest of the kept text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_duplicate_substrings(docs, REPEAT_WORDS).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND {REPEAT_WORDS - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {REPEAT_WORDS}),
repeats AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT doc_id, unnest(range(place, place + {REPEAT_WORDS})) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the URL rules, falling back to its path template.

    A page whose path ends in the id of a labelled document inherits that document's labels, and
    is bad if it is toxic or low quality. Other pages enter the template tree unlabelled.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    is_bad = bool_or((col("quality") == 0) | (col("toxic") == 1))
    labels = (
        read_table(spark, sf_dir, "labels")
        .groupBy("doc_id")
        .agg(is_bad.alias("is_bad"))
    )
    path_id = regexp_extract(parse_host_and_path("url")[1], r"/([0-9]+)(/|\.\w+)?$", 1)
    urls = pages.select("url", path_id.try_cast("long").alias("doc_id"))
    has_doc_id = col("doc_id").isNotNull()
    examples = salted_join(urls.filter(has_doc_id), labels, ["doc_id"], "left")
    examples = examples.unionByName(urls.filter(~has_doc_id), allowMissingColumns=True)
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_structs))
        .toDF("verdict", "host", "path")
    )
    return classify_urls(pages, rules, learn_url_templates(examples))


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER_FILE)
    return tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Return the sequences of `build_packing_layout` with token ids, ready to save for training."""
    return assemble_sequences(pack_pieces(_tokenize_documents(docs), SEQUENCE_TOKENS))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    return pack_pieces(
        _tokenize_documents(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return build_packing_layout(read_table(spark, sf_dir, "documents"))


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and keep one per group."""
    return group_embeddings(read_table(spark, sf_dir, "embeddings"), MIN_COSINE)


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id in its near-duplicate group."""
    groups = group_by_simhash(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document."""
    return remove_shared_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
