"""Find and drop near-duplicate documents by their 64-bit SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from accesslake.llm.components import connected_components
from accesslake.llm.documents import wrap_rows, map_texts, unwrap_rows
from accesslake.llm.pigeonhole import BITS, find_hamming_edges
from accesslake.llm.sizing import checkpoint_and_coalesce
from accesslake.operators.joins import salted_join
from accesslake.sources.storage import checkpoint_dataframe

_SEED = 42
_SHINGLES_PER_STEP = 60_000


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits set in more than half of the shingles' XXH64 hashes, as a signed integer.

    Text is lowercased (A-Z only) and split on ASCII whitespace, and each shingle's words are joined
    by a space. Repeated shingles count each time. A text shorter than `shingle_words` is a single
    shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's doc_id, `fingerprint` and `component_id` (its group's smallest doc_id).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`;
    no edge is missed. Null, empty and blank texts have fingerprint 0, which is matched like any
    other. Each row is grouped by its own text, even if its id is duplicated or null. A group with
    only null ids has a null component_id. Other columns are ignored.
    """
    grouped = _group_documents(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    return grouped.select(
        "doc_id",
        col("code").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest doc_id in each `group_by_simhash` group, with all columns.

    Ties on doc_id are broken by text hash, and exact duplicates are reduced to one row.
    """
    wrapped = wrap_rows(docs)
    grouped = _group_documents(wrapped.drop("row"), shingle_words, max_distance)
    canonical_keys = (
        grouped.filter(_rank_key() == col("first")).select("first").hint("merge")
    )
    ranked = wrapped.withColumn("text_hash", xxhash64("text")).withColumn(
        "first", _rank_key()
    )
    return unwrap_rows(
        ranked.join(canonical_keys, "first", "semi").dropDuplicates(["first"]), docs
    )


def _rank_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint (`code`) and the minimum rank key in its group (`first`)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> dict[str, list[int]]:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        return {"code": [simhash(text or b"", shingle_words) for text in encoded_texts]}

    hashed = docs.withColumn("text_hash", xxhash64("text"))
    fingerprinted = checkpoint_dataframe(
        map_texts(hashed, compute_fingerprints, "code long")
    )
    # Deduplicate fingerprints so that the Hamming search processes each one only once.
    codes = checkpoint_and_coalesce(
        fingerprinted.groupBy("code").agg(F.min(_rank_key()).alias("first"))
    )

    components = connected_components(find_hamming_edges(codes, max_distance))
    members = components.select(
        explode(array("node", "root")).alias("code"), "root"
    ).distinct()
    members = checkpoint_and_coalesce(codes.join(members.hint("merge"), "code"))
    component_keys = members.groupBy("root").agg(F.min("first").alias("first"))
    member_keys = salted_join(members.drop("first"), component_keys, ["root"]).drop(
        "root"
    )
    canonical_keys = (
        codes.unionByName(member_keys)
        .groupBy("code")
        .agg(F.min("first").alias("first"))
    )
    return salted_join(fingerprinted, canonical_keys, ["code"])
