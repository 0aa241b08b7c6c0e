"""Join helpers with size-checked broadcasts and handling for skewed keys.

Spark chooses broadcasts from size estimates, which are far too low after an `explode` and far too
high after an aggregation. Here a side is broadcast only if its size is bounded by construction, or
has been measured against the session's `spark.accesslake.broadcastLimitBytes`.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from accesslake.functions.measures import single_bit_mask
from accesslake.sources.storage import checkpoint_dataframe

BROADCAST_LIMIT_SETTING = "spark.accesslake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

SORT_TASK_SETTING = "spark.accesslake.sortTaskBytes"
DEFAULT_SORT_TASK_BYTES = 32 * 1024 * 1024

# Hash table overhead per row and per field, excluding variable-length data.
_ROW_OVERHEAD_BYTES = 48
_FIELD_OVERHEAD_BYTES = 8

_MAX_SALTS = 256
_HOT_KEY_FRACTION = 0.1
_MIN_ROWS_PER_SALT = 50

# The Bloom filter has 2^20 words of 64 bits. A key sets three bits of one word.
_BLOOM_WORD_BITS = 20
_BLOOM_NUM_HASHES = 3


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates the in-memory size of a row of `df` when broadcast."""
    size = lit(_ROW_OVERHEAD_BYTES + _FIELD_OVERHEAD_BYTES * len(df.columns))
    for field in df.schema:
        is_string_or_binary = isinstance(field.dataType, (StringType, BinaryType))
        if is_string_or_binary or not isinstance(field.dataType, AtomicType):
            size += zeroifnull(octet_length(col(field.name).cast("string")))
    return size


def estimate_total_bytes(df: DataFrame) -> int:
    """Sum `estimate_row_bytes` over `df`. Triggers a Spark job."""
    return df.agg(zeroifnull(F.sum(estimate_row_bytes(df)))).first()[0]


def get_sort_task_bytes(spark: SparkSession) -> int:
    """Return the target size of a sort task, as measured by `estimate_row_bytes`."""
    return int(spark.conf.get(SORT_TASK_SETTING, str(DEFAULT_SORT_TASK_BYTES)))


def estimate_sort_tasks(df: DataFrame) -> int:
    """Measure `df` and return the number of tasks needed to sort it at the target task size.

    Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count.
    Narrow rows take many times that size in a sort, and again in each downstream hash table.
    A small DataFrame is still distributed across the cores.
    """
    spark = df.sparkSession
    min_tasks = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_tasks, ceil(estimate_total_bytes(df) / get_sort_task_bytes(spark)))


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether `df` fits the broadcast limit. The upper bound `max_bytes` can avoid a scan."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    if limit < 0:
        return False
    if max_bytes is not None and max_bytes <= limit:
        return True
    return estimate_total_bytes(df) <= limit


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, so null keys match as they do in `groupBy`."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key, broadcasting it if it fits."""
    if fits_broadcast(lookup_df, max_bytes):
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    if df.isStreaming:
        # A stream's keys can't be counted up front for salting, so aggregate it before joining.
        return null_safe_join(df, lookup_df.hint("merge"), keys, how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join `df` to a large table, salting hot keys to spread them across tasks.

    The keys of `df` are counted first. A key gets one salt for every tenth of an average task that
    it fills, and its `lookup_df` rows are replicated for each salt. At most ten keys per shuffle
    partition can have multiple salts, which bounds the data collected and broadcast.
    """
    key_hash = xxhash64(*(col(name).cast(df.schema[name].dataType) for name in keys))
    max_hot_keys = round(get_shuffle_partitions(df.sparkSession) / _HOT_KEY_FRACTION)
    observation = Observation()
    key_counts = (
        df.groupBy(key_hash).count().observe(observation, F.sum("count").alias("rows"))
    )
    top_keys = key_counts.orderBy(desc("count")).take(max_hot_keys)
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT, observation.get["rows"] / max_hot_keys if top_keys else 0
    )
    hot_keys = [
        {"_hot": value, "_shares": ceil(n / rows_per_salt)}
        for value, n in top_keys
        if n > rows_per_salt
    ]
    if not hot_keys:
        return null_safe_join(df, lookup_df.hint("merge"), keys, how)

    hot_keys_df = broadcast(
        df.sparkSession.createDataFrame(pa.Table.from_pylist(hot_keys))
    )
    num_salts = coalesce("_shares", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys_df, key_hash == col("_hot"), "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_shares")

    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    salted_df = add_salt(
        df, when(num_salts > 1, pmod(F.hash(*atomic_cols), num_salts)).otherwise(0)
    )
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Inner join on low-cardinality keys, where each left row matches many right rows.

    The output is far larger than the input. Spark sizes tasks by input, so it would run a key or
    even the whole join in one task. Instead, `left` is distributed by `spread_by`, and `right` is
    broadcast if it fits or otherwise replicated for each salt.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    if fits_broadcast(right, max_bytes):
        return left.repartition(num_partitions, spread_by).join(
            broadcast(right), list(keys)
        )
    num_salts = min(num_partitions, _MAX_SALTS)
    salted_keys = [*keys, "_salt"]
    left = left.withColumn("_salt", pmod(F.hash(spread_by), lit(num_salts)))
    right = right.withColumn("_salt", explode(sequence(lit(0), lit(num_salts - 1))))
    left, right = (
        side.repartition(num_partitions, *salted_keys) for side in (left, right)
    )
    return left.join(right.hint("merge"), salted_keys).drop("_salt")


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose keys are not in `keys_df`, without shuffling `df`.

    Builds a fixed-size Bloom filter from `keys_df` and broadcasts it. There are no false negatives,
    and rows with equal keys are kept or dropped together. The false positive rate is a few percent
    at eight million keys and nearly 100% beyond a hundred million. This is only an optimisation,
    so the caller must still match keys exactly.
    """
    fingerprint = col("_fingerprint")
    word_index = shiftrightunsigned(fingerprint, 64 - _BLOOM_WORD_BITS)
    probes = (
        single_bit_mask(shiftright(fingerprint, 6 * probe))
        for probe in range(_BLOOM_NUM_HASHES)
    )
    bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), probes)

    bloom_filter = (
        keys_df.select(xxhash64(*keys).alias("_fingerprint"))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bits).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        bits.bitwiseOR(col("_bits")) == col("_bits")
    )
    return (
        df.withColumn("_fingerprint", xxhash64(*keys))
        .join(broadcast(bloom_filter), might_contain)
        .drop("_fingerprint", "_word", "_bits")
    )


def split_hot_keys(
    df: DataFrame, key: str, min_tasks: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with hot keys and the remaining rows, which are safe to group by `key`.

    A key is hot if it alone would make up more than a tenth of an average task, assuming one task
    per shuffle partition and at least `min_tasks`. There can be at most ten hot keys per task,
    which bounds the broadcast size.
    """
    num_tasks = max(min_tasks, get_shuffle_partitions(df.sparkSession))
    key_counts = df.groupBy(key).count()
    avg_rows_per_task = key_counts.agg(F.sum("count")).scalar() / num_tasks
    is_hot = col("count") > avg_rows_per_task * _HOT_KEY_FRACTION
    hot_keys_df = checkpoint_dataframe(key_counts.filter(is_hot).select(key))
    return (
        null_safe_join(df, broadcast(hot_keys_df), [key], "left_semi"),
        null_safe_join(df, broadcast(hot_keys_df), [key], "left_anti"),
    )
