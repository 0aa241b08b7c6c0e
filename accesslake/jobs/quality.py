"""Data quality jobs that quarantine and repair invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from accesslake.operators.audits import find_malformed_messages
from accesslake.operators.joins import null_safe_join
from accesslake.operators.parsing import with_log_date
from accesslake.operators.repairs import repaired_messages
from accesslake.operators.validation import ValueRules, with_violations
from accesslake.schema import MESSAGE_SCHEMA
from accesslake.sources.catalog import read_logs, resent_table
from accesslake.sources.routed import RoutedTables, validated_logs_tables
from accesslake.sources.storage import checkpoint_dataframe, require_disjoint_paths
from accesslake.sources.table import Table, write_table
from accesslake.sources.topics import Topic, WritableTopic


def quarantine_messages(
    spark: SparkSession, topic: Topic, quarantine_path: str
) -> DataFrame:
    """Quarantine messages that ingestion can't fully parse, so they can be repaired and resent.

    Each message retains its partition, offset and raw payload. The output is partitioned by
    `reason`, since messages with the same error usually need the same repair.
    """
    return write_table(
        find_malformed_messages(topic.read(spark)), quarantine_path, "reason"
    )


def repair_messages(
    spark: SparkSession,
    quarantine_path: str,
    resent_path: str,
    destination: WritableTopic,
) -> DataFrame:
    """Repair and resend quarantined messages with an unambiguous fix, such as unquoting a number.

    The quarantine table is not modified. Resent messages are recorded in `resent_path` and skipped
    on later runs. Delivery is at-least-once: a failure between publishing and recording causes
    duplicates on retry. Returns every quarantined message with its `outcome` ('resent' or 'kept')
    and its `repaired` payload.
    """
    require_disjoint_paths(spark, quarantine_path, resent_path)
    join_keys = MESSAGE_SCHEMA.names
    quarantined_df = (
        Table(spark, quarantine_path, MESSAGE_SCHEMA).read().select(join_keys)
    )
    resent_log = resent_table(spark, resent_path).ensure_exists()
    pending_df = null_safe_join(
        quarantined_df, resent_log.read().hint("merge"), join_keys, "left_anti"
    )
    repaired_df = checkpoint_dataframe(
        resent_log.rebalanced(repaired_messages(pending_df))
    )
    if not repaired_df.isEmpty():
        destination.publish(repaired_df.select(col("repaired").alias("value")))
        resent_log.append(repaired_df)
    outcome = when(col("repaired").isNull(), "kept").otherwise("resent")
    resent_df = resent_log.read().distinct().hint("merge")
    return null_safe_join(quarantined_df, resent_df, join_keys, "left").withColumn(
        "outcome", outcome
    )


def validate_logs(
    spark: SparkSession, logs_path: str, output_path: str, rules: ValueRules
) -> RoutedTables:
    """Validate the logs against `rules` and split them into valid and quarantine tables.

    Each row is written unchanged to exactly one table. Quarantined rows also list their
    `violations`.
    """
    require_disjoint_paths(spark, logs_path, output_path)
    validated_df = with_violations(with_log_date(read_logs(spark, logs_path)), rules)
    return validated_logs_tables(spark, output_path).overwrite(
        validated_df, col("violations") == ""
    )
