"""Size partitions by row count so that small intermediate stages do not run too many tasks.

The shuffle partition count is tuned for full texts. Tables of fingerprints, edges or lengths are a
hundred times smaller, so that many tasks would mostly write empty shuffle blocks.
"""

from pyspark.sql import DataFrame

from accesslake.sources.storage import checkpoint_dataframe

_MIN_TASK_ROWS = 20_000


def choose_num_partitions(row_count: int, min_task_rows: int = _MIN_TASK_ROWS) -> int:
    """Return a partition count of at least two; with one, Spark would skip downstream shuffles."""
    return max(2, row_count // min_task_rows + 1)


def checkpoint_and_coalesce(
    df: DataFrame, min_task_rows: int = _MIN_TASK_ROWS
) -> DataFrame:
    """Checkpoint `df` and coalesce its partitions if they are smaller than `min_task_rows`."""
    df = checkpoint_dataframe(df)
    return df.coalesce(choose_num_partitions(df.count(), min_task_rows))
