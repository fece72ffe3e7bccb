"""Key-based deduplication, anti joins and upserts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_max_by_key(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the row that sorts last by `order_columns` for each key.

    Partial aggregation runs within each task first, so even a hot key shuffles only one row
    per task.
    """
    value_columns = [column for column in df.columns if column not in keys]
    max_row = F.expr(
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_columns)})) AS _winner"
    )
    return (
        df.groupBy(*keys)
        .agg(max_row)
        .selectExpr(
            *(
                column if column in keys else f"_winner.{column}"
                for column in df.columns
            )
        )
    )


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch on a non-null integer key.

    Streaming `dropDuplicates` shuffles every duplicate. Running this first prevents a heavily
    duplicated key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema)


def anti_join(df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `excluded_df`, using null-safe equality."""
    excluded_keys_df = excluded_df.selectExpr(
        *(f"{key} AS _unwanted_{key}" for key in keys)
    )
    join_condition = " AND ".join(f"{key} <=> _unwanted_{key}" for key in keys)
    return df.join(excluded_keys_df, F.expr(join_condition), "left_anti")


def replace_keys(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `changes_df` into `df`, replacing rows with matching keys."""
    return anti_join(df, changes_df, keys).unionByName(changes_df)
