"""DataFrame helpers shared by the corpus operators: column naming, row keys and joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.runtime import get_parallelism
from caseload.sources.folders import materialise

# Estimated size of a hash table entry with a row key and a few numeric columns.
KEYED_ROW_BYTES = 64


def column(name: str) -> Column:
    """Return the column with this exact name, quoted to allow dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a compact join key `(id, content)` that distinguishes rows with null or duplicate ids."""
    content = [column(name) for name in content_cols]
    content_hash = F.xxhash64(*content, *(value.isNull() for value in content))
    return F.struct(column(id_col).alias("id"), content_hash.alias("content"))


def with_join_hint(
    df: DataFrame, size_bytes: int, threshold: int | None = None
) -> DataFrame:
    """Hint `df` as the build side of a hash join, to avoid sorting text in its next join.

    It is broadcast if `size_bytes` is within `threshold` (default: the session's broadcast threshold).
    Otherwise both sides are shuffled, and adaptive query execution splits skewed partitions.
    """
    threshold = threshold or df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df.hint("broadcast" if size_bytes <= threshold else "shuffle_hash")


def skew_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    loads: DataFrame,
    hashed: bool = False,
) -> DataFrame:
    """Left-join `df` to a lookup table with one row per key, salting hot keys to reduce skew.

    `loads` holds the row `count` for each key. A key gets one salt value, with a copy of its lookup
    row, per task's worth of rows. There are always fewer hot keys than tasks, so they are broadcast.
    Set `hashed` to use a shuffle hash join and avoid sorting wide rows.
    """
    num_salts_col = unique_column_name(df, "lanes")
    salt_col = unique_column_name(df, "lane")
    rows_per_task = 1 + (loads.agg(F.sum("count")).first()[0] or 0) // get_parallelism(
        df.sparkSession
    )
    hot_keys = loads.filter(F.col("count") > rows_per_task).select(
        key, F.ceil(F.col("count") / rows_per_task)
    )
    hot_keys, num_salts = F.broadcast(hot_keys.toDF(key, num_salts_col)), F.coalesce(
        num_salts_col, F.lit(1)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, key, "left")
            .withColumn(salt_col, salt)
            .drop(num_salts_col)
        )

    salted_df = add_salt(df, F.spark_partition_id() % num_salts)
    salted_lookup = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted_lookup = salted_lookup.hint("shuffle_hash") if hashed else salted_lookup
    return salted_df.join(salted_lookup, [key, salt_col], "left").drop(salt_col)


def replicate_rows_by_key(
    docs: DataFrame, key: Column, repeat_counts: DataFrame
) -> DataFrame:
    """Return `times` copies of a matching document for each row `(key, times)` of `repeat_counts`.

    Rows are deduplicated by key within each task before the text is shuffled, which happens once.
    """
    key_col = unique_column_name(docs, "key")
    times_col = unique_column_name(docs, "times")
    selected = materialise(
        repeat_counts.filter("times > 0").select("key", "times")
    ).toDF(key_col, times_col)
    # Match the stored key's exact type so the join needs no cast and reuses the dedup partitioning.
    return (
        docs.withColumn(key_col, key.cast(selected.schema[key_col].dataType))
        .dropDuplicates([key_col])
        .join(with_join_hint(selected, selected.count() * KEYED_ROW_BYTES), key_col)
        .withColumn(times_col, F.explode(F.sequence(F.lit(1), times_col)))
        .drop(key_col, times_col)
    )
