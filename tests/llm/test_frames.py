from collections import Counter

from pyspark.sql import functions as F

from caseload.llm.frames import skew_left_join
from caseload.runtime import temporary_settings

NO_OPTIMIZATION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "60",
}


def test_skew_left_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(6000, numPartitions=40).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    with temporary_settings(spark, NO_OPTIMIZATION_CONF):
        joined_df = skew_left_join(
            skewed_df, lookup_df, "key", skewed_df.groupBy("key").count()
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(6000))
    assert all(row.value == (-row.key if row.key < 5000 else None) for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 600
