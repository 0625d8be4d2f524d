"""Link and key audits over many keys."""

from pyspark.sql import functions as F

from fleetwise.operators import audits


def _most_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_keys_are_spread_over_tasks_whatever_their_compressed_size(spark):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in names:
        spark.conf.set(name, "-1")
    try:
        found = audits.orphans(spark.range(0, 80_000).toDF("bid"), ["bid"], spark.range(40_000, 120_000).toDF("bid"), ["bid"])
        assert found.count() == 40_000
        assert _most_in_a_task(found) < 10_000
    finally:
        for name in names:
            spark.conf.unset(name)
