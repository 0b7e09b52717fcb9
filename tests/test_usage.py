"""The access report where many users and objects share a permission."""

from __future__ import annotations

from pyspark.sql import functions as F

from fanlens.operators import usage


def test_pairs_of_a_common_permission_spread_over_tasks(spark):
    numbers = spark.range(2500)
    holders = numbers.select(F.lit("common").alias("perm"), F.col("id").alias("user_id"))
    objects = numbers.select(F.lit("common").alias("perm"), F.lit("chart").alias("kind"), F.col("id").alias("obj_id"))
    seen = usage._permitted(holders, objects)
    tasks = [r["count"] for r in seen.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 2500 * 2500 and max(tasks) < 2500 * 2500 / 2
    assert seen.distinct().count() == 2500 * 2500


def test_each_object_is_listed_once_however_many_permissions_show_it(spark):
    every = usage.ALL_ACCESS
    grants = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, "a"), (2, "b"), (3, every), (3, "a"), (4, None)], "user_id bigint, perm string"
    )
    charts = spark.createDataFrame([(10, "a"), (11, "b"), (12, None)], "id bigint, perm string")
    dashboards = spark.createDataFrame([(20, [10, 11, 99]), (21, [12]), (22, None)], "id bigint, chart_ids array<bigint>")
    found = [tuple(r) for r in usage.visible_objects(grants, charts, dashboards).collect()]
    assert sorted(found) == [
        (1, "chart", 10), (1, "chart", 11), (1, "dashboard", 20),
        (2, "chart", 11), (2, "dashboard", 20),
        (3, "chart", 10), (3, "chart", 11), (3, "chart", 12),
        (3, "dashboard", 20), (3, "dashboard", 21), (3, "dashboard", 22),
    ]
