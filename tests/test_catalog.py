import pytest
from pyspark.sql import functions as F

from blotter.sources.catalog import StagedWrite, overwrite_partitions, overwrite_table, scan_table


def test_overwrite_replaces_schema_and_keeps_comments(spark):
    first = spark.range(5).withColumn("a", F.lit("x"))
    overwrite_table(first, "cat_t1")
    second = spark.range(3).select(F.col("id").alias("k", metadata={"comment": "the key"}))
    out = overwrite_table(second, "cat_t1")
    assert out.columns == ["k"] and out.count() == 3
    described = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE cat_t1").collect()}
    assert described["k"] == "the key"


def test_failed_write_keeps_old_table(spark):
    overwrite_table(spark.range(4), "cat_t2")
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        overwrite_table(failing, "cat_t2")
    assert sorted(r[0] for r in scan_table(spark, "cat_t2").collect()) == [0, 1, 2, 3]
    assert [t.name for t in spark.catalog.listTables() if "staging" in t.name] == []


def test_group_commits_all_or_nothing(spark):
    overwrite_table(spark.range(2), "cat_a")
    overwrite_table(spark.range(2), "cat_b")
    failing = spark.range(3).select(F.raise_error(F.lit("boom")).cast("long").alias("id"))
    with pytest.raises(Exception):
        with StagedWrite(spark) as staged:
            staged.stage("cat_a", spark.range(9))
            staged.stage("cat_b", failing)
    assert scan_table(spark, "cat_a").count() == 2 and scan_table(spark, "cat_b").count() == 2


def test_partition_overwrite_is_idempotent(spark):
    df = spark.createDataFrame([(1, 10), (2, 10), (3, 11)], "v int, run_id long")
    overwrite_partitions(df, "cat_runs", "run_id")
    overwrite_partitions(df.where("run_id = 11"), "cat_runs", "run_id")
    overwrite_partitions(spark.createDataFrame([(4, 12)], "v int, run_id long"), "cat_runs", "run_id")
    assert sorted(tuple(r) for r in scan_table(spark, "cat_runs").collect()) == [(1, 10), (2, 10), (3, 11), (4, 12)]
