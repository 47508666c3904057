import pytest
from pyspark.sql import functions as F
from blotter.plans import loads
from blotter.sources.catalog import  scan_table


def file_ranges(spark, table, column):
    df = scan_table(spark, table).select(F.col("_metadata.file_path").alias("f"), F.col(column).alias("v"))
    return df.groupBy("f").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))


def mean_overlap(spark, table, column):
    """Average share of files whose min-max range can hold a value, over the values present."""
    ranges = file_ranges(spark, table, column)
    n_files = ranges.count()
    values = scan_table(spark, table).select(F.col(column).alias("x")).where("x IS NOT NULL").distinct()
    hits = values.join(ranges, (F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi")))
    per_value = hits.groupBy("x").count()
    return per_value.agg(F.avg("count")).collect()[0][0] / n_files, n_files


@pytest.mark.parametrize("asked, written", [(8, 8), (16, 16), (20, 24)])
def test_bronze_clustering_skips_files_on_each_key(spark, data_root, asked, written):
    src = f"{data_root}/sf0.01"
    typed = loads.typed_incidents(spark, src)
    out = loads.bronze_incidents(spark, src, num_files=asked)
    assert out.count() == typed.count()
    assert out.exceptAll(typed).count() == 0 and typed.exceptAll(out).count() == 0
    for key in loads.INCIDENT_CLUSTER_KEYS:
        share, files = mean_overlap(spark, "bronze_incidents", key)
        assert files == written and share <= 0.5, (key, share, files)
    comments = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE bronze_incidents").collect()}
    assert comments["ucr_code"]
