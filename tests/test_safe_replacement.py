import pytest
from blotter.functions.convert import to_float
from blotter.operators import upsert
from blotter.operators.geo import connected_regions
from blotter.sources.catalog import StagedWrite, overwrite_table, scan_table
from blotter.sources.fs import qualified


def test_a_failed_second_swap_leaves_both_tables(spark, monkeypatch):
    overwrite_table(spark.range(3), "first_of_two")
    overwrite_table(spark.range(4), "second_of_two")
    rename, count = StagedWrite._rename, []

    def fail_late(self, before, after, done):
        count.append(before)
        if len(count) == 4:
            raise RuntimeError("stopped")
        rename(self, before, after, done)

    monkeypatch.setattr(StagedWrite, "_rename", fail_late)
    with pytest.raises(RuntimeError, match="stopped"), StagedWrite(spark) as staged:
        staged.stage("first_of_two", spark.range(10))
        staged.stage("second_of_two", spark.range(20))
    assert scan_table(spark, "first_of_two").count() == 3
    assert scan_table(spark, "second_of_two").count() == 4


def test_an_earlier_result_stays_readable(spark):
    before = overwrite_table(spark.range(5), "read_twice")
    overwrite_table(spark.range(6), "read_twice")
    assert before.count() == 5


def test_a_merge_stopped_half_way_loses_nothing(spark, monkeypatch):
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in _stored_schema(spark).fields)

    def rows(*keys):
        return spark.createDataFrame([tuple({"incident_report_number": k, "run_id": 1, "page_offset": 0, "landed_runs": [1]}.get(c) for c in upsert.STORED_COLUMNS) for k in keys], schema)

    upsert.merge_into_current(rows(1, 2, 3), "stopped_merge")
    write = upsert.overwrite_partitions

    def stop(df, table, *rest):
        # What an interrupted partition overwrite leaves behind: emptied ranges.
        overwrite_table(scan_table(spark, table).limit(0), table, partition_by=[upsert.RANGE_COLUMN])
        raise RuntimeError("stopped")

    monkeypatch.setattr(upsert, "overwrite_partitions", stop)
    with pytest.raises(RuntimeError):
        upsert.merge_into_current(rows(4), "stopped_merge")
    monkeypatch.setattr(upsert, "overwrite_partitions", write)
    got = upsert.merge_into_current(rows(5), "stopped_merge")
    assert {r["incident_report_number"] for r in got.collect()} == {1, 2, 3, 4, 5}


def _stored_schema(spark):
    from blotter.schema import BRONZE_INCIDENT_COLUMNS

    types = {**dict(BRONZE_INCIDENT_COLUMNS), "fetched_at": "timestamp", "run_id": "bigint", "page_offset": "bigint", "landed_runs": "array<bigint>"}
    return spark.createDataFrame([], ", ".join(f"{c} {types[c]}" for c in upsert.STORED_COLUMNS)).schema


def test_a_long_chain_of_cells_is_one_region(spark):
    cells = spark.createDataFrame([(i, -i) for i in range(40)] + [(100, 100)], "cell_lat long, cell_lon long")
    labels = {tuple(r["label"]) for r in connected_regions(cells).collect()}
    assert labels == {(0, 0), (100, 100)}


def test_only_decimal_text_becomes_a_float(spark):
    rows = spark.createDataFrame([("1.5",), ("1.5f",), ("0x1p3",), ("NaN",), (" -2 ",), ("Infinity",)], "x string")
    assert [r[0] for r in rows.select(to_float("x")).collect()] == [1.5, None, None, None, -2.0, None]


def test_paths_without_a_scheme_use_the_default_filesystem(spark):
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    assert qualified(spark, "/data/x").startswith("file:/")
    try:
        conf.set("fs.viewfs.mounttable.other.link./data", "file:///tmp")
        conf.set("fs.defaultFS", "viewfs://other/")
        assert qualified(spark, "/data/x") == "viewfs://other/data/x"
    finally:
        conf.set("fs.defaultFS", before or "file:///")
