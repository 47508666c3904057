import uuid

from blotter.__main__ import jobs, main


def test_cli_runs_a_job_and_writes_its_result(spark, data_root, scratch):
    assert {"refresh_all", "offense_counts", "export_by_month"} <= set(jobs())
    out = f"{scratch}/cli-{uuid.uuid4().hex[:6]}"
    main(["offense_counts", f"{data_root}/sf0.001", "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["crime_type", "incidents", "share"] and written.count() > 0
