import pytest
from pyspark.sql import functions as F

HEADER = "crime_type,nibrs_ucr,description,apd_code,ext,offense"


def lines(spark, files):
    rows = [(name, i + 1, line) for name, content in files.items() for i, line in enumerate(content)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _write(folder, name, text):
    import os

    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_apply_comments(spark):
    from blotter.functions.convert import apply_comments

    df = apply_comments(spark.range(2).withColumn("b", F.lit(1)), {"b": "a described column"})
    assert df.schema["b"].metadata["comment"] == "a described column"
    assert "comment" not in df.schema["id"].metadata
