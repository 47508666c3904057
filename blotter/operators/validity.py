"""A history table: every state of each report, with the runs it was valid for.

A row holds from ``valid_from_run`` until just before ``valid_to_run``; the latest
state of a report has no end. The table is partitioned by that end, so all current
states lie in one partition, and a reader of a past run skips what had ended by
then. Loading runs rewrites the current states and adds what has ended since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.upsert import KEY, MERGE_SUFFIX, PAYLOAD, finish_merge
from blotter.sources.catalog import create_table, scan_table, table_exists
from blotter.sources.inputs import ensure_checkpoint_dir

HISTORY_TABLE = "incident_history"
FROM, TO = "valid_from_run", "valid_to_run"


def states_of(versions: DataFrame) -> DataFrame:
    """Successive versions of a report that agree in all columns, as one row with the runs it holds for."""
    in_order = Window.partitionBy(KEY).orderBy("run_id")
    values = F.struct(*PAYLOAD)
    before = F.lag(values).over(in_order)
    changed = versions.withColumn("_new", before.isNull() | ~values.eqNullSafe(before)).where("_new")
    return changed.withColumn(TO, F.lead("run_id").over(in_order)).select(KEY, *PAYLOAD, F.col("run_id").alias(FROM), TO)


def extend_history(versions: DataFrame, table: str = HISTORY_TABLE, database: str | None = None) -> DataFrame:
    """Add the versions of further runs to the history table; returns the table.

    ``versions`` holds one typed row per report and run. Runs are loaded in
    order: of runs up to a report's latest state nothing is taken, so loading
    runs again changes nothing. Rows that have an end stay as they are.
    """
    spark = versions.sparkSession
    ensure_checkpoint_dir(spark)
    if not table_exists(spark, table, database) and not table_exists(spark, f"{table}{MERGE_SUFFIX}", database):
        create_table(states_of(versions).hint("rebalance", TO), table, database, [TO])
        return scan_table(spark, table, database)
    finish_merge(spark, table, database, TO)
    stored = scan_table(spark, table, database)
    current = stored.where(F.col(TO).isNull())
    known = current.select(KEY, F.col(FROM).alias("_known"))
    later = versions.join(known, KEY, "left").where("_known is null or run_id > _known").select(KEY, *PAYLOAD, "run_id").checkpoint()
    if later.isEmpty():
        return stored
    landed = later.select(KEY).distinct()
    states = states_of(current.join(landed, KEY, "left_semi").select(KEY, *PAYLOAD, F.col(FROM).alias("run_id")).unionByName(later)).checkpoint()
    # As many partitions as the new runs have closed rows in: at most one for each run.
    closed = [r[0] for r in states.where(F.col(TO).isNotNull()).select(TO).distinct().collect()]
    untouched = current.join(landed, KEY, "left_anti").unionByName(stored.where(F.col(TO).isin(closed)))
    create_table(untouched.unionByName(states).select(*stored.columns).hint("rebalance", TO), f"{table}{MERGE_SUFFIX}", database)
    finish_merge(spark, table, database, TO)
    return scan_table(spark, table, database)


def as_of(spark: SparkSession, run_id: int, table: str = HISTORY_TABLE, database: str | None = None) -> DataFrame:
    """Each report as it was known after a run."""
    return scan_table(spark, table, database).where((F.col(FROM) <= run_id) & (F.col(TO).isNull() | (F.col(TO) > run_id)))
