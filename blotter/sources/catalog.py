"""Catalog tables as sources and sinks.

Parquet tables have no transaction log, so a plain overwrite destroys the old
table when the job fails half way. Every replacement here is staged: the new
rows go to a staging table first, and only when all writes of a job have
succeeded are the staging tables renamed into place. A failed job leaves the
previous tables untouched and drops its own staging tables.

Each table version lives in its own new folder below the warehouse, so a
rename only changes the catalog entry and never collides with folders of
earlier versions. The folder notes when the version was written and replaced.
The version before the last one is removed if this process wrote it; older
versions of other runs are left alone, and ``old_versions`` lists them.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from blotter.sources import versions

SOURCE_PROPERTY = "loaded_from"
# The last replaced version of each table.
_RETIRED: dict[str, str] = {}


def qualified(name: str, database: str | None = None) -> str:
    return f"{database}.{name}" if database else name


def scan_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """All rows and columns of a catalog table.

    The table may have been swapped by another session (a streaming query
    runs its batches in its own), so cached metadata is refreshed first.
    """
    full = qualified(name, database)
    if spark.catalog.tableExists(full):
        spark.catalog.refreshTable(full)
    return spark.table(full)


def table_exists(spark: SparkSession, name: str, database: str | None = None) -> bool:
    return spark.catalog.tableExists(qualified(name, database))


def table_of_source(spark: SparkSession, table: str, source: str, database: str | None = None) -> str:
    """The table that collects what is loaded from ``source``.

    The first source fills ``table`` itself, each further one a table of its own.
    """
    own = f"{table}_{zlib.crc32(source.rstrip('/').encode()):08x}"
    if table_exists(spark, own, database) or not table_exists(spark, table, database):
        return own if table_exists(spark, own, database) else table
    return table if source_of(spark, table, database) == source.rstrip("/") else own


def source_of(spark: SparkSession, table: str, database: str | None = None) -> str | None:
    """Where a table's rows were loaded from, if it says so."""
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(table, database)}").collect()}
    return found.get(SOURCE_PROPERTY)


def note_source(spark: SparkSession, table: str, source: str, database: str | None = None) -> None:
    text = source.rstrip("/").replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {qualified(table, database)} SET TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{text}')")


def ensure_database(spark: SparkSession, database: str | None) -> None:
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def new_version_path(spark: SparkSession, table: str, database: str | None = None) -> str:
    """A fresh folder for one version of a table, below the warehouse."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{versions_folder(spark, table, database)}/v-{stamp}-{uuid.uuid4().hex[:12]}"


def versions_folder(spark: SparkSession, table: str, database: str | None = None) -> str:
    """The folder with all stored versions of a table."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/table_versions/{database or 'default'}/{table}"


def old_versions(spark: SparkSession, table: str, database: str | None = None,
                 retain_hours: float = versions.DEFAULT_RETAIN_HOURS) -> list[versions.Version]:
    """Replaced versions of a table past their time, whichever run wrote them."""
    return versions.past_retention(versions.stored_versions(versions_folder(spark, table, database)), retain_hours)


def table_location(spark: SparkSession, name: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def save_table(df: DataFrame, name: str, path: str, partition_by: Sequence[str] = (),
               max_records_per_file: int | None = None) -> None:
    """Write ``df`` as a new Parquet catalog table stored at ``path``."""
    writer = df.write.format("parquet").mode("errorifexists").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.saveAsTable(name)
    versions.note_written(path)


def create_table(df: DataFrame, table: str, database: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Create a table in a fresh folder of its own."""
    spark = df.sparkSession
    ensure_database(spark, database)
    save_table(df, qualified(table, database), new_version_path(spark, table, database), partition_by)


def _drop(spark: SparkSession, name: str) -> None:
    """Drop a table; remove its folder only when this process wrote it."""
    location = table_location(spark, name) if spark.catalog.tableExists(name) else None
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if location:
        versions.delete_own(location)


def drop_table(spark: SparkSession, table: str, database: str | None = None) -> None:
    _drop(spark, qualified(table, database))


def _retire(spark: SparkSession, target: str, old: str) -> None:
    """Forget a replaced table but keep its files, so that results read from it stay readable.

    Of the versions that this process wrote, the one before is removed now.
    """
    location = table_location(spark, old)
    spark.sql(f"DROP TABLE IF EXISTS {old}")
    previous = _RETIRED.pop(target, None)
    if previous:
        versions.delete_own(previous)
    if location:
        versions.note_replaced(location)
        _RETIRED[target] = location


@dataclass
class StagedWrite:
    """A group of table replacements that commit together or not at all."""

    spark: SparkSession
    database: str | None = None
    _staged: list[tuple[str, str]] = field(default_factory=list)

    def stage(self, target: str, df: DataFrame, partition_by: Sequence[str] = (),
              max_records_per_file: int | None = None) -> str:
        """Write ``df`` to a staging table that replaces ``target`` on commit."""
        ensure_database(self.spark, self.database)
        staging = qualified(f"{target}__staging_{uuid.uuid4().hex[:12]}", self.database)
        path = new_version_path(self.spark, target, self.database)
        try:
            save_table(df, staging, path, partition_by, max_records_per_file)
        except BaseException:
            _drop(self.spark, staging)
            raise
        self._staged.append((staging, qualified(target, self.database)))
        return staging

    def commit(self) -> None:
        """Swap every staged table into place, or none: a failed swap is undone."""
        done: list[tuple[str, str]] = []
        retired = []
        try:
            for staging, target in self._staged:
                if self.spark.catalog.tableExists(target):
                    old = f"{target}__retired_{uuid.uuid4().hex[:12]}"
                    self._rename(target, old, done)
                    retired.append((target, old))
                self._rename(staging, target, done)
                # Reads planned before the swap may have cached the old file listing.
                self.spark.catalog.refreshTable(target)
        except BaseException:
            for before, after in reversed(done):
                self.spark.sql(f"ALTER TABLE {after} RENAME TO {before}")
            self.abort()
            raise
        self._staged.clear()
        for target, old in retired:
            _retire(self.spark, target, old)

    def _rename(self, before: str, after: str, done: list[tuple[str, str]]) -> None:
        self.spark.sql(f"ALTER TABLE {before} RENAME TO {after}")
        done.append((before, after))

    def abort(self) -> None:
        for staging, _ in self._staged:
            _drop(self.spark, staging)
        self._staged.clear()

    def __enter__(self) -> StagedWrite:
        return self

    def __exit__(self, exc_type, exc, tb) -> None:
        if exc_type is None:
            self.commit()
        else:
            self.abort()


def overwrite_table(df: DataFrame, name: str, database: str | None = None, partition_by: Sequence[str] = (),
                    max_records_per_file: int | None = None) -> DataFrame:
    """Replace a table's rows and schema; the old table survives a failed write."""
    spark = df.sparkSession
    with StagedWrite(spark, database) as staged:
        staged.stage(name, df, partition_by, max_records_per_file)
    return scan_table(spark, name, database)


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session option for the duration of a block, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def overwrite_partitions(df: DataFrame, table: str, partition_by: str, database: str | None = None) -> None:
    """Write ``df`` into ``table``, replacing only the partitions it holds.

    Writing the same partitions again gives the same table, which makes a
    load repeated after a stop harmless. The table is created on first use.
    """
    spark = df.sparkSession
    name = qualified(table, database)
    if table_exists(spark, table, database):
        with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            df.write.insertInto(name, overwrite=True)
    else:
        create_table(df, table, database, [partition_by])


def table_files(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """One row per data file of a table: path and size in bytes."""
    meta = scan_table(spark, name, database).select("_metadata.file_path", "_metadata.file_size")
    return meta.groupBy("file_path").agg({"file_size": "max"}).withColumnRenamed("max(file_size)", "file_size")
