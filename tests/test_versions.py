from datetime import datetime, timedelta, timezone

from blotter.sources import versions
from blotter.sources.catalog import old_versions, overwrite_table, versions_folder

NOW = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)


def version(folder, name, written, replaced=None, own=True):
    (folder / name).mkdir()
    (folder / name / "rows").write_text("x")
    versions.note_written(str(folder / name), NOW - timedelta(hours=written))
    if replaced is not None:
        versions.note_replaced(str(folder / name), NOW - timedelta(hours=replaced))
    if not own:
        # As a later process finds it.
        versions._OWN.discard(str(folder / name))


def test_versions_go_by_the_time_of_their_replacement(tmp_path):
    version(tmp_path, "a", 500, 300)
    version(tmp_path, "b", 300, 200, own=False)
    version(tmp_path, "c", 200, 168)
    version(tmp_path, "d", 168)
    (tmp_path / "unknown").mkdir()
    removed, due = versions.remove_old_versions(str(tmp_path), now=NOW)
    assert [v.folder for v in removed] == [str(tmp_path / "a")] and [v.folder for v in due] == [str(tmp_path / "b")]
    assert sorted(p.name for p in tmp_path.iterdir()) == ["b", "c", "d", "unknown"] and (tmp_path / "b" / "rows").exists()
    assert versions.remove_old_versions(str(tmp_path), now=NOW)[0] == []
    # A current version stays however old it is.
    later = versions.remove_old_versions(str(tmp_path), 0, NOW + timedelta(days=999))
    assert [v.folder for v in later[0]] == [str(tmp_path / "c")] and (tmp_path / "d").exists()
    assert versions.stored_versions(str(tmp_path / "none")) == []


def test_tables_note_their_replaced_versions(spark):
    for n in (1, 2, 3):
        overwrite_table(spark.range(n), "versioned")
    found = versions.stored_versions(versions_folder(spark, "versioned"))
    assert [v.replaced_at is None for v in found] == [False, True] and all(v.own and v.written_at for v in found)
    assert old_versions(spark, "versioned") == [] and old_versions(spark, "versioned", retain_hours=0) == found[:1]
