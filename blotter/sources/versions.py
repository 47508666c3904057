"""Stored versions of a table: when each was written and replaced, and which are past their time.

Every version lies in a folder of its own, below one folder for the table. Small
files in it, which readers skip, note when it was written and when another took
its place. They say so to every process, so versions that earlier runs left
behind are found as well.

A version past its time is deleted only by the run that wrote it. Of others it
is known where they lie; to delete them is left to whoever looks after the storage.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from blotter.sources.fs import filesystem

DEFAULT_RETAIN_HOURS = 168
WRITTEN, REPLACED = "_written-at-", "_replaced-at-"
_STAMP = "%Y%m%dT%H%M%S.%f"
# Folders of versions that this process wrote.
_OWN: set[str] = set()


@dataclass(frozen=True)
class Version:
    """One stored version; ``own`` tells whether this process wrote it."""

    folder: str
    written_at: datetime | None
    replaced_at: datetime | None
    own: bool


def normal(path: str) -> str:
    """One spelling for a local path with or without its scheme."""
    p = path.rstrip("/")
    for start in ("file://", "file:"):
        if p.startswith(start + "/"):
            return p[len(start):]
    return p


def _note(folder: str, mark: str, at: datetime) -> None:
    fs, path = filesystem(folder)
    with fs.open_output_stream(f"{path}/{mark}{at.astimezone(timezone.utc).strftime(_STAMP)}") as out:
        out.write(b"")


def note_written(folder: str, at: datetime | None = None) -> None:
    """Note that this process has just written a version in a new folder."""
    _OWN.add(normal(folder))
    _note(folder, WRITTEN, at or datetime.now(timezone.utc))


def note_replaced(folder: str, at: datetime | None = None) -> None:
    _note(folder, REPLACED, at or datetime.now(timezone.utc))


def is_own(folder: str) -> bool:
    return normal(folder) in _OWN


def delete_own(folder: str) -> bool:
    """Delete a version that this process wrote; False for any other, which stays."""
    if not is_own(folder):
        return False
    fs, path = filesystem(folder)
    fs.delete_dir(path)
    _OWN.discard(normal(folder))
    return True


def stored_versions(table_folder: str) -> list[Version]:
    """All versions below a table's folder, the oldest first."""
    from pyarrow import fs as pafs

    fs, base = filesystem(table_folder)
    base = base.rstrip("/")
    times: dict[str, dict[str, datetime]] = {}
    for info in fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True)):
        version, _, name = info.path[len(base) + 1:].partition("/")
        if not name and info.type == pafs.FileType.Directory:
            times.setdefault(version, {})
        for mark in (WRITTEN, REPLACED):
            if name.startswith(mark):
                at = datetime.strptime(name[len(mark):], _STAMP).replace(tzinfo=timezone.utc)
                known = times.setdefault(version, {})
                known[mark] = min(known.get(mark, at), at)
    found = [Version(f"{table_folder.rstrip('/')}/{v}", t.get(WRITTEN), t.get(REPLACED), is_own(f"{table_folder.rstrip('/')}/{v}")) for v, t in times.items()]
    return sorted(found, key=lambda v: (v.written_at is not None, v.written_at, v.folder))


def past_retention(versions: list[Version], retain_hours: float = DEFAULT_RETAIN_HOURS, now: datetime | None = None) -> list[Version]:
    """Versions replaced more than ``retain_hours`` before ``now``; a current version never is."""
    limit = (now or datetime.now(timezone.utc)) - timedelta(hours=retain_hours)
    return [v for v in versions if v.replaced_at is not None and v.replaced_at < limit]


def remove_old_versions(table_folder: str, retain_hours: float = DEFAULT_RETAIN_HOURS, now: datetime | None = None) -> tuple[list[Version], list[Version]]:
    """Delete this process's versions past their time; returns those deleted, and those of other runs that are due."""
    due = past_retention(stored_versions(table_folder), retain_hours, now)
    return [v for v in due if delete_own(v.folder)], [v for v in due if not v.own]
