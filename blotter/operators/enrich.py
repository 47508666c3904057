"""Enrichment of incidents with the offense-code list, and ordered views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.schema import ENRICHED_CODE_COLUMNS, OFFENSE_CODE_COLUMNS

# A lookup side is broadcast only when it is proven to hold at most this many
# rows; the code list holds a few hundred.
BROADCAST_MAX_ROWS = 100_000
# Bits, at most, of a bitmap that tells which keys may be in a long list.
MAX_KEY_BITS = 1 << 28


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after checking its size; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if bounded_rows(df, max_rows) else df


def likely_among(df: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """All rows of ``df`` whose ``key`` is among those of ``ids``, and a few of the others.

    The keys are hashed to a bitmap of at most 32 MB, which is broadcast. Up to 8
    million keys, about 3% of the other rows stay. Both sides must hold the key in
    the same type.
    """
    bits = min(MAX_KEY_BITS, max(1 << 20, 1 << (32 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    block, at = F.shiftright(place, 15), place.bitwiseAND(32_767)
    maps = ids.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(at).alias("_bitmap"))
    byte = F.conv(F.hex(F.substring("_bitmap", F.shiftright(at, 3).cast("int") + 1, 1)), 16, 10).cast("int")
    return df.join(F.broadcast(maps), block == F.col("_block")).where(F.getbit(byte, at.bitwiseAND(7).cast("int")) == 1).select(*df.columns)


def join_on_id(df: DataFrame, ids: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS, key: str = "id") -> DataFrame:
    """Inner join of long rows with a list of ids, for which few rows without a match are moved."""
    if bounded_rows(ids, max_broadcast_rows):
        return df.join(F.broadcast(ids), key)
    return likely_among(df, ids, key).join(ids, key)


def code_side(codes: DataFrame) -> DataFrame:
    """Bronze code rows renamed for the join: the broad class becomes ``code_crime_type``."""
    names = [n for n, _ in OFFENSE_CODE_COLUMNS]
    return codes.select(*[F.col(n).alias(e) for n, e in zip(names, ENRICHED_CODE_COLUMNS)])


def lookup_left_join(incidents: DataFrame, codes: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every incident with every code row of its ``ucr_code``; unmatched incidents kept once.

    The code list is not unique on its key, so an incident yields one row per
    matching code row. Nothing is deduplicated. The code side is broadcast
    after a size check; past the bound, the shuffle join (with adaptive skew
    handling for hot codes) takes over.
    """
    right = broadcast_if_small(code_side(codes), max_broadcast_rows)
    joined = incidents.join(right, incidents["ucr_code"] == right["apd_code"], "left")
    return joined.select(*[incidents[c] for c in incidents.columns], *[right[c] for c in ENRICHED_CODE_COLUMNS])


def newest_first(df: DataFrame, column: str = "rep_date_time", tie_breakers: tuple[str, ...] = ("incident_report_number",)) -> DataFrame:
    """Global sort, newest first with NULLs last.

    Tie breakers spread equal timestamps (NULL included) over the range
    partitions, so a timestamp shared by many rows does not end in one task.
    """
    return df.orderBy(F.desc_nulls_last(column), *[F.asc_nulls_last(t) for t in tie_breakers])


def top_newest(df: DataFrame, n: int = 1000, column: str = "rep_date_time", key: str = "incident_report_number") -> DataFrame:
    """The first ``n`` rows newest first, ties by ascending key; a per-partition top-k."""
    return df.orderBy(F.desc_nulls_last(column), F.asc_nulls_last(key)).limit(n)


def preview(df: DataFrame, n: int = 1000) -> DataFrame:
    """Any ``n`` rows; stops reading once it has them. Not a top-k."""
    return df.limit(n)
