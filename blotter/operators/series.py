"""Possible crime series: incidents of one offense code linked by nearness in space and time.

Incidents are put into cells so small that any two incidents of one cell and code
are near enough to be linked. A cell therefore is one node of the graph, however
many incidents it holds. Between neighbouring cells only places are compared,
each with its first and last time: how many there are depends on the city, not
on the number of incidents.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.graph import connected_components
from blotter.sources.inputs import ensure_checkpoint_dir

DAY_MICROS = 86_400_000_000
CELL = ("ucr_code", "cx", "cy", "ct")


def whole_steps(value: Column, width: int) -> Column:
    """How many whole ``width`` fit below ``value``; exact, also below zero."""
    return ((value - F.pmod(value, F.lit(width))) / width).cast("long")


def crime_series(current: DataFrame, max_feet: int = 1000, max_days: int = 14) -> DataFrame:
    """Incidents in series of two or more, with the series' smallest report number and its size.

    Two incidents are linked when their codes are equal, they lie at most
    ``max_feet`` apart and happened at most ``max_days`` apart. A series holds
    all incidents connected by links. Incidents without a code, a time or a
    place have no links.
    """
    ensure_checkpoint_dir(current.sparkSession)
    side, limit = isqrt(max_feet**2 // 2) + 1, max_days * DAY_MICROS
    span, reach = limit + 1, (max_feet - 1) // side + 1 if max_feet else 0
    x, y, t = F.col("x_coordinate").cast("long"), F.col("y_coordinate").cast("long"), F.unix_micros("occ_date_time")
    incidents = current.select(
        "incident_report_number", "ucr_code", x.alias("x"), y.alias("y"), t.alias("t"),
        whole_steps(x, side).alias("cx"), whole_steps(y, side).alias("cy"), whole_steps(t, span).alias("ct"),
    ).dropna().checkpoint()
    places = incidents.groupBy(*CELL, "x", "y").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.min("incident_report_number").alias("report"), F.count("*").alias("n")).checkpoint()
    # A cell is named by its smallest report number.
    cells = places.groupBy(*CELL).agg(F.min("report").alias("cell"), F.sum("n").alias("n")).checkpoint()

    # Of two neighbouring cells, one looks at the other: the earlier one, or of the same time the one further left or below.
    steps = [(dx, dy, dt) for dt in (0, 1) for dx in range(-reach, reach + 1) for dy in range(-reach, reach + 1) if dt or (dx, dy) > (0, 0)]
    around = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dt).alias("dt")) for dx, dy, dt in steps])

    def gap(at: str, cell: str, step: Column) -> Column:
        """How far a place is from the cells ``step`` away, at least."""
        return F.greatest((F.col(cell) + step) * side - F.col(at), F.col(at) - (F.col(cell) + step + 1) * side + 1, F.lit(0))

    def may_link(step: Column) -> Column:
        near = gap("x", "cx", step["dx"]) ** 2 + gap("y", "cy", step["dy"]) ** 2 <= max_feet**2
        return near & ((step["dt"] == 0) | ((F.col("ct") + 1) * span - F.col("last") <= limit))

    named = places.join(cells.drop("n"), [*CELL])
    looking = named.select("*", F.explode(around).alias("step")).where(may_link(F.col("step"))).select(
        "ucr_code", (F.col("cx") + F.col("step.dx")).alias("cx"), (F.col("cy") + F.col("step.dy")).alias("cy"), (F.col("ct") + F.col("step.dt")).alias("ct"),
        F.col("x").alias("x1"), F.col("y").alias("y1"), F.col("last").alias("last1"), F.col("cell").alias("cell1"))
    linked = ((F.col("x") - F.col("x1")) ** 2 + (F.col("y") - F.col("y1")) ** 2 <= max_feet**2) & (F.col("first") - F.col("last1") <= limit)
    # Far more places look around than there are: only the latter are kept in memory, and neither side is sorted.
    links = looking.join(named.hint("shuffle_hash"), [*CELL]).where(linked).select("cell1", "cell").distinct()

    # Components take the smallest cell name, which is the smallest report number.
    joined = connected_components(links)
    series = cells.join(joined, cells["cell"] == joined["id"], "left").select(*CELL, "n", F.coalesce("component", "cell").alias("series_id"))
    sizes = series.groupBy("series_id").agg(F.sum("n").alias("series_incidents")).where("series_incidents > 1")
    members = series.drop("n").join(sizes, "series_id")
    return incidents.join(members, [*CELL]).select("incident_report_number", "ucr_code", "series_id", "series_incidents")
