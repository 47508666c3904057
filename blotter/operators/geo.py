"""Places of incidents: hot spots, k-means centres, and positions for incidents that lack one."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.convert import to_float
from blotter.operators.graph import connected_components
from blotter.operators.history import KEY, typed_key
from blotter.operators.reports import geo_grid_counts, scalar
from blotter.sources.inputs import ensure_checkpoint_dir

NEIGHBOUR_STEPS = (-1, 0, 1)


def hot_cells(cells: DataFrame, factor: float = 1.5) -> DataFrame:
    """Occupied cells with at least ``factor`` times the mean incidents per occupied cell."""
    ensure_checkpoint_dir(cells.sparkSession)
    fixed = cells.checkpoint(eager=True)
    mean = scalar(fixed, F.avg("incidents"))
    if mean is None:
        return fixed.limit(0)
    return fixed.where(F.col("incidents") >= F.lit(factor * mean))


def connected_regions(cells: DataFrame) -> DataFrame:
    """Label each cell with the smallest (cell_lat, cell_lon) of its connected region.

    Cells touching in any of the eight directions are connected.
    """
    own = F.struct("cell_lat", "cell_lon")
    steps = F.array(*[F.struct(F.lit(a).alias("da"), F.lit(b).alias("db")) for a in NEIGHBOUR_STEPS for b in NEIGHBOUR_STEPS if (a, b) > (0, 0)])
    near = cells.select(own.alias("a"), F.explode(steps).alias("s")).select("a", F.struct(
        (F.col("a.cell_lat") + F.col("s.da")).alias("cell_lat"), (F.col("a.cell_lon") + F.col("s.db")).alias("cell_lon")).alias("b"))
    regions = connected_components(near.join(cells.select(own.alias("b")), "b").select("a", "b"))
    return cells.join(regions, own == F.col("id"), "left").select("cell_lat", "cell_lon", F.coalesce("component", own).alias("label"))


def hotspot_regions(current: DataFrame, factor: float = 1.5) -> DataFrame:
    """Hot cells with their region: representative cell, cell count and incident total."""
    hot = hot_cells(geo_grid_counts(current), factor).select("cell_lat", "cell_lon", "incidents").checkpoint()
    labels = connected_regions(hot)
    labelled = hot.join(labels, ["cell_lat", "cell_lon"])
    regions = labelled.groupBy("label").agg(
        F.count("*").cast("int").alias("region_cells"), F.sum("incidents").cast("bigint").alias("region_incidents")
    )
    return labelled.join(regions, "label").select(
        "cell_lat", "cell_lon", "incidents",
        F.col("label.cell_lat").alias("region_lat"), F.col("label.cell_lon").alias("region_lon"),
        "region_cells", "region_incidents",
    )


def kmeans_hotspots(current: DataFrame, k: int = 12, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """k spatial hot-spot centres of incident coordinates, with their incident counts.

    Spark ML's k-means (k-means|| initialisation, distributed Lloyd
    iterations); only the k centres travel to the Spark driver.
    """
    points = current.select(
        F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon")
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    # The iterations read the points many times; a reliable checkpoint keeps
    # them from recomputing the current-incident aggregation each time.
    ensure_checkpoint_dir(current.sparkSession)
    points = points.checkpoint()
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(features)
    centres = current.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center_lat double, center_lon double",
    )
    counts = model.transform(features).groupBy("cluster").agg(F.count("*").alias("incidents"))
    return centres.join(counts, "cluster", "left").select(
        "cluster", "center_lat", "center_lon", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents")
    )


def repair_coordinates(raw: DataFrame) -> DataFrame:
    """A position for every current incident: its own, that of its nested location, or the mean of its address.

    Both halves come from one source. Means are taken over incidents that have a
    position of their own or a nested one.
    """
    values = {"own": (F.col("latitude"), F.col("longitude")), "nested": (F.col("location.latitude"), F.col("location.longitude"))}
    latest = F.max(F.struct("fetched_at", "run_id", "page_offset", "address", *[F.struct(a.alias("lat"), b.alias("lon")).alias(s) for s, (a, b) in values.items()]))
    current = typed_key(raw).groupBy(KEY).agg(latest.alias("v"))

    def point(source: str) -> Column:
        lat, lon = (to_float(F.col(f"v.{source}.{half}")).cast("double") for half in ("lat", "lon"))
        return F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("latitude"), lon.alias("longitude"), F.lit(source).alias("source")))

    found = current.select(KEY, F.col("v.address").alias("address"), F.coalesce(point("own"), point("nested")).alias("p"))
    means = found.where("address is not null and p is not null").groupBy("address").agg(
        F.struct(F.avg("p.latitude").alias("latitude"), F.avg("p.longitude").alias("longitude"), F.lit("address").alias("source")).alias("mean"))
    # Only incidents without a position look at the means.
    missing = found.where("p is null").join(means, "address", "left").select(KEY, F.col("mean").alias("p"))
    return found.where("p is not null").select(KEY, "p").unionByName(missing).select(KEY, "p.latitude", "p.longitude", "p.source")
