"""Choosing the best places of each group that keep a distance from one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sitewise.session import checkpoint_dir

EARTH_RADIUS_KM = 6371.0
AXES = ["_x", "_y", "_z"]


def _cells(at: list[Column], km: float) -> list[Column]:
    return [F.floor(c / km).cast("long").alias(f"{a}_cell") for c, a in zip(at, AXES)]


def choose_apart(places: DataFrame, group: str, order: Column, wanted: str, latitude: str = "latitude",
                 longitude: str = "longitude", km: float = 1.0) -> DataFrame:
    """The first ``wanted`` places of each group in ``order``, leaving out any less than ``km`` from one taken before.

    Adds ``choice``: 1, 2, ... in the order taken within the group.  ``order`` must
    tell places apart.  Places without a position or a group are never taken.

    Taking one place after the other would be one task per group.  Instead each
    round takes all places at once that no better undecided place is near to,
    and drops those near a taken one and those behind the last wanted place.
    Places lie on a grid of cubes of ``km``: only the best of a cube can be taken, so a
    round compares each place with the best of the 27 cubes around it, however many
    places crowd in one.
    """
    checkpoint_dir(places.sparkSession)
    lat, lon = (F.radians(F.col(c).cast("double")) for c in (latitude, longitude))
    at = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    reach = 2 * EARTH_RADIUS_KM * F.sin(F.lit(km / (2 * EARTH_RADIUS_KM)))  # straight line below the arc
    keys = [group, *[f"{a}_cell" for a in AXES]]
    located = places.withColumn("_order", order).withColumns({a: F.lit(EARTH_RADIUS_KM) * c for a, c in zip(AXES, at)})
    left = (located.dropna(subset=[group, *AXES]).where(F.col(wanted) > 0)
            .select(group, "_order", F.col(wanted).alias("_wanted"), *AXES, *_cells([F.col(a) for a in AXES], km))
            .checkpoint())
    best_first = Window.partitionBy(group).orderBy("_order")

    def near(some: DataFrame) -> DataFrame:
        """Undecided places less than ``km`` from one of ``some``, at most one of which lies in a cube."""
        steps = F.array(*[F.lit(k) for k in (-1, 0, 1)])
        around = some.select(group, F.col("_order").alias("_other"), *[F.col(a).alias(f"{a}_other") for a in AXES],
                             *[f"{a}_cell" for a in AXES])
        for a in AXES:
            around = around.withColumn("_step", F.explode(steps)).withColumn(f"{a}_cell", F.col(f"{a}_cell") + F.col("_step"))
        square = sum((F.pow(F.col(a) - F.col(f"{a}_other"), 2) for a in AXES), F.lit(0.0))
        return left.join(around.drop("_step"), keys).where(square < reach * reach)

    taken = None
    while not left.isEmpty():
        row = F.struct("_order", "_wanted", *AXES)
        best = left.groupBy(*keys).agg(F.min_by(row, "_order").alias("_best")).select(*keys, "_best.*")
        beaten = near(best).where("_order < _other").select(group, F.col("_other").alias("_order")).distinct()
        new = best.join(beaten, [group, "_order"], "left_anti")
        both = new if taken is None else taken.unionByName(new, allowMissingColumns=True)
        taken = (both.withColumn("choice", F.row_number().over(best_first))
                 .where("choice <= _wanted").checkpoint())
        last = taken.where("choice = _wanted").select(group, F.col("_order").alias("_last"))
        gone = near(new.join(taken.select(group, "_order"), [group, "_order"], "left_semi")).select(group, "_order").distinct()
        left = (left.join(gone, [group, "_order"], "left_anti").join(last, group, "left")
                .where("_last is null or _order < _last").drop("_last").checkpoint())
    chosen = left.select(group, "_order").withColumn("choice", F.lit(0)) if taken is None else taken
    return (located.join(chosen.select(group, "_order", "choice"), [group, "_order"])
            .drop("_order", *AXES).select(*places.columns, "choice"))
