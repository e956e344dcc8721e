"""Exact distance joins, implemented as equi-joins on a 3D Cartesian grid.

Probes need an ``origin`` column and items a ``place`` column, both built by
:func:`gigsheet.functions.geo.place`. Rows with a null location never match. Distances are
returned in ``distance_m``, in whole metres.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    getbit,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    rank,
    size,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from gigsheet.functions.geo import cartesian, whole_metres
from gigsheet.operators.grouping import top_k
from gigsheet.operators.joins import lookup, tiled_join
from gigsheet.sources.scratch import materialize

CELL_PLACES = 64
_AXES = ("_x", "_y", "_z")
_SUBDIVISION_FACTOR = 4
# Distances are rounded to whole metres, so a slightly farther location can still tie.
_TOLERANCE_M = 2


def _with_cartesian_coords(df: DataFrame, point_col: str) -> DataFrame:
    return df.filter(isnotnull(point_col)).withColumns(
        dict(zip(_AXES, cartesian(col(point_col))))
    )


def _cell(side: float) -> Column:
    return struct(*(floor(col(axis) / side).alias(axis) for axis in _AXES))


def _explode_neighbour_cells(probes: DataFrame, side: float) -> DataFrame:
    """Explode each probe into the eight cells that a sphere of diameter ``side`` can intersect."""
    corner = col("_corner")
    cell = struct(
        *(
            (floor(col(axis) / side - 0.5) + getbit(corner, lit(bit))).alias(axis)
            for bit, axis in enumerate(_AXES)
        )
    )
    exploded = _with_cartesian_coords(probes, "origin").withColumn(
        "_corner", explode(lit(list(range(8))))
    )
    return exploded.withColumn("_cell", cell).drop("_corner")


def _filter_by_distance(pairs: DataFrame, radius_m: int) -> DataFrame:
    with_distance = pairs.withColumn(
        "distance_m", whole_metres(col("origin"), col("place"))
    )
    return with_distance.filter(col("distance_m") <= radius_m).drop("_cell", *_AXES)


def join_within_radius(probes: DataFrame, items: DataFrame, radius_m: int) -> DataFrame:
    """Join each probe to every item at most ``radius_m`` away."""
    side = 2.0 * (radius_m + _TOLERANCE_M)
    indexed_items = (
        _with_cartesian_coords(items, "place")
        .withColumn("_cell", _cell(side))
        .drop(*_AXES)
    )
    return _filter_by_distance(
        tiled_join(_explode_neighbour_cells(probes, side), indexed_items, ["_cell"]),
        radius_m,
    )


def _compute_cell_sizes(locations: DataFrame, max_cell_size: float) -> list[float]:
    """Return decreasing cell sizes, down to the first at which no cell exceeds ``CELL_PLACES``."""
    cell_sizes = [max_cell_size]
    while cell_sizes[-1] > _SUBDIVISION_FACTOR * _TOLERANCE_M:
        cell_sizes.append(cell_sizes[-1] / _SUBDIVISION_FACTOR)
    cells = locations.select(
        posexplode(array(*map(_cell, cell_sizes))).alias("level", "cell")
    )
    dense_cells = (
        cells.groupBy("level", "cell").count().filter(col("count") > CELL_PLACES)
    )
    n_dense_levels = dense_cells.agg(zeroifnull(F.max("level") + 1)).first()[0]
    return cell_sizes[: n_dense_levels + 1]


def _refine_frontier(
    frontier: DataFrame,
    locations: DataFrame,
    side: float,
    probe_key: str,
    k: int,
    radius_m: int,
) -> DataFrame:
    """Replace each probe's cells with the subcells that may contain one of its nearest items."""
    subcells = locations.groupBy(
        _cell(side * _SUBDIVISION_FACTOR).alias("_cell"), _cell(side).alias("_part")
    ).agg(
        F.sum(size("items")).alias("_n_items"),
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("_low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("_high"),
    )
    bbox_min, bbox_max = col("_low"), col("_high")
    offsets = [
        (bbox_min[axis] - col(axis), col(axis) - bbox_max[axis]) for axis in _AXES
    ]
    min_distance = sqrt(
        sum(greatest(below, above, lit(0.0)) ** 2 for below, above in offsets)
    )
    max_distance = sqrt(sum(least(below, above) ** 2 for below, above in offsets))
    probe_window = Window.partitionBy(probe_key)
    has_k_items = F.sum("_n_items").over(probe_window.orderBy("_far")) >= k
    return (
        lookup(frontier, subcells, "_cell", "inner")
        .withColumns(
            {"_cell": col("_part"), "_near": min_distance, "_far": max_distance}
        )
        .filter(col("_near") <= radius_m + _TOLERANCE_M)
        .withColumn("_enough", when(has_k_items, col("_far")).otherwise(radius_m))
        .withColumn("_reach", F.min("_enough").over(probe_window) + _TOLERANCE_M)
        .filter(col("_near") <= col("_reach"))
        .select(*frontier.columns)
    )


def nearest(
    probes: DataFrame,
    items: DataFrame,
    probe_key: str,
    k: int,
    radius_m: int,
    ties: Sequence[str],
) -> DataFrame:
    """Return each probe's ``k`` nearest items within ``radius_m``, with a 1-based ``rank``.

    At each location only the first ``k`` items ordered by ``ties`` can qualify, so they are
    collected into one row. In dense areas, the search subdivides cells and prunes those beyond a
    distance already known to contain ``k`` items. This keeps the number of comparisons per probe
    about the same in dense and sparse areas.
    """
    payload_columns = [name for name in items.columns if name != "place"]
    top_items = top_k(items.filter(isnotnull("place")), ["place"], ties, k)
    locations = top_items.groupBy("place").agg(
        collect_list(struct(*payload_columns)).alias("items")
    )
    locations = materialize(_with_cartesian_coords(locations, "place"))

    cell_sizes = _compute_cell_sizes(locations, 2.0 * (radius_m + _TOLERANCE_M))
    frontier = _explode_neighbour_cells(probes, cell_sizes[0])
    for side in cell_sizes[1:]:
        frontier = _refine_frontier(frontier, locations, side, probe_key, k, radius_m)

    indexed_locations = locations.withColumn("_cell", _cell(cell_sizes[-1])).drop(
        *_AXES
    )
    location_rank = rank().over(Window.partitionBy(probe_key).orderBy("distance_m"))
    candidates = (
        _filter_by_distance(
            lookup(frontier, indexed_locations, "_cell", "inner"), radius_m
        )
        .withColumn("_place_rank", location_rank)
        .filter(col("_place_rank") <= k)
        .select(*probes.columns, "distance_m", inline("items"))
    )
    return top_k(candidates, [probe_key], ["distance_m", *ties], k)
