"""Exact nearest-neighbour search on a sphere, without a cross join.

Locations are mapped to 3D points and indexed in an octree. At the first level where a point is
alone in its cell, a sibling cell holds another point, and the distance to that point bounds the
search radius. The point is then compared only with the few cells within that radius. Cell size
therefore adapts to the local density: small in dense areas, large in sparse ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.ranking import top_per_key

# Cells at this level are micrometres wide. Locations in the same cell count as co-located.
_FINEST_LEVEL = 42
# Chord distances are rounded to this many decimals, so floating-point error can't break a tie.
_CHORD_DECIMALS = 12

_AXES = ["x", "y", "z"]
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]


def _cell_index(coordinate: str, level: str | int) -> str:
    """Return SQL for a coordinate's cell index. At level 0, one cell holds the whole sphere."""
    return f"floor(({coordinate} + 1) * pow(2, {level} - 2))"


def _chord_distance(left: str, right: str) -> Column:
    """Return the chord distance between two sites, which sorts like the great-circle distance."""
    lat_term, lon_term = (
        f"pow(sin(radians({right}.{angle} - {left}.{angle}) / 2), 2)"
        for angle in ("latitude", "longitude")
    )
    lon_scale = f"cos(radians({left}.latitude)) * cos(radians({right}.latitude))"
    return F.expr(
        f"round(2 * sqrt(abs({lat_term} + {lon_scale} * {lon_term})), {_CHORD_DECIMALS})"
    )


def _search_cells(cells: DataFrame) -> DataFrame:
    """For each site, return cells at one level that are guaranteed to cover its nearest site."""
    occupied_cells = cells.groupBy("level", *_CELL_COLUMNS).agg(
        F.expr("count(*) AS sites"), F.expr("min(site) AS site")
    )
    parent_cell = [F.shiftright(name, 1) for name in _CELL_COLUMNS]
    sibling_window = Window.partitionBy("level", *parent_cell).orderBy(*_CELL_COLUMNS)
    sibling = F.coalesce(
        F.lag("site").over(sibling_window), F.lead("site").over(sibling_window)
    )
    search_radii = (
        occupied_cells.withColumn("sibling", sibling)
        .filter("sites = 1 AND sibling IS NOT NULL")
        .select(
            "site",
            F.expr("level - 1 AS level"),
            (_chord_distance("site", "sibling") + 2 * 10.0**-_CHORD_DECIMALS).alias(
                "radius"
            ),
        )
    )
    index_ranges = [
        f"sequence({_cell_index(f'site.{axis} - radius', 'level')},"
        f" {_cell_index(f'site.{axis} + radius', 'level')})"
        for axis in _AXES
    ]
    bbox = f"array(struct({', '.join(_CELL_COLUMNS)}))"
    for name, index_range in zip(_CELL_COLUMNS, index_ranges):
        bbox = f"flatten(transform({index_range}, {name} -> {bbox}))"
    return search_radii.selectExpr(
        "site", "level", f"inline({bbox}) AS ({', '.join(_CELL_COLUMNS)})"
    )


def find_nearest_neighbours(locations: DataFrame) -> DataFrame:
    """Return each `location` with its nearest `neighbour`, breaking ties by ascending name.

    `locations` has one row per `location`, with `latitude` and `longitude` in degrees. If there
    is only one location, its neighbour is null.
    """
    points = locations.selectExpr(
        "location",
        "latitude",
        "longitude",
        "cos(radians(latitude)) * cos(radians(longitude)) AS x",
        "cos(radians(latitude)) * sin(radians(longitude)) AS y",
        "sin(radians(latitude)) AS z",
    )
    finest_cell = ", ".join(_cell_index(axis, _FINEST_LEVEL) for axis in _AXES)
    points = points.selectExpr("*", f"concat_ws('/', {finest_cell}) AS spot")

    # Among co-located points, only the first two by name can be chosen as a neighbour.
    sites = (
        top_per_key(points, ["spot"], ["location"], 2)
        .groupBy("spot")
        .agg(
            F.expr("min(struct(location, spot, latitude, longitude, x, y, z)) AS site"),
            F.expr("max(if(rank = 2, location, NULL)) AS runner_up"),
        )
    )
    cells = sites.selectExpr(
        "site", f"explode(sequence(0, {_FINEST_LEVEL})) AS level"
    ).selectExpr(
        "*",
        *(f"{_cell_index(f'site.{axis}', 'level')} AS cell_{axis}" for axis in _AXES),
    )
    candidate = F.struct(
        _chord_distance("site", "other").alias("chord"), "other.location"
    )
    nearest_sites = (
        _search_cells(cells)
        .join(
            cells.withColumnRenamed("site", "other").hint("merge"),
            ["level", *_CELL_COLUMNS],
        )
        .filter("site.spot != other.spot")
        .groupBy("site.spot")
        .agg(F.min(candidate).alias("elsewhere"))
    )
    colocated_name = "if(location = site.location, runner_up, site.location)"
    colocated = f"if(runner_up IS NULL, NULL, struct(0D AS chord, {colocated_name} AS location))"
    return points.join(sites.join(nearest_sites, "spot", "left"), "spot").selectExpr(
        "location", f"least(elsewhere, {colocated}).location AS neighbour"
    )
