"""Survey coverage gaps: the distance from each grid square to its nearest recent survey."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vegloom.distributed.staging import run_concurrently, stage
from vegloom.functions.values import floor_div
from vegloom.operators.surveys import SQUARE_SIZE_M, plant_lists, survey_points

MAP_SQUARE_M = 1000

_SQUARE_KEY = ["square_x", "square_y"]
# Each level of the grid index splits a cell into 2 ** _BITS_PER_LEVEL parts along each axis.
_BITS_PER_LEVEL = 3
# Distance bounds are widened by this factor to allow for floating-point rounding error.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9


def build_survey_gap_map(
    observations: DataFrame, locations: DataFrame, since: int = 2020
) -> DataFrame:
    """Return one row per 1 km square in each 10 km square that has a located survey with taxa.

    ``n_surveys`` counts the square's surveys of any date. ``nearest_survey`` is the survey from the
    year ``since`` or later that is closest to the square's centre, with no distance limit, and
    ``distance_m`` is its distance. Ties are broken by the lowest survey number. Both columns are
    null if no survey is recent enough.
    """
    points_df = stage(
        plant_lists(observations)
        .join(survey_points(locations, MAP_SQUARE_M), "survey")
        .groupBy(*_SQUARE_KEY, "x", "y")
        .agg(
            F.count("*").alias("n_surveys"),
            F.min(F.when(F.year("date") >= since, F.col("survey"))).alias("name"),
        )
    )
    counts_df = stage(
        points_df.groupBy(_SQUARE_KEY).agg(F.sum("n_surveys").alias("n_surveys"))
    )
    squares_per_side = SQUARE_SIZE_M // MAP_SQUARE_M
    parent_coords = (
        floor_div(F.col(axis), squares_per_side).alias(axis) for axis in _SQUARE_KEY
    )
    squares_df = counts_df.select(*parent_coords).distinct()
    for axis in _SQUARE_KEY:
        start = (F.col(axis) * squares_per_side).cast("int")
        squares_df = squares_df.withColumn(
            axis, F.explode(F.sequence(start, start + (squares_per_side - 1)))
        )
    centres_df = squares_df.withColumns(
        {
            axis: F.col(f"square_{axis}").cast("long") * MAP_SQUARE_M
            + MAP_SQUARE_M // 2
            for axis in "xy"
        }
    )
    nearest_df = find_nearest_sites(centres_df, points_df.dropna(subset="name"))
    return (
        centres_df.join(nearest_df, ["x", "y"], "left")
        .join(counts_df, _SQUARE_KEY, "left")
        .fillna(0, "n_surveys")
        .select(
            *_SQUARE_KEY,
            "n_surveys",
            F.col("name").alias("nearest_survey"),
            "distance_m",
        )
    )


def find_nearest_sites(targets_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return ``(x, y, name, distance_m)`` for each target point and its nearest site.

    Ties are broken by the lowest name. Both inputs are indexed in a hierarchical grid, down to
    single points. At each level, site cells that cannot contain the nearest site of any point in a
    target cell are pruned. This avoids all-pairs comparisons in dense areas, and a distant site
    costs no more to find than a nearby one.
    """
    all_points_df = targets_df.select("x", "y").union(sites_df.select("x", "y"))
    min_coord, max_coord = all_points_df.agg(
        F.min(F.least("x", "y")), F.max(F.greatest("x", "y"))
    ).first()
    origin = min_coord or 0
    extent = (max_coord or 0) - (min_coord or 0)
    root_level = max(-(-extent.bit_length() // _BITS_PER_LEVEL), 1)
    target_cells_df, site_cells_df = run_concurrently(
        targets_df.sparkSession,
        lambda: _build_grid_index(targets_df, "target", origin, root_level),
        lambda: _build_grid_index(sites_df, "site", origin, root_level),
    )

    pairs_df = site_cells_df.where(F.col("level") == root_level).selectExpr(
        "site.cell AS a", "site.cell AS b"
    )
    upper_bound = F.min(_bounding_box_distance(farthest=True)).over(
        Window.partitionBy("target.cell")
    )
    for level in reversed(range(root_level)):
        child_pairs_df = (
            pairs_df.toDF("target_parent", "site_parent")
            .join(site_cells_df.where(F.col("level") == level), "site_parent")
            .join(target_cells_df.where(F.col("level") == level), "target_parent")
            .select("target", "site")
        )
        if level:
            bounded_df = child_pairs_df.withColumn(
                "limit", upper_bound * _ROUNDING_TOLERANCE_FACTOR
            )
            candidates_df = bounded_df.where(
                _bounding_box_distance(farthest=False) <= F.col("limit")
            )
            pairs_df = stage(
                candidates_df.selectExpr("target.cell AS a", "site.cell AS b")
            )

    dx, dy = (F.expr(f"decimal(site.min_{axis} - target.min_{axis})") for axis in "xy")
    named_pairs_df = child_pairs_df.withColumns(
        {axis: F.col(f"site.min_{axis}") for axis in "xy"}
    ).join(sites_df.select("x", "y", "name"), ["x", "y"])
    return (
        named_pairs_df.groupBy(
            *(F.col(f"target.min_{axis}").alias(axis) for axis in "xy")
        )
        .agg(
            F.min(F.struct((dx * dx + dy * dy).alias("squared"), "name")).alias(
                "nearest"
            )
        )
        .select("x", "y", "nearest.name", F.sqrt("nearest.squared").alias("distance_m"))
    )


def _build_grid_index(
    points_df: DataFrame, side: str, origin: int, root_level: int
) -> DataFrame:
    """Stage the non-empty cells at every ``level``, each with its parent cell and bounding box."""

    def get_cell_id(levels_up: int) -> Column:
        shift = f"(level + {levels_up}) * {_BITS_PER_LEVEL}"
        return F.struct(
            *(
                F.expr(f"shiftright({axis} - ({origin}L), {shift}) AS {axis}")
                for axis in "xy"
            )
        )

    bbox_aggs = {
        f"{func}_{axis}": F.expr(f"{func}({axis})")
        for func in ("min", "max")
        for axis in "xy"
    }
    return stage(
        points_df.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(root_level)))
        )
        .groupBy(
            "level",
            get_cell_id(0).alias("cell"),
            get_cell_id(1).alias(f"{side}_parent"),
        )
        .agg(*(expr.alias(name) for name, expr in bbox_aggs.items()))
        .select("level", f"{side}_parent", F.struct("cell", *bbox_aggs).alias(side))
        .sortWithinPartitions("level")
    )


def _bounding_box_distance(farthest: bool) -> Column:
    """Return the minimum or maximum distance between the ``target`` and ``site`` bounding boxes."""
    start, end = ("max", "min") if farthest else ("min", "max")

    def axis_distance(axis: str) -> Column:
        target_to_site = F.col(f"site.{start}_{axis}") - F.col(f"target.{end}_{axis}")
        site_to_target = F.col(f"target.{start}_{axis}") - F.col(f"site.{end}_{axis}")
        return F.greatest(target_to_site, site_to_target, F.lit(0))

    return F.hypot(axis_distance("x"), axis_distance("y"))
