"""Compare a sample of the footprints, building only the geometries the sample needs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from roofmatch.functions import grid, validity
from roofmatch.operators.comparison import Comparison
from roofmatch.operators.cover import explode_to_cells
from roofmatch.operators.features import stage_features
from roofmatch.operators.skew import with_group_rank
from roofmatch.operators.spatial_join import find_intersecting_bboxes
from roofmatch.session import run_together
from roofmatch.sources import ways
from roofmatch.sources.footprints import parse_footprint_outlines, parse_lines
from roofmatch.storage.key_ranges import KeyRanges
from roofmatch.storage.scratch import stage, stage_keys

# Bounding box padding in metres, as boxes and geometries are projected with different formulas.
_ROUNDING_TOLERANCE = 0.001


def build_sampled_comparison(
    lines: DataFrame, elements: DataFrame, one_in: int, at_least: int
) -> Comparison:
    """Compare a deterministic sample of each region's footprints with buildings they may intersect.

    Sampled footprints include their ``region_id`` and the region's footprint count as
    ``group_size``. Other footprints are only validated, and other buildings get only a bounding box.
    """
    jobs = partial(_sample_footprints, lines, one_in, at_least), partial(
        _compute_building_bboxes, elements
    )
    sample, bboxes = run_together(lines.sparkSession, jobs)
    candidate_ids = KeyRanges.of(
        find_intersecting_bboxes(explode_to_cells(sample), bboxes), "id"
    )
    return Comparison(
        sample, stage_features(ways.assemble_outlines_by_id(elements, candidate_ids))
    )


def _sample_footprints(lines: DataFrame, one_in: int, at_least: int) -> DataFrame:
    is_valid = col("lonlat").isNotNull() & validity.validation_error("lonlat").isNull()
    validated = stage(
        parse_lines(lines).select("region_id", "line_id", is_valid.alias("is_valid"))
    )
    hashed_ids = validated.filter("is_valid").selectExpr(
        "region_id", "line_id", "xxhash64(line_id) AS draw"
    )
    sampled_ids = with_group_rank(
        hashed_ids, ["region_id"], ["draw", "line_id"]
    ).filter(f"place <= greatest((group_size + {one_in - 1}) DIV {one_in}, {at_least})")
    sampled_lines = lines.join(
        stage_keys(sampled_ids.select("line_id", "group_size")), "line_id"
    )
    return stage_features(parse_footprint_outlines(sampled_lines))


def _compute_building_bboxes(elements: DataFrame) -> DataFrame:
    """Return the ``id`` and projected bounding box of each building way within latitude limits."""
    bounds = [(axis, bound) for bound in ("min", "max") for axis in "xy"]
    lonlat_bboxes = (
        ways.build_node_way_index(elements)
        .join(ways.get_node_positions(elements), "ref")
        .groupBy("id")
        .agg(*(expr(f"{bound}({axis}) AS {axis}{bound}") for axis, bound in bounds))
        .filter(f"greatest(ymax, -ymin) <= {grid.MAX_LATITUDE}D")
    )
    padding = {"min": -_ROUNDING_TOLERANCE, "max": _ROUNDING_TOLERANCE}
    bbox = {
        axis + bound: expr(grid.mercator_sql(axis, axis + bound)) + padding[bound]
        for axis, bound in bounds
    }
    return stage(lonlat_bboxes.withColumns(bbox))
