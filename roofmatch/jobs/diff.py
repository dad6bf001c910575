"""The main job: compare footprint files with a map extract and write labelled buildings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roofmatch.operators.comparison import Comparison
from roofmatch.operators.cover import explode_to_cells
from roofmatch.operators.features import stage_features
from roofmatch.session import derive_session, run_together
from roofmatch.sinks.flat import read_geojson, read_orc, write_geojson, write_orc
from roofmatch.sinks.tile_table import read_tile_table, write_tile_table
from roofmatch.sources import DETECTED, MAPPED
from roofmatch.sources.archives import (
    strip_url_query,
    read_footprint_files,
    parse_line_ids,
)
from roofmatch.sources.footprints import parse_footprint_outlines
from roofmatch.sources.ways import assemble_building_outlines, read_extract

# Spark config key for the comma-separated list of default footprint files.
FOOTPRINT_FILES_CONF_KEY = "spark.roofmatch.footprintFiles"

SOURCES = ("diff", DETECTED, MAPPED)
# Writer and reader for each output format. 'S3' is the conventional name for the tile pyramid.
FORMATS = {
    "S3": (write_tile_table, read_tile_table),
    "GeoJson": (write_geojson, read_geojson),
    "Orc": (write_orc, read_orc),
}


def run_diff(
    spark: SparkSession,
    extract_path: str,
    output_path: str,
    footprint_path: str | None = None,
    num_partitions: int = 64,
    output_format: str = "S3",
    source: str = "diff",
    *,
    footprint_files: Sequence[str] | None = None,
    numbered_lines: bool = False,
    dedupe: bool = False,
    keep_unresolved: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Validate the parameters, overwrite ``output_path`` and return the rows passed to the writer.

    Args:
        extract_path: the map extract, a file or directory whose name ends in '.orc'.
        footprint_path: a '.geojson' or '.zip' file. If omitted, the job reads ``footprint_files``,
            falling back to the files listed in ``FOOTPRINT_FILES_CONF_KEY``.
        num_partitions: the number of shuffle partitions for this run. Does not affect the result.
        output_format: one of ``FORMATS``.
        source: 'diff' for the comparison; 'bing' or 'osm' for one cleaned input, written once per
            cell as it is used in the comparison. The other input is then not read.
        numbered_lines: whether each footprint line starts with its id and a tab. Tile features then
            use these ids instead of generated ids that are only valid for one run.
        dedupe: label each feature across all cells and write it once (once per tile in a pyramid).
        keep_unresolved: also write, as 'osm', buildings that touch a footprint but match none.
        strict: fail on an unreadable file or non-feature JSON instead of skipping it.
    """
    _validate_suffix("extract_path", extract_path, ".orc")
    _validate_choice("output_format", output_format, list(FORMATS))
    _validate_choice("source", source, SOURCES)
    if num_partitions < 1:
        raise ValueError(f"num_partitions must be positive: {num_partitions}")
    if footprint_path is not None:
        _validate_suffix("footprint_path", footprint_path, ".geojson", ".zip")
        footprint_files = [footprint_path]
    elif footprint_files is None and source != MAPPED:
        footprint_files = _get_configured_files(spark)
    spark = derive_session(spark, {"spark.sql.shuffle.partitions": str(num_partitions)})

    def load_footprints() -> DataFrame:
        lines = read_footprint_files(spark, footprint_files, strict)
        lines = parse_line_ids(lines) if numbered_lines else lines
        return stage_features(parse_footprint_outlines(lines, strict))

    def load_buildings() -> DataFrame:
        return stage_features(
            assemble_building_outlines(read_extract(spark, extract_path))
        )

    if source == "diff":
        comparison = Comparison(*run_together(spark, [load_footprints, load_buildings]))
        output_df = (comparison.distinct_rows if dedupe else comparison.rows)(
            keep_unresolved
        )
    else:
        features = load_footprints() if source == DETECTED else load_buildings()
        output_df = features if dedupe else explode_to_cells(features)
    if dedupe and output_format == "S3":
        output_df = explode_to_cells(output_df)
    write, _ = FORMATS[output_format]
    write(output_df, output_path)
    return output_df


def read_output(
    spark: SparkSession, output_path: str, output_format: str = "S3"
) -> DataFrame:
    """Read the output written by ``run_diff``."""
    _, read = FORMATS[output_format]
    return read(spark, output_path)


def _get_configured_files(spark: SparkSession) -> list[str]:
    raw_paths = spark.conf.get(FOOTPRINT_FILES_CONF_KEY, "").split(",")
    if paths := [path.strip() for path in raw_paths if path.strip()]:
        return paths
    raise ValueError(f"give a footprint path or set {FOOTPRINT_FILES_CONF_KEY}")


def _validate_suffix(param_name: str, path: str, *suffixes: str) -> None:
    if not strip_url_query(path).rstrip("/").endswith(suffixes):
        raise ValueError(f"{param_name} must end in {' or '.join(suffixes)}: {path}")


def _validate_choice(param_name: str, value: str, choices: Sequence[str]) -> None:
    if value not in choices:
        raise ValueError(f"{param_name} must be one of {', '.join(choices)}: {value}")
