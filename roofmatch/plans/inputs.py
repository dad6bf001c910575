"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from roofmatch.operators.comparison import Comparison
from roofmatch.operators.features import stage_features, build_valid_features
from roofmatch.session import run_together
from roofmatch.sources.archives import unpack_files
from roofmatch.sources.footprints import parse_footprint_outlines
from roofmatch.sources.tables import read_table, repartition_if_needed
from roofmatch.sources.ways import assemble_building_outlines


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of the current footprint files."""
    return repartition_if_needed(
        read_table(spark, data_dir, "footprint_lines"), "line_id"
    )


def load_archived_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Unpack the downloaded footprint files and return their lines."""
    return unpack_files(read_table(spark, data_dir, "footprint_archives"), strict)


def releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of later footprint releases."""
    return read_table(spark, data_dir, "footprint_updates")


def elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the map snapshot."""
    return read_table(spark, data_dir, "map_elements")


def edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the map's change feed."""
    return read_table(spark, data_dir, "map_changes")


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the regions for which footprint files are published."""
    return read_table(spark, data_dir, "source_regions")


def load_detected_outlines(
    spark: SparkSession, data_dir: str, *line_columns: str
) -> DataFrame:
    """Load the current footprint outlines, passing through ``line_columns`` from the input."""
    return parse_footprint_outlines(
        lines(spark, data_dir).select("line_id", "line", *line_columns)
    )


def load_mapped_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the building outlines from the map snapshot."""
    return assemble_building_outlines(elements(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features of both sources without staging, for queries that read them only once."""
    return build_valid_features(
        load_detected_outlines(spark, data_dir).unionByName(
            load_mapped_outlines(spark, data_dir)
        )
    )


def comparison(spark: SparkSession, data_dir: str, *line_columns: str) -> Comparison:
    """Compare the current footprints with the map snapshot, passing through ``line_columns``."""
    loaders = [
        lambda: stage_features(load_detected_outlines(spark, data_dir, *line_columns)),
        lambda: stage_features(load_mapped_outlines(spark, data_dir)),
    ]
    return Comparison(*run_together(spark, loaders))


def load_old_and_new_comparisons(
    spark: SparkSession, data_dir: str
) -> tuple[Comparison, Comparison]:
    """Compare both the archived and the current footprints with the same map snapshot."""
    archived = parse_footprint_outlines(
        load_archived_lines(spark, data_dir).select("line_id", "line")
    )
    old_footprints, new_comparison = run_together(
        spark, [lambda: stage_features(archived), lambda: comparison(spark, data_dir)]
    )
    return Comparison(old_footprints, new_comparison.buildings), new_comparison
