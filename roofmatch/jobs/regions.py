"""Jobs for the per-region comparison and the per-region map extracts it is based on."""

from pyspark.sql import DataFrame, SparkSession

from roofmatch.operators.comparison import Comparison
from roofmatch.operators.regions import assign_regions, build_region_extracts
from roofmatch.sinks.flat import as_output_rows, read_orc, write_orc
from roofmatch.sources.footprints import parse_footprint_outlines
from roofmatch.sources.ways import assemble_building_outlines
from roofmatch.storage.files import Location


def write_extracts(
    elements: DataFrame, regions: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite ``output_path`` with ORC extracts partitioned by ``region_id`` and read them back."""
    extracts = build_region_extracts(elements, regions)
    rebalanced_df = extracts.hint("rebalance", "region_id")
    rebalanced_df.write.orc(output_path, mode="overwrite", partitionBy="region_id")
    return elements.sparkSession.read.schema(extracts.schema).orc(output_path)


def diff_regions(
    lines: DataFrame, elements: DataFrame, regions: DataFrame, output_path: str
) -> None:
    """Compare each region's footprint lines with the buildings in its own extract, in one job.

    Footprints are only matched within their region. Each region is written to an ORC partition
    ``region_id=<id>``; partitions of regions not listed in ``regions`` are left unchanged.
    """
    footprints = parse_footprint_outlines(lines.join(regions, "region_id", "left_semi"))
    buildings = assign_regions(assemble_building_outlines(elements), regions)
    output_df = Comparison.of_outlines(
        footprints, buildings, scope=["region_id"]
    ).rows()

    existing_partitions = set(Location(lines.sparkSession, output_path).children())
    writer = as_output_rows(output_df, "region_id").hint("rebalance", "region_id").write
    writer.option("partitionOverwriteMode", "dynamic").orc(
        output_path, "overwrite", "region_id"
    )
    if existing_partitions:
        # Dynamic partition overwrite skips regions that no longer have rows, so clear them here.
        for region in regions.join(
            output_df, "region_id", "left_anti"
        ).toLocalIterator():
            if (
                partition_dir := f"region_id={region.region_id}"
            ) in existing_partitions:
                write_orc(output_df.limit(0), f"{output_path}/{partition_dir}")


def read_region_output(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the output written by ``diff_regions``, including ``region_id``."""
    return read_orc(spark, output_path, "region_id bigint")
