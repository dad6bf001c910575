"""Compare footprint files with a map extract and write the labelled buildings."""

import argparse
import logging
from collections.abc import Sequence

from roofmatch.jobs.diff import (
    FOOTPRINT_FILES_CONF_KEY,
    FORMATS,
    SOURCES,
    read_output,
    run_diff,
)
from roofmatch.jobs.retile import publish_tiled_geojson, tile_geojson
from roofmatch.session import build_session
from roofmatch.sinks.vector_tiles import publish_tiles
from roofmatch.storage.scratch import new_scratch_path

_CLI_FLAGS = {
    "--numbered-lines": "every footprint line starts with its id and a tab",
    "--dedupe": "write each building once, not once per cell",
    "--keep-unresolved": "also write buildings that touch a footprint but match none",
    "--strict": "fail on an unreadable file or on JSON that is no feature",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run ``run_diff`` from the command line, using its defaults for omitted options."""
    parser = argparse.ArgumentParser(
        "roofmatch", description=__doc__, argument_default=argparse.SUPPRESS
    )
    parser.add_argument("extract_path", help="the map extract, ending in .orc")
    parser.add_argument("output_path", help="the folder to overwrite")
    parser.add_argument(
        "--footprint-path",
        help=f"a .geojson or .zip file (default: {FOOTPRINT_FILES_CONF_KEY})",
    )
    parser.add_argument(
        "--num-partitions", type=int, help="shuffle partitions (default: 64)"
    )
    parser.add_argument(
        "--output-format", choices=FORMATS, help="default: S3, the tile pyramid"
    )
    parser.add_argument(
        "--source", choices=SOURCES, help="what to write (default: diff)"
    )
    for flag, help_text in _CLI_FLAGS.items():
        parser.add_argument(flag, action="store_true", help=help_text)
    parser.add_argument(
        "--publish-to", help="also publish the output there as vector tiles"
    )
    parser.add_argument(
        "--max-tile-bytes", type=int, help="thin published tiles to this size"
    )
    options = vars(parser.parse_args(argv))
    tiles_root = options.pop("publish_to", None)
    max_bytes = options.pop("max_tile_bytes", None)
    if tiles_root and options.get("output_format") == "Orc":
        parser.error("--publish-to needs the output format S3 or GeoJson")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("roofmatch").setLevel(logging.INFO)
    spark = build_session("roofmatch")
    run_diff(spark, **options)
    if tiles_root and options.get("output_format") == "GeoJson":
        table_path = new_scratch_path(spark, "tiles")
        tile_geojson(spark, options["output_path"], table_path)
        publish_tiled_geojson(spark, table_path, tiles_root, max_bytes)
    elif tiles_root:
        publish_tiles(read_output(spark, options["output_path"]), tiles_root, max_bytes)


if __name__ == "__main__":
    main()
