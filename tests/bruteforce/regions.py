"""Expected rows for the per-region queries."""

from collections import Counter

from tests.bruteforce.land import Diff
from tests.bruteforce.plane import project, point_to_tile
from tests.bruteforce.tiles import matched_weight, build_tile_pyramid


def cut_region_extracts(dataset):
    for region in dataset.table("source_regions"):
        extract = dataset.map.extract(region)
        n_nodes_outside = len(extract.nodes) - len(extract.nodes_inside(region))
        element_counts = len(extract.nodes), len(extract.ways), len(extract.relations)
        yield region["region_id"], *element_counts, n_nodes_outside


def diff_by_region(dataset):
    for region in dataset.table("source_regions"):
        footprints = [
            f for f in dataset.footprints if f.row["region_id"] == region["region_id"]
        ]
        counts = Counter(
            source
            for _, source, _ in Diff(
                footprints, dataset.map.extract(region).buildings
            ).rows
        )
        yield region["region_id"], region["region_name"], counts["bing"], counts[
            "osm"
        ], counts["both"]


def region_tile_sets(dataset):
    tiles = build_tile_pyramid(dataset.diff.rows)
    for region in dataset.table("source_regions"):
        for zoom in range(4, 13):
            west, north = point_to_tile(
                *project(region["west"], min(region["north"], 89)), zoom
            )
            east, south = point_to_tile(
                *project(region["east"], max(region["south"], -89)), zoom
            )
            region_tiles = [
                features
                for (z, c, r), features in tiles.items()
                if z == zoom and west <= c <= east and north <= r <= south
            ]
            yield region["region_id"], zoom, len(region_tiles), sum(
                map(len, region_tiles)
            ), sum(map(matched_weight, region_tiles))
