"""Expected summaries of the end-to-end job outputs."""

from collections import Counter

from tests.bruteforce.land import group_by
from tests.bruteforce.plane import point_to_tile_pixel
from tests.bruteforce.tiles import build_tile_pyramid, weighted_mean_position


def get_rows_for_source(dataset, source):
    """Return the (cell, source, feature) rows for the given source option."""
    if source == "diff":
        return dataset.diff.rows
    features = dataset.footprints if source == "bing" else dataset.map.buildings
    return [
        (cell, source, feature) for feature in features for cell in feature.shape.cells
    ]


def _describe_feature(source, feature):
    shape = feature.shape
    return source, feature.name, feature.building_type, shape.gtype, len(shape.points)


def describe_with_bboxes(rows):
    return [(*_describe_feature(source, f), *f.shape.box) for _, source, f in rows]


def describe_with_first_positions(rows):
    return [
        (*_describe_feature(source, f), *f.shape.points[0]) for _, source, f in rows
    ]


def tile_features(rows):
    for tile, features in build_tile_pyramid(rows).items():
        yield from ((*tile, f.name, f.has_osm, f.weight, f.x, f.y) for f in features)


def tile_centres(rows):
    for tile, features in build_tile_pyramid(rows).items():
        yield *tile, len(features), sum(
            f.weight for f in features
        ), *weighted_mean_position(features)


def cell_totals(rows):
    for cell, cell_rows in group_by(rows, lambda row: row[0]).items():
        counts = Counter(source for _, source, _ in cell_rows)
        yield *cell, counts["bing"], counts["osm"], counts["both"]


def thinned_tiles(rows, max_zoom=14):
    for zoom in range(max_zoom + 1):
        zoom_rows = (
            (tile, source, f) for _, source, f in rows for tile in f.shape.tiles(zoom)
        )
        for tile, tile_rows in group_by(zoom_rows, lambda row: row[0]).items():
            bins = {
                point_to_tile_pixel(*f.shape.centroid, zoom, *tile, 1024)
                for *_, f in tile_rows
            }
            n_both = sum(source == "both" for _, source, _ in tile_rows)
            yield zoom, *tile, len(tile_rows), n_both, len(
                tile_rows if zoom == max_zoom else bins
            )
