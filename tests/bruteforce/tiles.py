"""Expected rows for the tile queries."""

from collections import namedtuple
from statistics import fmean

from tests.bruteforce.land import group_by
from tests.bruteforce.plane import (
    covered_area,
    point_to_tile_pixel,
    point_to_tile,
    tile_to_polygon,
)

TileFeature = namedtuple("TileFeature", "tile name has_osm weight x y points")


def weighted_mean_position(features):
    weights = [f.weight for f in features]
    return fmean([f.x for f in features], weights), fmean(
        [f.y for f in features], weights
    )


def build_tile_pyramid(rows):
    """Return features by tile, aggregating per-cell rows one level at a time from zoom 12 to 4."""

    def get_parent_bin(feature):
        zoom, col, row = feature.tile
        parent = zoom - 1, col // 2, row // 2
        return parent, point_to_tile_pixel(feature.x, feature.y, *parent, 1024)

    level = [
        TileFeature(
            (12, *cell),
            f"{source}/{f.id}",
            source == "both",
            1,
            *f.shape.centroid,
            f.shape.points,
        )
        for cell, source, f in rows
    ]
    features = list(level)
    for _ in range(8):
        bins, level = group_by((f for f in level if f.has_osm), get_parent_bin), []
        for (tile, (bin_x, bin_y)), bin_features in bins.items():
            mean = weighted_mean_position(bin_features)
            weight = sum(f.weight for f in bin_features)
            level.append(
                TileFeature(tile, f"{bin_x}/{bin_y}", True, weight, *mean, [mean])
            )
        features += level
    return group_by(features, lambda f: f.tile)


def matched_weight(features):
    return sum(f.weight for f in features if f.has_osm)


def binned_centroids(features):
    for zoom in range(4, 12):

        def get_bin_key(point):
            tile = point_to_tile(*point, zoom)
            # Clamp the bin index so a centroid on the far edge of the world stays in its tile.
            return (
                zoom,
                *tile,
                *(min(n, 1023) for n in point_to_tile_pixel(*point, zoom, *tile, 1024)),
            )

        for key, points in group_by(
            (f.shape.centroid for f in features), get_bin_key
        ).items():
            yield key, (len(points), *map(fmean, zip(*points)))


def tile_bins(dataset):
    for (col, row), source, f in dataset.diff.rows:
        for zoom in range(4, 12) if source == "both" else ():
            tile = col // 2 ** (12 - zoom), row // 2 ** (12 - zoom)
            yield zoom, col, row, f.id, *tile, *point_to_tile_pixel(
                *f.shape.centroid, zoom, *tile, 1024
            )


def tile_weighted_centroids(dataset):
    for zoom in range(4, 13):
        tiles = group_by(
            dataset.diff.distinct_rows,
            lambda row: (*point_to_tile(*row[1].shape.centroid, zoom), row[0]),
        )
        for key, rows in tiles.items():
            axes = list(zip(*(f.shape.centroid for _, f in rows)))
            areas = [f.shape.area for _, f in rows]
            weighted_centroid = [
                fmean(axis, areas) if sum(areas) else None for axis in axes
            ]
            yield zoom, *key, len(rows), *map(fmean, axes), sum(
                areas
            ), *weighted_centroid


def pyramid_by_centroid(dataset):
    for source, rows in group_by(
        dataset.diff.distinct_rows, lambda row: row[0]
    ).items():
        yield from (
            (*key, source, *bin_stats)
            for key, bin_stats in binned_centroids([f for _, f in rows])
        )


def pack_tiles(dataset):
    for tile, features in build_tile_pyramid(dataset.diff.rows).items():
        px, py = zip(
            *(point_to_tile_pixel(*p, *tile, 4096) for f in features for p in f.points)
        )
        counts = (
            len(features),
            sum(f.has_osm for f in features),
            matched_weight(features) if tile[0] < 12 else None,
        )
        yield *tile, "msft_buildings", *counts, len(px), min(px), min(py), max(px), max(
            py
        ), sum(px), sum(py)


def compare_tile_sets(dataset):
    old = build_tile_pyramid(dataset.archived_diff.rows)
    new = build_tile_pyramid(dataset.diff.rows)
    for tile in {*old, *new}:
        counts = len(old[tile]), len(new[tile])
        weights = matched_weight(old[tile]), matched_weight(new[tile])
        totals_match = counts[0] == counts[1] and weights[0] == weights[1]
        status = (
            "added"
            if not old[tile]
            else (
                "removed"
                if not new[tile]
                else "same_counts" if totals_match else "changed"
            )
        )
        yield *tile, status, *counts, *weights


def clip_to_tiles(dataset):
    for source, f in dataset.diff.distinct_rows:
        for cell in f.shape.cells:
            if (
                area := covered_area([f.shape, tile_to_polygon(12, *cell)], 2)
            ) >= 0.0001:
                yield source, f.id, *cell, area, area / f.shape.area


def coalesce_tile_features(dataset):
    def get_group_key(row):
        cell, source, f = row
        kind = {"Point": "point", "LineString": "line"}.get(f.shape.gtype, "area")
        return *cell, source, f.name, f.building_type, kind

    for key, rows in group_by(dataset.diff.rows, get_group_key).items():
        shapes = [f.shape for *_, f in rows]
        yield *key, len(rows), sum(len(s.polygons) for s in shapes), sum(
            len(s.points) for s in shapes
        )


def hilbert_index(col, row, zoom):
    if zoom == 0:
        return 0
    half = 2 ** (zoom - 1)
    quadrant = [(0, 0), (0, 1), (1, 1), (1, 0)].index((col // half, row // half))
    col, row = col % half, row % half
    local_coords = {0: (row, col), 3: (half - 1 - row, half - 1 - col)}.get(
        quadrant, (col, row)
    )
    return quadrant * half * half + hilbert_index(*local_coords, zoom - 1)


def hilbert_ordered_output(dataset):
    rows = dataset.diff.distinct_rows
    sorted_rows = sorted(
        (hilbert_index(*point_to_tile(*f.shape.centroid, 20), 20), source, f.id)
        for source, f in rows
    )
    return [
        (source, feature_id, index, seq)
        for seq, (index, source, feature_id) in enumerate(sorted_rows, 1)
    ]
