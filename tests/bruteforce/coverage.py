"""Expected rows for the coverage reports."""

import math
from collections import Counter

from tests.bruteforce.land import group_by
from tests.bruteforce.plane import point_to_tile


def region_coverage(dataset):
    by_region = group_by(dataset.footprints, lambda f: f.row["region_id"])
    for region in dataset.table("source_regions"):
        footprints = by_region[region["region_id"]]
        matched = [f for f in footprints if dataset.diff.matched_buildings(f)]
        n_unmapped = sum(not dataset.diff.pairs_of[f] for f in footprints)
        total_area = sum(f.shape.area for f in footprints)
        yield (
            region["region_id"],
            region["region_name"],
            len(footprints),
            len(matched),
            len(footprints) - len(matched) - n_unmapped,
            n_unmapped,
            len(matched) / len(footprints) if footprints else None,
            sum(f.shape.area for f in matched) / total_area if total_area else None,
        )


def coverage_by_zoom(dataset):
    reported_features = [
        f for f in dataset.diff.features if dataset.diff.label(f) != "covered"
    ]
    for zoom in range(13):
        for tile, features in group_by(
            reported_features, lambda f: point_to_tile(*f.shape.centroid, zoom)
        ).items():
            label_counts = Counter(map(dataset.diff.label, features))
            counts = (
                label_counts[label] for label in ("bing", "osm", "both", "unresolved")
            )
            yield zoom, *tile, *counts, label_counts["both"] / len(features)


def top_gap_cells(dataset):
    for region_id, unmapped in group_by(
        dataset.diff.unmapped, lambda f: f.row["region_id"]
    ).items():
        cells = group_by(unmapped, lambda f: point_to_tile(*f.shape.centroid, 12))
        for rank, cell in enumerate(
            sorted(cells, key=lambda c: (-len(cells[c]), c))[:10], 1
        ):
            yield region_id, rank, *cell, len(cells[cell]), sum(
                f.shape.area for f in cells[cell]
            )


def match_rate_by_type(dataset):
    def get_group_key(building):
        return building.building_type, int(math.log2(max(building.shape.area, 1)))

    for key, buildings in group_by(dataset.map.buildings, get_group_key).items():
        counts = Counter(map(dataset.diff.label, buildings))
        yield *key, len(buildings), counts["both"], counts["osm"], counts[
            "unresolved"
        ], counts["both"] / len(buildings)


def match_rate_by_contributor(dataset):
    labels = {b.id: dataset.diff.label(b) for b in dataset.map.buildings}
    for uid, rows in group_by(dataset.map.rows, lambda row: row["uid"]).items():
        building_way_ids = [
            row["id"]
            for row in rows
            if row["type"] == "way" and row["id"] in dataset.map.verdicts
        ]
        valid_labels = [
            labels[way_id] for way_id in building_way_ids if way_id in labels
        ]
        n_matched = valid_labels.count("both")
        yield uid, len(rows), len(building_way_ids) - len(valid_labels), len(
            valid_labels
        ), n_matched, (n_matched / len(valid_labels) if valid_labels else None)


def area_threshold_sweep(dataset):
    candidates = [
        (key in dataset.diff.holders, max(pair.ratio for pair in pairs))
        for key, pairs in dataset.diff.pairs_at.items()
        if key[1].source == "osm"
    ]
    for percent in range(5, 100, 5):
        counts = Counter(
            (is_centroid_match, ratio > percent / 100)
            for is_centroid_match, ratio in candidates
        )
        n_by_centroid = counts[True, True] + counts[True, False]
        n_by_area = counts[True, True] + counts[False, True]
        yield percent, n_by_centroid, counts[False, True], counts[
            False, False
        ], n_by_area
