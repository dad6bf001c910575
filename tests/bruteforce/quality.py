"""Expected rows for the data quality queries."""

import math
from collections import Counter
from dataclasses import replace
from statistics import fmean, median

import numpy as np

from tests.bruteforce.land import Diff, group_by, find_nearby_pairs
from tests.bruteforce.plane import (
    find_connected_components,
    covered_area,
    point_to_tile,
)


def cell_border_conflicts(dataset):
    for f in dataset.diff.features:
        if len(f.shape.cells) > 1:
            outcomes = Counter(dataset.diff.outcome(cell, f) for cell in f.shape.cells)
            counts = (
                outcomes["centroid"] + outcomes["area"],
                outcomes["alone"],
                outcomes["covered"] + outcomes["unresolved"],
            )
            yield f.source, f.id, len(f.shape.cells), *counts, sum(
                map(bool, counts)
            ) >= 2


def merged_and_split_buildings(dataset):
    pairs = [
        (p.footprint, p.building)
        for p in dataset.diff.matches
        if dataset.copies[p.footprint][0] == p.footprint.id
    ]
    for kind, key_idx, other_idx in (("merged", 0, 1), ("split", 1, 0)):
        for feature, group in group_by(pairs, lambda pair: pair[key_idx]).items():
            if len(group) > 1:
                matched_area = sum(pair[other_idx].shape.area for pair in group)
                area = feature.shape.area
                ids = sorted(pair[other_idx].id for pair in group)
                yield kind, feature.id, len(group), ids, (
                    matched_area / area if area else None
                )


def overlap_clusters(dataset):
    for cluster in find_connected_components(
        (p.footprint, p.building) for p in dataset.diff.pairs
    ):
        footprint_ids = [f.id for f in cluster if f.source == "bing"]
        counts = len(footprint_ids), len(cluster) - len(footprint_ids)
        cardinality = "_to_".join("one" if n == 1 else "many" for n in counts)
        summary = (min(footprint_ids), *counts, cardinality)
        yield from ((f.source, f.id, *summary) for f in cluster)


def same_source_overlaps(dataset):
    for features in (dataset.footprints, dataset.map.buildings):
        for a, b in find_nearby_pairs(features, features):
            if (
                a.id < b.id
                and (overlap := covered_area([a.shape, b.shape], 2)) >= 0.0001
            ):
                overlap_ratio = overlap / min(a.shape.area, b.shape.area)
                yield a.source, a.id, b.id, overlap, overlap_ratio, overlap_ratio > 0.75


def nearest_mapped_building(dataset):
    candidates = group_by(
        find_nearby_pairs(dataset.diff.unmapped, dataset.map.buildings, 50),
        lambda pair: pair[0],
    )
    for f in dataset.diff.unmapped:
        distances = {
            b.id: distance
            for _, b in candidates[f]
            if (distance := f.shape.distance(b.shape)) <= 50
        }
        min_distance = min(distances.values(), default=None)
        nearest_id = min(
            (i for i in distances if distances[i] <= min_distance + 0.001), default=None
        )
        yield f.id, nearest_id, min_distance, len(distances)


def imagery_offsets(dataset):
    match_counts = Counter(
        feature for p in dataset.diff.matches for feature in (p.footprint, p.building)
    )
    one_to_one = [
        p
        for p in dataset.diff.matches
        if match_counts[p.footprint] == match_counts[p.building] == 1
    ]
    for cell, pairs in group_by(
        one_to_one, lambda p: point_to_tile(*p.building.shape.centroid, 12)
    ).items():
        dx, dy = (
            [
                p.footprint.shape.centroid[i] - p.building.shape.centroid[i]
                for p in pairs
            ]
            for i in (0, 1)
        )
        yield *cell, len(pairs), median(dx), median(dy), median(map(math.hypot, dx, dy))


def align_imagery(dataset):
    buildings = sorted(dataset.map.buildings, key=lambda b: b.id)
    targets = np.array(
        [complex(*b.shape.centroid) for b in buildings] + [complex(math.inf)]
    )
    for cell, footprints in group_by(
        dataset.footprints, lambda f: point_to_tile(*f.shape.centroid, 12)
    ).items():
        points = [complex(*f.shape.centroid) for f in footprints]
        candidates_per_point = [
            np.append(targets[abs(targets - point) < 100], math.inf) for point in points
        ]
        shift = 0j
        for _ in range(5):
            nearest_offsets = (
                candidates[abs(candidates - point - shift).argmin()] - point
                for point, candidates in zip(points, candidates_per_point)
            )
            inliers = [
                complex(offset)
                for offset in nearest_offsets
                if abs(offset - shift) <= 15
            ]
            shift = sum(inliers) / len(inliers) if inliers else shift
        residual = fmean(abs(offset - shift) for offset in inliers) if inliers else None
        residual = 0.0 if inliers and residual < 0.0001 else residual
        yield *cell, len(points), len(inliers), shift.real, shift.imag, residual


def match_gain_from_alignment(dataset):
    shifts = {
        (col, row): (dx, dy) for col, row, _, _, dx, dy, _ in align_imagery(dataset)
    }
    for cell, footprints in group_by(
        dataset.footprints, lambda f: point_to_tile(*f.shape.centroid, 12)
    ).items():
        shifted = [replace(f, shape=f.shape.shifted(*shifts[cell])) for f in footprints]
        aligned_diff = Diff(shifted, dataset.map.buildings)
        n_matched_before = sum(
            bool(dataset.diff.matched_buildings(f)) for f in footprints
        )
        n_matched_after = sum(bool(aligned_diff.matched_buildings(f)) for f in shifted)
        yield *cell, len(footprints), n_matched_before, n_matched_after


def rule_accuracy(dataset):
    review_labels = dataset.verdicts(
        "pair_reviews", ("line_id", "way_id"), "same_building"
    )
    for rule, pairs in group_by(dataset.diff.pairs, lambda pair: pair.rule).items():
        keys = ((pair.footprint.id, pair.building.id) for pair in pairs)
        labels = [review_labels[key] for key in keys if key in review_labels]
        yield rule, len(pairs), len(labels), fmean(labels) if labels else None


def vanished_buildings(dataset):
    for b in dataset.map.buildings:
        if dataset.archived_diff.label(b) == "both" and dataset.diff.label(b) == "osm":
            yield b.id, b.name, b.building_type, b.shape.area, *b.shape.centroid
