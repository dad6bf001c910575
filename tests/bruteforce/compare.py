"""Expected rows for the comparison and its intermediate steps."""

from tests.bruteforce.land import group_by


def _cell_feature_pairs(dataset):
    return [
        (cell, f)
        for f in dataset.footprints + dataset.map.buildings
        for cell in f.shape.cells
    ]


def diff_rows(dataset):
    return [
        (*cell, source, f.id, f.name, f.building_type)
        for cell, source, f in dataset.diff.rows
    ]


def diff_keep_unresolved(dataset):
    for cell, f in _cell_feature_pairs(dataset):
        outcome = dataset.diff.outcome(cell, f)
        if outcome != "covered":
            source = "both" if outcome in ("centroid", "area") else f.source
            yield *cell, source, f.id, outcome, f.name, f.building_type


def diff_dedup(dataset):
    return [
        (source, f.id, f.name, f.building_type, len(f.shape.cells))
        for source, f in dataset.diff.distinct_rows
    ]


def building_cells(dataset):
    return [
        (f.source, f.id, *cell, len(f.shape.cells))
        for cell, f in _cell_feature_pairs(dataset)
    ]


def cell_counts(dataset):
    for cell, rows in group_by(
        _cell_feature_pairs(dataset), lambda row: row[0]
    ).items():
        bing_areas, osm_areas = (
            [f.shape.area for _, f in rows if f.source == s] for s in ("bing", "osm")
        )
        single_source_label = "detected_only" if bing_areas else "mapped_only"
        label = "both_sides" if bing_areas and osm_areas else single_source_label
        yield *cell, label, len(bing_areas), len(osm_areas), float(
            sum(bing_areas)
        ), float(sum(osm_areas))


def intersecting_pairs(dataset):
    return [
        (*cell, p.footprint.id, p.building.id)
        for p in dataset.diff.pairs
        for cell in p.cells
    ]


def pair_overlaps(dataset):
    for p in dataset.diff.pairs:
        overlap_ratios = (
            p.overlap and p.overlap / f.shape.area for f in (p.footprint, p.building)
        )
        yield p.footprint.id, p.building.id, p.overlap, *overlap_ratios, p.iou, p.rule


def unmatched_buildings(dataset):
    cell_sources = {(cell, f.source) for cell, f in _cell_feature_pairs(dataset)}
    for cell, source, f in dataset.diff.rows:
        if source != "both":
            yield *cell, source, f.id, {
                (cell, "bing"),
                (cell, "osm"),
            } <= cell_sources, f.shape.area


def match_by_centroid(dataset):
    for (cell, building), footprints in dataset.diff.holders.items():
        yield *cell, building.id, len(footprints), min(f.id for f in footprints)


def match_by_area(dataset):
    for (cell, building), pairs in dataset.diff.pairs_at.items():
        if dataset.diff.outcome(cell, building) == "area":
            matches = [p for p in pairs if p.ratio > 0.75]
            min_id = min(p.footprint.id for p in matches)
            max_ratio = max(p.ratio for p in matches)
            yield *cell, building.id, len(matches), min_id, max_ratio


def tag_footprints_has_osm(dataset):
    for f in dataset.footprints:
        matched = dataset.diff.matched_buildings(f)
        first_match = next(
            ((b.id, b.name, b.building_type) for b in matched), (None, "", "")
        )
        counts = len(dataset.diff.pairs_of[f]), len(matched)
        yield f.id, f.row["region_id"], bool(matched), *counts, *first_match
