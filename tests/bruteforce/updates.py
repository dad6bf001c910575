"""Expected rows for the queries that process map edits and footprint releases."""

from collections import Counter

from tests.bruteforce.land import (
    Diff,
    parse_valid_footprints,
    group_by,
    find_nearby_pairs,
)
from tests.bruteforce.tiles import build_tile_pyramid


def apply_map_changes(dataset):
    for row in dataset.map.edited(dataset.edits).rows:
        sizes = (len(row[name] or []) for name in ("tags", "nds", "members"))
        values = (
            row[name]
            for name in ("type", "id", "version", "edited_at", "uid", "lat", "lon")
        )
        yield *values, *sizes


def _group_by_file(dataset, table):
    return group_by(dataset.table(table), lambda row: row["file_name"])


def _get_latest_releases(dataset):
    for file_name, rows in _group_by_file(dataset, "footprint_updates").items():
        latest_release = max(row["release_no"] for row in rows)
        yield file_name, latest_release, [
            row for row in rows if row["release_no"] == latest_release
        ]


def upsert_footprint_releases(dataset):
    rows_by_file = _group_by_file(dataset, "footprint_lines")
    rows_by_file.update(
        {
            file_name: rows
            for file_name, release, rows in _get_latest_releases(dataset)
            if release > 1
        }
    )
    for file_name, rows in rows_by_file.items():
        for f in parse_valid_footprints(rows):
            release_no = f.row.get("release_no", 1)
            yield file_name, f.id, f.row[
                "region_id"
            ], release_no, f.shape.gtype, f.shape.area


def release_changes(dataset):
    current_by_file = _group_by_file(dataset, "footprint_lines")
    for file_name, _, rows in _get_latest_releases(dataset):
        old = parse_valid_footprints(current_by_file[file_name])
        new = parse_valid_footprints(rows)
        for side, footprints, others, unmatched_status in (
            ("old", old, new, "removed"),
            ("new", new, old, "added"),
        ):
            other_keys = {f.shape.key for f in others}
            intersecting = {
                f
                for f, g in find_nearby_pairs(footprints, others)
                if f.shape.intersects(g.shape)
            }
            for f in footprints:
                status = "redrawn" if f in intersecting else unmatched_status
                yield side, f.id, file_name, (
                    "unchanged" if f.shape.key in other_keys else status
                )


def refresh_diff_after_edits(dataset):
    for cell, source, f in dataset.edited_diff.rows:
        yield *cell, source, f.id, f.name, f.building_type, *f.shape.centroid


def refresh_tiles_after_edits(dataset):
    before, after = (
        {(cell, source, f.id, f.shape.key) for cell, source, f in diff.rows}
        for diff in (dataset.diff, dataset.edited_diff)
    )
    stale_tiles = {
        (12 - dz, col >> dz, row >> dz)
        for (col, row), *_ in before ^ after
        for dz in range(9)
    }
    tiles = build_tile_pyramid(dataset.edited_diff.rows)
    for tile in stale_tiles:
        yield *tile, "replace" if tiles[tile] else "delete", len(tiles[tile]), sum(
            f.weight for f in tiles[tile]
        )


def label_transitions(dataset):
    old, new = (
        {(f.source, f.id): diff.label(f) for f in diff.features}
        for diff in (dataset.diff, dataset.edited_diff)
    )
    changed_keys = (key for key in {*old, *new} if old.get(key) != new.get(key))
    return [
        (*key, old.get(key, "absent"), new.get(key, "absent")) for key in changed_keys
    ]


def daily_coverage_history(dataset):
    for day in {edit["published_at"].date() for edit in dataset.edits}:
        edits = [edit for edit in dataset.edits if edit["published_at"].date() <= day]
        diff = Diff(dataset.footprints, dataset.map.edited(edits).buildings)
        counts = Counter(map(diff.label, diff.features))
        yield day, counts["bing"], counts["osm"], counts["both"], counts["unresolved"]
