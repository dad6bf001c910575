"""Expected contents of the streaming sinks after an entire input table has been processed."""

from collections import Counter
from datetime import timedelta

from tests.bruteforce.land import (
    Diff,
    OsmMap,
    parse_valid_footprints,
    group_by,
    is_building,
    get_node_refs,
    get_tag,
)
from tests.bruteforce.tiles import binned_centroids


def ingested_footprints(dataset):
    for f in parse_valid_footprints(dataset.table("footprint_updates")):
        for cell in f.shape.cells:
            yield f.id, *cell, f.row["file_name"], f.row[
                "release_no"
            ], f.shape.gtype, f.shape.area


def tagged_footprints(dataset):
    diff = Diff(
        parse_valid_footprints(dataset.table("footprint_updates")),
        dataset.map.buildings,
    )
    for f in diff.footprints:
        matched = diff.matched_buildings(f)
        way_id = matched[0].id if matched else None
        yield f.id, f.row["release_no"], bool(matched), len(diff.pairs_of[f]), len(
            matched
        ), way_id


def footprint_dots(dataset):
    return [
        (*key, *bin_stats) for key, bin_stats in binned_centroids(dataset.footprints)
    ]


def latest_elements(dataset):
    for key, versions in group_by(
        dataset.edits, lambda row: (row["type"], row["id"])
    ).items():
        row = max(versions, key=lambda version: version["version"])
        values = (
            row[name] for name in ("version", "visible", "edited_at", "lat", "lon")
        )
        yield *key, *values, get_tag(row, "building"), len(versions)


def building_edits(dataset, too_late):
    for edit in dataset.edits:
        snapshot_way = dataset.map.ways.get(edit["id"])
        is_late = edit["published_at"] - edit["edited_at"] > timedelta(hours=24)
        is_relevant = is_building(edit) or (snapshot_way and is_building(snapshot_way))
        if edit["type"] == "way" and is_relevant and is_late == too_late:
            yield edit


def hourly_building_edits(dataset):
    def get_window_start(edit):
        return edit["edited_at"].replace(minute=0, second=0, microsecond=0)

    for start, edits in group_by(
        building_edits(dataset, too_late=False), get_window_start
    ).items():
        counts = Counter(e["version"] == 1 if e["visible"] else None for e in edits)
        yield start, counts[True], counts[False], counts[None]


def new_buildings(dataset):
    first_versions = [
        edit for edit in dataset.edits if edit["visible"] and edit["version"] == 1
    ]
    osm_map = OsmMap([*first_versions, *dataset.map.nodes.values()])
    for b in osm_map.buildings:
        element_rows = [b.row, *(osm_map.nodes[ref] for ref in get_node_refs(b.row))]
        complete_at = max(
            row["published_at"] for row in element_rows if "published_at" in row
        )
        yield b.id, b.building_type, b.name, b.shape.gtype, b.shape.area, complete_at
