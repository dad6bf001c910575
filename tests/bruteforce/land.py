"""In-memory model of a dataset's tables, with a nested-loop reference comparison."""

import io
import json
import re
import unicodedata
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from tests.bruteforce.plane import (
    Shape,
    covered_area,
    find_geometry_defect,
    locate_point_in_rings,
    signed_area,
)

GEOJSON_NESTING_DEPTHS = {"Point": 0, "LineString": 1, "Polygon": 2, "MultiPolygon": 3}


@dataclass(eq=False)
class Feature:
    source: str
    id: int
    shape: Shape
    row: dict = field(repr=False)
    name: str = ""
    building_type: str = ""


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def distinct(rows, *key_columns):
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def shape_from_geojson(geometry):
    def parse_coordinates(value, depth):
        if not isinstance(value, list):
            raise TypeError
        if depth:
            return [parse_coordinates(item, depth - 1) for item in value]
        if len(value) < 2 or any(type(number) not in (int, float) for number in value):
            raise TypeError
        return float(value[0]) + 0.0, float(value[1]) + 0.0

    depth = GEOJSON_NESTING_DEPTHS[geometry["type"]]
    if geometry["coordinates"] == []:
        return Shape(geometry["type"], [])
    polygons = parse_coordinates(geometry["coordinates"], depth)
    for _ in range(3 - depth):
        polygons = [polygons]
    return Shape(geometry["type"], polygons)


@cache
def classify(line):
    """Return a line's class along with its geometry defect or projected shape, if any."""
    if not line.strip(" \t"):
        return "blank", None
    try:
        value = json.loads(line.removesuffix(","), parse_constant=int)
    except ValueError:
        return "unparsable", None
    try:
        shape = shape_from_geojson({"Feature": value}[value["type"]]["geometry"])
    except (KeyError, TypeError):
        return "not_feature", None
    reason = find_geometry_defect(shape)
    return ("invalid", reason) if reason else ("valid", shape.projected().canonical())


def parse_valid_footprints(rows):
    classified_rows = (
        (row, *classify(row["line"])) for row in distinct(rows, "line_id")
    )
    return [
        Feature("bing", row["line_id"], shape, row)
        for row, line_class, shape in classified_rows
        if line_class == "valid"
    ]


def get_tag(element, key):
    return dict(element["tags"] or []).get(key)


def is_building(element):
    value = get_tag(element, "building")
    return value is not None and value.lower() not in ("no", "false", "0")


def sanitize_text(text):
    def sanitize_character(character):
        category = unicodedata.category(character)
        return (
            "  "
            if ord(character) > 0xFFFF
            else character if category[0] == "L" or category == "Nd" else " "
        )

    return "".join(map(sanitize_character, text or "")).strip(" ")


def get_node_refs(way):
    return [entry and entry["ref"] for entry in way["nds"] or []]


@cache
def _build_shape_or_defect(gtype, points):
    shape = Shape(gtype, [[list(points)]])
    return find_geometry_defect(shape) or shape.projected().canonical()


class OsmMap:
    def __init__(self, rows):
        self.rows = distinct(rows, "type", "id")
        self.nodes, self.ways, self.relations = (
            {row["id"]: row for row in self.rows if row["type"] == element_type}
            for element_type in ("node", "way", "relation")
        )

    def position(self, ref):
        node = self.nodes.get(ref)
        if node and node["lon"] is not None and node["lat"] is not None:
            return float(node["lon"]), float(node["lat"])
        return None

    def outline(self, way):
        refs = get_node_refs(way)
        points = [self.position(ref) for ref in refs]
        if not points or None in points:
            return None
        return Shape(
            "Polygon" if len(refs) >= 4 and refs[0] == refs[-1] else "LineString",
            [[points]],
        )

    @cached_property
    def verdicts(self):
        """Map each building way id to its projected shape or the reason it is invalid."""
        results = {}
        for way in filter(is_building, self.ways.values()):
            outline = self.outline(way)
            failure_reason = "missing_node" if get_node_refs(way) else "empty"
            results[way["id"]] = (
                _build_shape_or_defect(outline.gtype, tuple(outline.points))
                if outline
                else failure_reason
            )
        return results

    @cached_property
    def buildings(self):
        valid_ways = (
            (self.ways[i], shape)
            for i, shape in self.verdicts.items()
            if isinstance(shape, Shape)
        )
        return [
            Feature(
                "osm",
                way["id"],
                shape,
                way,
                sanitize_text(get_tag(way, "name")),
                sanitize_text(get_tag(way, "building")),
            )
            for way, shape in valid_ways
        ]

    def edited(self, edits):
        latest_by_key = {}
        for row in [*self.rows, *edits]:
            key = row["type"], row["id"]
            if (
                key not in latest_by_key
                or row["version"] > latest_by_key[key]["version"]
            ):
                latest_by_key[key] = row
        return OsmMap(
            [row for row in latest_by_key.values() if row.get("visible", True)]
        )

    def nodes_inside(self, region):
        def is_inside(position):
            lon, lat = position
            return (
                region["west"] <= lon <= region["east"]
                and region["south"] <= lat <= region["north"]
            )

        return {
            ref
            for ref, position in self._positions.items()
            if position and is_inside(position)
        }

    @cached_property
    def _positions(self):
        return {ref: self.position(ref) for ref in self.nodes}

    def extract(self, region):
        region_refs = self.nodes_inside(region)
        ways = [
            way
            for way in self.ways.values()
            if not region_refs.isdisjoint(get_node_refs(way))
        ]
        refs = region_refs | {
            ref for way in ways for ref in get_node_refs(way) if ref in self.nodes
        }
        nodes_and_ways = [*(self.nodes[ref] for ref in refs), *ways]
        keys = {(row["type"], row["id"]) for row in nodes_and_ways}
        relations = [
            relation
            for relation in self.relations.values()
            if any(
                m and (m["type"], m["ref"]) in keys for m in relation["members"] or []
            )
        ]
        return OsmMap(nodes_and_ways + relations)

    def relation_buildings(self):
        """Yield each building relation's id, status, way count and, if valid, projected shape."""
        for relation in self.relations.values():
            if get_tag(relation, "type") == "multipolygon" and is_building(relation):
                is_hole = {}
                for member in relation["members"] or []:
                    if member and member["type"] == "way":
                        is_hole.setdefault(member["ref"], member["role"] == "inner")
                status, shape = self._assemble(is_hole)
                yield relation["id"], status, len(is_hole), shape

    def _assemble(self, is_hole):
        if all(is_hole.values()) or not all(
            i in self.ways and self.outline(self.ways[i]) for i in is_hole
        ):
            return "incomplete", None
        shells, holes = (
            self._rings(
                [get_node_refs(self.ways[i]) for i in is_hole if is_hole[i] == is_inner]
            )
            for is_inner in (False, True)
        )
        if shells is None or holes is None:
            return "open", None
        polygons = [
            [shell] for shell in sorted(shells, key=lambda ring: abs(signed_area(ring)))
        ]
        for hole in holes:
            enclosing = [
                rings
                for rings in polygons
                if all(locate_point_in_rings(p, rings[:1]) >= 0 for p in hole)
            ]
            (enclosing or polygons)[0].append(hole)
        shape = Shape("MultiPolygon", polygons)
        return (
            ("invalid", None)
            if find_geometry_defect(shape)
            else ("ok", shape.projected())
        )

    def _rings(self, ways):
        rings = [refs for refs in ways if refs[0] == refs[-1]]
        open_ways = [refs for refs in ways if refs[0] != refs[-1]]
        if set(
            Counter(end for refs in open_ways for end in (refs[0], refs[-1])).values()
        ) - {2}:
            return None
        while open_ways:
            ring = open_ways.pop()
            while ring[0] != ring[-1]:
                next_way = next(
                    refs for refs in open_ways if ring[-1] in (refs[0], refs[-1])
                )
                open_ways.remove(next_way)
                ring = (
                    ring + (next_way if next_way[0] == ring[-1] else next_way[::-1])[1:]
                )
            rings.append(ring)
        return [[self.position(ref) for ref in ring] for ring in rings]


def find_nearby_pairs(left_features, right_features, margin=0.0):
    """Yield all feature pairs whose bounding boxes are within ``margin`` of each other."""
    west, south, east, north = (
        np.array([right.shape.box for right in right_features]).reshape(-1, 4).T
    )
    for left in left_features:
        w, s, e, n = left.shape.box
        is_nearby = (
            (west <= e + margin)
            & (east >= w - margin)
            & (south <= n + margin)
            & (north >= s - margin)
        )
        yield from ((left, right_features[i]) for i in np.flatnonzero(is_nearby))


@dataclass(eq=False)
class CandidatePair:
    footprint: Feature
    building: Feature

    def __post_init__(self):
        f, b = self.footprint.shape, self.building.shape
        intersection_area = covered_area([f, b], 2)
        self.ratio = (
            intersection_area / f.area if f.gtype == b.gtype == "Polygon" else 0.0
        )
        self.overlap = intersection_area if intersection_area >= 0.0001 else 0.0
        self.iou = self.overlap and self.overlap / (f.area + b.area - self.overlap)
        self.rule = (
            "centroid"
            if f.holds(b.centroid)
            else "area" if self.ratio > 0.75 else "none"
        )
        self.cells = set(f.cells) & set(b.cells)


class Diff:
    def __init__(self, footprints, buildings):
        self.footprints = footprints
        self.buildings = buildings
        self.features = footprints + buildings
        nearby_pairs = list(find_nearby_pairs(footprints, buildings))
        self.pairs = [
            CandidatePair(f, b) for f, b in nearby_pairs if f.shape.intersects(b.shape)
        ]
        self.matches = [pair for pair in self.pairs if pair.rule != "none"]
        self.pairs_of = defaultdict(list)
        self.pairs_at = {}
        self.holders = {}
        for pair in self.pairs:
            for feature in (pair.footprint, pair.building):
                self.pairs_of[feature].append(pair)
                for cell in pair.cells:
                    self.pairs_at.setdefault((cell, feature), []).append(pair)
        for f, b in nearby_pairs:
            for cell in f.shape.cells:
                if (
                    (cell, f) in self.pairs_at
                    and (cell, b) in self.pairs_at
                    and f.shape.holds(b.shape.centroid)
                ):
                    self.holders.setdefault((cell, b), []).append(f)

    def outcome(self, cell, feature):
        if (cell, feature) not in self.pairs_at:
            return "alone"
        if feature.source == "bing":
            return "covered"
        if (cell, feature) in self.holders:
            return "centroid"
        return (
            "area"
            if any(pair.ratio > 0.75 for pair in self.pairs_at[cell, feature])
            else "unresolved"
        )

    def label(self, feature):
        outcomes = {self.outcome(cell, feature) for cell in feature.shape.cells} - {
            "alone"
        }
        return (
            "both"
            if outcomes & {"centroid", "area"}
            else outcomes.pop() if outcomes else feature.source
        )

    @cached_property
    def rows(self):
        """Return the per-cell results as (cell, source, feature) tuples."""
        outcomes = (
            (cell, f, self.outcome(cell, f))
            for f in self.features
            for cell in f.shape.cells
        )
        return [
            (cell, f.source if outcome == "alone" else "both", f)
            for cell, f, outcome in outcomes
            if outcome in ("alone", "centroid", "area")
        ]

    @cached_property
    def distinct_rows(self):
        """Return the results deduplicated across cells as (source, feature) tuples."""
        labelled = ((self.label(feature), feature) for feature in self.features)
        return [row for row in labelled if row[0] in ("bing", "osm", "both")]

    @cached_property
    def unmapped(self):
        return [feature for source, feature in self.distinct_rows if source == "bing"]

    def matched_buildings(self, footprint):
        matched = (
            pair.building for pair in self.pairs_of[footprint] if pair.rule != "none"
        )
        return sorted(matched, key=lambda building: building.id)


def unpack_archive(file):
    """Return the status, archive entry name and lines of a downloaded file."""
    name = file["file_name"]
    content = file["content"]
    entry = None
    if name.endswith(".zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            entry = archive.namelist()[0]
            content = archive.read(entry)
        except (zipfile.BadZipFile, IndexError):
            return "unreadable", None, []
    elif not name.endswith((".geojson", ".json")):
        return "unsupported", None, []
    lines = re.split("\r\n|\r|\n", content.decode("utf-8-sig", "replace"))
    return (
        "plain" if entry is None else "zip",
        entry,
        lines[:-1] if lines[-1] == "" else lines,
    )


class ReferenceDataset:
    """Lazily loaded tables and reference results for one data directory."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.table = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )

    def verdicts(self, table, key_columns, verdict_column):
        """Return the latest non-null review verdict for each key."""
        rows = sorted(
            self.table(table), key=lambda row: (row["reviewed_at"], row["review_id"])
        )
        decided_rows = (row for row in rows if row[verdict_column] is not None)
        return {
            tuple(row[name] for name in key_columns): row[verdict_column]
            for row in decided_rows
        }

    @cached_property
    def footprints(self):
        return parse_valid_footprints(self.table("footprint_lines"))

    @cached_property
    def copies(self):
        """Map each footprint to the sorted ids of all footprints with identical geometry."""
        groups = group_by(self.footprints, lambda f: f.shape.key)
        ids_by_shape = {
            key: sorted(f.id for f in group) for key, group in groups.items()
        }
        return {f: ids_by_shape[f.shape.key] for f in self.footprints}

    @cached_property
    def map(self):
        return OsmMap(self.table("map_elements"))

    @cached_property
    def edits(self):
        return distinct(self.table("map_changes"), "type", "id", "version")

    @cached_property
    def diff(self):
        return Diff(self.footprints, self.map.buildings)

    @cached_property
    def edited_diff(self):
        return Diff(self.footprints, self.map.edited(self.edits).buildings)

    @cached_property
    def archived_diff(self):
        lines = (
            line
            for file in self.table("footprint_archives")
            for line in unpack_archive(file)[2]
        )
        rows = [
            {"line_id": line_id, "line": line} for line_id, line in enumerate(lines)
        ]
        return Diff(parse_valid_footprints(rows), self.map.buildings)
