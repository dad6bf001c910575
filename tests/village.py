"""Build a small synthetic dataset of edge cases and write it as the eight input tables.

All names, malformed lines and corrupt archives are synthetic. Geometries use local coordinates in
units of 0.00001 degrees (about a metre), and each scenario has its own origin, or *plot*.
"""

import io
import json
import math
import zipfile
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count, permutations

import pyarrow as pa
import pyarrow.parquet as pq

from tests.bruteforce.plane import box

SNAPSHOT_TIME = datetime(2024, 3, 1, tzinfo=UTC)
# Longitude in units of 0.00001 degrees, less than one unit west of a cell boundary.
CELL_BORDER = 1_001_953
REGION = 901
NEIGHBOUR_REGION = 902
UNKNOWN_REGION = 999

U_SHAPE = [
    (0, 0),
    (30, 0),
    (30, 30),
    (27, 30),
    (27, 3),
    (3, 3),
    (3, 30),
    (0, 30),
    (0, 0),
]
L_SHAPE = [(0, 0), (41, 0), (41, 11), (11, 11), (11, 41), (0, 41), (0, 0)]
BOW_TIE = [(0, 0), (20, 20), (20, 0), (0, 20), (0, 0)]
SHELL = box(0, 0, 40, 40)

# Case name -> (polygons as lists of rings, expected validation error or None if valid).
POLYGON_CASES = {
    "triangle": ([[[(0, 0), (9, 1), (4, 7), (0, 0)]]], None),
    "dart": ([[[(0, 0), (9, 4), (0, 9), (3, 4), (0, 0)]]], None),
    "corner on a straight side": ([[[(0, 0), (5, 0), (9, 0), (4, 7), (0, 0)]]], None),
    "triangle with a repeat": ([[[(0, 0), (9, 1), (9, 1), (4, 7), (0, 0)]]], None),
    "repeated start": (
        [[[(0, 0), (0, 0), (9, 0), (9, 9), (0, 9), (0, 0), (0, 0)]]],
        None,
    ),
    "two holes": ([[SHELL, box(25, 5, 35, 15), box(5, 5, 15, 15)[::-1]]], None),
    "hole touching the shell once": (
        [[SHELL, [(0, 20), (10, 15), (10, 25), (0, 20)]]],
        None,
    ),
    "holes touching at a corner": (
        [[SHELL, box(5, 5, 15, 15), box(15, 15, 25, 25)]],
        None,
    ),
    "three rings through one point": (
        [
            [
                SHELL,
                [(0, 20), (10, 5), (10, 15), (0, 20)],
                [(0, 20), (10, 25), (10, 35), (0, 20)],
            ]
        ],
        None,
    ),
    "polygons touching at a corner": (
        [[box(10, 10, 20, 20)], [box(0, 0, 10, 10)]],
        None,
    ),
    "island in a hole": ([[SHELL, box(10, 10, 30, 30)], [box(15, 15, 25, 25)]], None),
    "polygons touching twice": (
        [[box(0, 0, 10, 10)], [[(10, 0), (30, 5), (10, 10), (15, 5), (10, 0)]]],
        None,
    ),
    "no rings": ([[]], "empty"),
    "empty ring": ([[[]]], "empty"),
    "open": ([[SHELL[:-1]]], "open_ring"),
    "open with five positions": ([[[*SHELL[:-1], (0, 5)]]], "open_ring"),
    "open hole": ([[SHELL, box(5, 5, 15, 15)[:-1]]], "open_ring"),
    "one position": ([[[(0, 0)]]], "too_few_points"),
    "there and back": ([[[(0, 0), (5, 5), (5, 5), (0, 0), (0, 0)]]], "too_few_points"),
    "empty hole": ([[SHELL, []]], "too_few_points"),
    "bow tie": ([[BOW_TIE]], "self_intersection"),
    "flat triangle": ([[[(0, 0), (9, 0), (4, 0), (0, 0)]]], "self_intersection"),
    "doubling back": (
        [[[(0, 0), (9, 0), (5, 0), (4, 7), (0, 0)]]],
        "self_intersection",
    ),
    "spike": (
        [[[(0, 0), (9, 0), (9, 9), (15, 14), (9, 9), (0, 9), (0, 0)]]],
        "self_intersection",
    ),
    "pinched": (
        [[[(0, 0), (20, 0), (20, 9), (10, 0), (0, 9), (0, 0)]]],
        "self_intersection",
    ),
    "star": (
        [[[(0, 0), (10, 30), (20, 0), (-5, 19), (25, 19), (0, 0)]]],
        "self_intersection",
    ),
    "stray hole": ([[SHELL, box(50, 50, 51, 51)]], "ring_layout"),
    "hole around its shell": ([[box(5, 5, 15, 15), SHELL]], "ring_layout"),
    "hole crossing the shell": ([[SHELL, box(30, 10, 41, 20)]], "ring_layout"),
    "hole leaving through corners": (
        [[SHELL, [(35, 20), (40, 15), (45, 20), (40, 25), (35, 20)]]],
        "ring_layout",
    ),
    "hole along the shell": ([[SHELL, box(0, 10, 10, 20)]], "ring_layout"),
    "nested holes": ([[SHELL, box(5, 5, 35, 35), box(10, 10, 20, 20)]], "ring_layout"),
    "hole cutting the inside": (
        [[SHELL, [(0, 20), (20, 10), (40, 20), (20, 30), (0, 20)]]],
        "ring_layout",
    ),
    "chain of holes cutting the inside": (
        [
            [
                SHELL,
                [(0, 20), (10, 10), (20, 20), (0, 20)],
                [(20, 20), (30, 30), (40, 20), (20, 20)],
            ]
        ],
        "ring_layout",
    ),
    "overlapping polygons": ([[box(0, 0, 10, 10)], [box(9, 9, 20, 20)]], "ring_layout"),
    "polygon inside another": ([[SHELL], [box(5, 5, 15, 15)]], "ring_layout"),
    "polygons sharing a wall": (
        [[box(0, 0, 10, 10)], [box(10, 0, 20, 10)]],
        "ring_layout",
    ),
    "the same polygon twice": ([[SHELL], [SHELL]], "ring_layout"),
    "hole in the wrong polygon": (
        [[box(50, 0, 60, 10), box(5, 5, 9, 9)], [SHELL]],
        "ring_layout",
    ),
    "polygon without rings": ([[SHELL], []], "ring_layout"),
}

_POINT_TEMPLATE = '{"type":"Feature","geometry":{"type":"Point","coordinates":%s}}'
_POLYGON_TEMPLATE = '{"type":"Feature","geometry":{"type":"Polygon","coordinates":%s}}'
_TRIANGLE_TEMPLATE = "[[[10.3,50.3],[10.3001,50.3],[10.3,50.3001%s],[10.3,50.3]]]"
LINE_CASES = {
    "": "blank",
    " \t ": "blank",
    ",": "unparsable",
    '{"type":"FeatureCollection","features":[': "unparsable",
    "]}": "unparsable",
    '  "type": "FeatureCollection",': "unparsable",
    "1,2": "unparsable",
    _POINT_TEMPLATE % "[10.3,50.3]" + ",,": "unparsable",
    _POINT_TEMPLATE % "[10.3,50.3]" + ", ": "unparsable",
    _POINT_TEMPLATE % "[10.3,50.3]" + "]}": "unparsable",
    _POINT_TEMPLATE % "[10.3,50.3]" * 2: "unparsable",
    ",".join([_POLYGON_TEMPLATE % (_TRIANGLE_TEMPLATE % "")] * 2): "unparsable",
    _POLYGON_TEMPLATE % (_TRIANGLE_TEMPLATE % "") + "]}": "unparsable",
    (_POLYGON_TEMPLATE % (_TRIANGLE_TEMPLATE % ""))[:-1]: "unparsable",
    (_POINT_TEMPLATE % "[10.3,50.3]").replace('"', "'"): "unparsable",
    _POINT_TEMPLATE % "[NaN,50.3]": "unparsable",
    _POINT_TEMPLATE % "[010.3,50.3]": "unparsable",
    "null": "not_feature",
    "17,": "not_feature",
    '"Feature"': "not_feature",
    "[]": "not_feature",
    "[" + _POINT_TEMPLATE % "[10.3,50.3]" + "]": "not_feature",
    '{"a":1}': "not_feature",
    '{"type":"Feature","geometry":null}': "not_feature",
    '{"type":"Feature","geometry":7}': "not_feature",
    '{"type":"Feature","geometry":{"type":"Polygon"}}': "not_feature",
    '{"type":"Point","coordinates":[10.3,50.3]}': "not_feature",
    (_POINT_TEMPLATE % "[10.3,50.3]").replace("Feature", "feature"): "not_feature",
    (_POINT_TEMPLATE % "[10.3,50.3]").replace("geometry", "Geometry"): "not_feature",
    (_POINT_TEMPLATE % "[[10.3,50.3]]").replace("Point", "MultiPoint"): "not_feature",
    (_POLYGON_TEMPLATE % (_TRIANGLE_TEMPLATE % "")).replace(
        "Polygon", "MultiLineString"
    ): "not_feature",
    _POINT_TEMPLATE % "null": "not_feature",
    _POINT_TEMPLATE % "[10.3]": "not_feature",
    _POINT_TEMPLATE % "[10.3,null]": "not_feature",
    _POINT_TEMPLATE % "[10.3,true]": "not_feature",
    _POINT_TEMPLATE % '["10.3","50.3"]': "not_feature",
    _POINT_TEMPLATE % '"[10.3,50.3]"': "not_feature",
    _POINT_TEMPLATE % "[[10.3,50.3]]": "not_feature",
    _POLYGON_TEMPLATE % "[[10.3,50.3]]": "not_feature",
    _POLYGON_TEMPLATE % "[null]": "not_feature",
    _POLYGON_TEMPLATE % "[[null]]": "not_feature",
    _POLYGON_TEMPLATE % (_TRIANGLE_TEMPLATE % ',"high"'): "not_feature",
    _POLYGON_TEMPLATE % (_TRIANGLE_TEMPLATE % ",null"): "not_feature",
    _POLYGON_TEMPLATE % f"[{_TRIANGLE_TEMPLATE % ''}]": "not_feature",
    _POINT_TEMPLATE % "[]": "invalid",
    _POLYGON_TEMPLATE % "[ ]": "invalid",
    _POINT_TEMPLATE % "[180.1,50.3]": "invalid",
    _POINT_TEMPLATE % "[10.3,-85.06]": "invalid",
    (_POINT_TEMPLATE % "[[10.3,50.3],[10.3,50.3]]").replace(
        "Point", "LineString"
    ): "invalid",
    _POINT_TEMPLATE % "[180,85.05]": "valid",
    _POINT_TEMPLATE % "[1031e-2,5.03E1,12,0]" + ",": "valid",
    _POLYGON_TEMPLATE % (_TRIANGLE_TEMPLATE % ",7"): "valid",
    (_POLYGON_TEMPLATE % (_TRIANGLE_TEMPLATE % "1")).replace(
        "Polygon", "\\u0050olygon"
    ): "valid",
    '\t{ "geometry" : { "coordinates" : [ 10 , 50 ] , "type" : "Point" } ,'
    ' "type" : "Feature" } ': "valid",
    '{"properties":{"type":"x","coordinates":"\\"}]","é":[]},'
    + (_POINT_TEMPLATE % "[10.32,50.3]")[1:]: "valid",
}


def create_zip(**entries: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in entries.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def circle(x, y, radius, n_vertices):
    angles = [
        2 * math.pi * (k % n_vertices) / n_vertices for k in range(n_vertices + 1)
    ]
    return [
        (round(x + radius * math.cos(a), 1), round(y + radius * math.sin(a), 1))
        for a in angles
    ]


class DatasetBuilder:
    """Collects rows for the input tables. Line, node, way and relation IDs each start at 1."""

    def __init__(self):
        self.tables = defaultdict(list)
        self._ids = defaultdict(lambda: count(1))
        self._plots = count()
        self.new_plot()

    def new_plot(self, east=1_010_003, north=None):
        self._origin = east, north or 5_000_007 + 401 * next(self._plots)

    def degrees(self, coordinates):
        """Convert nested offsets from the current origin to longitude and latitude in degrees."""
        if isinstance(coordinates, tuple):
            return [
                round((origin + offset) / 100_000, 6)
                for origin, offset in zip(self._origin, coordinates)
            ]
        return [self.degrees(item) for item in coordinates]

    def feature(self, coordinates, gtype="Polygon"):
        geometry = {"type": gtype, "coordinates": self.degrees(coordinates)}
        return json.dumps(
            {"type": "Feature", "geometry": geometry, "properties": {"name": "unused"}}
        )

    def line(
        self, text, file_name="village.geojson", region_id=REGION, **release_fields
    ):
        row = {
            "line_id": next(self._ids["line"]),
            "file_name": file_name,
            "region_id": region_id,
        }
        table = "footprint_updates" if release_fields else "footprint_lines"
        self.tables[table].append(row | release_fields | {"line": text})
        return row["line_id"]

    def footprint(self, *rings, **line_kwargs):
        return self.line(self.feature(list(rings)), **line_kwargs)

    def element(self, kind, hour=None, **overrides):
        """Add a snapshot element or, with ``hour``, a change published that many hours later."""
        row = {
            "type": kind,
            "version": 1,
            "uid": 5,
            "edited_at": SNAPSHOT_TIME,
        } | overrides
        row.setdefault("id", next(self._ids[kind]))
        if hour is None:
            self.tables["map_elements"].append(row)
        else:
            published_at = SNAPSHOT_TIME + timedelta(hours=hour)
            timestamps = {
                "published_at": published_at,
                "edited_at": published_at - timedelta(minutes=10),
            }
            self.tables["map_changes"].append(
                {"visible": True} | row | timestamps | overrides
            )
        return row["id"]

    def node(self, point, **overrides):
        lon, lat = (Decimal(f"{value:.7f}") for value in self.degrees(point))
        return self.element("node", **{"lon": lon, "lat": lat} | overrides)

    def nodes(self, points, **overrides):
        ids = {point: self.node(point, **overrides) for point in dict.fromkeys(points)}
        return [ids[point] for point in points]

    def way(self, refs, tags=None, **overrides):
        return self.element(
            "way", nds=[{"ref": ref} for ref in refs], tags=tags, **overrides
        )

    def building(self, points, **tags):
        return self.way(self.nodes(points), {"building": "yes"} | tags)

    def relation(self, *members, **tags):
        member_rows = [
            {"type": "way", "ref": ref, "role": role} for ref, role in members
        ]
        return self.element(
            "relation",
            members=member_rows,
            tags={"type": "multipolygon", "building": "yes"} | tags,
        )

    def write(self, output_dir, sample_dir, with_sample=False):
        """Write the tables using the schemas in ``sample_dir``, optionally with the sample rows."""
        for name in (
            *("footprint_" + n for n in ("lines", "updates", "archives", "reviews")),
            "map_elements",
            "map_changes",
            "pair_reviews",
            "source_regions",
        ):
            sample = pq.read_table(f"{sample_dir}/{name}.parquet")
            synthetic = pa.Table.from_pylist(self.tables[name], sample.schema)
            pq.write_table(
                pa.concat_tables([sample, synthetic]) if with_sample else synthetic,
                f"{output_dir}/{name}.parquet",
            )
        return str(output_dir)


def build_edge_case_dataset() -> DatasetBuilder:
    builder = DatasetBuilder()
    scenarios = (
        _add_footprint_line_cases,
        _add_way_cases,
        _add_match_rule_cases,
        _add_courtyard_cases,
        _add_cell_border_cases,
        _add_dense_cluster_cases,
        _blocks,
        _add_relations,
        _add_obstacles,
    )
    for add_scenario in (
        *scenarios,
        _add_edits,
        _add_releases,
        _add_archives,
        _add_reviews,
        _add_regions,
    ):
        builder.new_plot()
        add_scenario(builder)
    for name in (
        "map_elements",
        "map_changes",
        "footprint_updates",
        "pair_reviews",
        "footprint_reviews",
    ):
        builder.tables[name] += builder.tables[name][::3]
    return builder


def _add_footprint_line_cases(v):
    for text in LINE_CASES:
        v.line(text, "odd.geojson")
    for polygons, _ in POLYGON_CASES.values():
        v.new_plot()
        v.line(
            v.feature(polygons[0])
            if len(polygons) == 1
            else v.feature(polygons, "MultiPolygon")
        )
        v.building(box(2, 3, 13, 17))
    v.footprint(
        box(100, 0, 110, 10), region_id=UNKNOWN_REGION, file_name="elsewhere.geojson"
    )


def _add_way_cases(v):
    for n, value in enumerate(
        ["no", "No", "FALSE", "0", " no", "", None, "semi_detached", "дом"]
    ):
        v.building(box(20 * n, 0, 20 * n + 9, 9), building=value, name=None)
    for n, name in enumerate(
        ['Joe\'s "Bar"\\\n', "a😀b", "Café ½ 日本 ٣", "𝐀 𠀀x", "\t-"]
    ):
        v.building(box(20 * n, 20, 20 * n + 9, 29), name=name)
    v.new_plot()
    building_tags = {"building": "yes"}
    corners = v.nodes(box(0, 0, 9, 9))
    v.element("way", tags=building_tags, nds=None, uid=None)
    v.element("way", tags=building_tags, nds=[{"ref": corners[0]}, None, {"ref": None}])
    for refs in (
        [],
        corners[:1],
        corners[:1] * 4,
        [*corners[:2], corners[0]],
        corners[:3],
        [*corners, 99_999],
    ):
        v.way(refs, building_tags)
    v.way([*corners[:2], v.node((5, 5), lat=None), corners[0]], building_tags, uid=None)
    v.way(
        [*corners[:2], v.node((5, 5), lat=Decimal(86)), corners[0]],
        building_tags | {"highway": "track"},
    )
    v.way(corners, {"Building": "yes"})
    v.element("Way", tags=building_tags, nds=[{"ref": ref} for ref in corners])
    v.building(BOW_TIE)
    v.building(BOW_TIE[:-1])


def _add_match_rule_cases(v):
    footprint = box(0, 0, 31, 29)
    candidates = (
        footprint,
        box(5, 3, 36, 32),
        box(-3, -2, 97, 83),
        box(4, -9, 150, 37),
        box(26, 0, 57, 29),
        box(31, 0, 62, 29),
        box(31, 29, 62, 58),
        box(32, 0, 63, 29),
        [(-7, 11), (43, 17)],
        [(3, 3), (3, 9)],
        [(25, 40), (45, 20), (46, 41), (25, 40)],
    )
    for candidate in candidates:
        v.new_plot()
        v.footprint(footprint)
        v.building(candidate, building="house", name="Partner")
    for coordinates, gtype in (
        ((5, 5), "Point"),
        ((0, 7), "Point"),
        ((20, 20), "Point"),
        ([(2, 2), (8, 3), (4, 9)], "LineString"),
        (box(-5, -5, 50, 50), "LineString"),
        ([[box(2, 2, 9, 9)]], "MultiPolygon"),
        ([box(-19, -19, 59, 59), box(-3, -3, 43, 43)], "Polygon"),
        ([box(-19, -19, 59, 59), box(5, 5, 33, 33)], "Polygon"),
        ([circle(13, 13, 47, 150)], "Polygon"),
    ):
        v.new_plot()
        v.line(v.feature(coordinates, gtype))
        v.building(L_SHAPE)


def _add_courtyard_cases(v):
    """Add footprints in U-shaped buildings, which match only if other pairs make both candidates."""
    for shed_hour, has_wall_overlap in (
        (None, True),
        (None, False),
        (50, True),
        (9000, True),
    ):
        v.new_plot()
        v.building(U_SHAPE)
        v.footprint(box(8, 7, 22, 21))
        if has_wall_overlap:
            v.footprint(box(-9, 11, 2, 18))
        if shed_hour != 9000:
            v.way(v.nodes(box(20, 19, 25, 26)), {"building": "shed"}, hour=shed_hour)


def _add_cell_border_cases(v):
    for footprint, building in (
        (box(-9, 0, 12, 19), box(-8, 1, 13, 21)),
        (box(-31, 0, -2, 19), box(-30, 1, 7, 21)),
        (box(-31, 0, 8, 19), box(-30, 1, -3, 21)),
        ([(y - 20, x) for x, y in U_SHAPE], box(50, 0, 59, 9)),
    ):
        v.new_plot(CELL_BORDER)
        v.footprint(footprint)
        v.building(building)
    v.line(
        v.feature(
            [[box(-9000, 50, -8991, 59)], [box(9000, 12_000, 9009, 12_009)]],
            "MultiPolygon",
        )
    )
    v.new_plot(1_100_000, 5_100_000)
    v.building([(0, 0), (30_011, 20_003), (30_017, 19_901), (0, 0)])
    v.building([(0, 20_000), (30_000, 100)])
    v.footprint(box(14_900, 9_900, 15_101, 10_107))
    v.footprint(box(0, 19_000, 21, 19_023))
    v.new_plot(1_150_000, 5_100_000)
    v.footprint(
        box(0, 0, 30_000, 20_000),
        box(900, 700, 29_000, 19_000),
        region_id=NEIGHBOUR_REGION,
    )
    v.building(box(15_000, 10_000, 15_011, 10_013))
    # Around longitude 0 on the equator, where tiles meet at every zoom level.
    v.new_plot(-7, -5)
    v.footprint(box(0, 0, 17, 13))
    v.building(box(1, 1, 19, 16))


def _add_dense_cluster_cases(v):
    ring = box(0, 0, 11, 13)
    for n in range(12):
        rotated_ring = ring[n % 4 : -1] + ring[: n % 4 + 1]
        v.footprint(
            rotated_ring[:: 1 if n % 3 else -1], file_name=f"copy_{n % 2}.geojson"
        )
    for _ in range(3):
        v.building(box(1, 1, 12, 15))
    v.new_plot()
    for _ in range(120):
        v.footprint(ring)
    for n in range(40):
        v.footprint(box(300 + 23 * n, 0, 304 + 23 * n, 3))
    v.building(box(300, 20, 311, 29))
    v.building(box(300, -26, 311, -17))
    # Duplicates whose floating-point areas differ in the last bit due to summation order.
    v.new_plot()
    for polygons in permutations([circle(20 * n, 0, 3 + n, 5 + n)] for n in range(3)):
        v.line(v.feature(list(polygons), "MultiPolygon"))
    # A chain in which every footprint contains the centroids of two buildings.
    v.new_plot()
    for n in range(9):
        v.footprint(box(20 * n, 0, 20 * n + 37, 11 + n))
        v.building(box(20 * n + 1, 1, 20 * n + 18, 10), building="terrace")


def _blocks(v):
    for n in range(4):
        v.building(
            [
                (10 * n, 3 * n),
                (10 * n + 10, 3 * n + 3),
                (10 * n + 7, 3 * n + 13),
                (10 * n - 3, 3 * n + 10),
                (10 * n, 3 * n),
            ]
        )
    v.footprint(box(-4, -1, 43, 23))
    v.new_plot()
    for wing in (
        box(0, 0, 30, 7),
        box(0, 23, 30, 30),
        box(0, 0, 7, 30),
        box(23, 7, 30, 23),
        box(0, 0, 30, 7),
    ):
        v.building(wing)
    v.building(box(2, 2, 5, 5))
    v.building(box(0, -9, 19, 0))
    v.building(circle(29, 29, 8, 9))
    v.footprint(box(1, 24, 12, 29))
    v.footprint(box(17, 24, 28, 29))
    v.new_plot(CELL_BORDER)
    v.building(circle(0, 0, 20, 7))
    v.building(circle(9, 5, 20, 6))
    v.building(circle(25, 0, 11, 5))


def _add_relations(v):
    def add_ring(points):
        return v.way(v.nodes(points))

    a, b, c, d, _ = v.nodes(SHELL)
    south_way = v.way([a, b])
    northwest_way = v.way([a, d, c])
    east_way = v.way([c, b])
    courtyard = add_ring(box(10, 10, 30, 30))
    v.relation(
        (south_way, "outer"),
        (courtyard, "inner"),
        (northwest_way, None),
        (east_way, ""),
        (courtyard, "outer"),
    )
    v.footprint(box(1, 1, 8, 8))
    v.footprint(box(12, 12, 14, 14))
    v.relation((south_way, "outer"), (northwest_way, "outer"))
    v.relation((south_way, "outer"), (northwest_way, "outer"), (east_way, "inner"))
    v.relation(
        (south_way, "outer"),
        (northwest_way, "outer"),
        (east_way, "outer"),
        (v.way([a, c]), ""),
        (v.way([c, a]), ""),
    )
    v.relation((courtyard, "inner"))
    v.relation((courtyard, "outer"), (99_999, "inner"))
    v.relation((courtyard, "outer"), (None, "inner"))
    v.relation((courtyard, "outer"), type="route")
    v.relation((courtyard, "outer"), building="no")
    v.relation()
    v.element(
        "relation", members=None, tags={"type": "multipolygon", "building": "yes"}
    )
    v.element(
        "relation",
        members=[None, {"type": "node", "ref": a}],
        tags={"type": "multipolygon", "building": ""},
    )
    v.relation((courtyard, "outer"), (add_ring(box(50, 50, 60, 60)), "inner"))
    v.relation((add_ring(BOW_TIE), "outer"))
    v.relation((v.way([a, b, a]), "outer"), (courtyard, "outer"), (v.way([a]), "inner"))
    v.new_plot()
    nested_rings = [
        add_ring(box(5 * n, 5 * n, 60 - 5 * n, 60 - 5 * n)) for n in range(4)
    ]
    v.relation(
        *zip(nested_rings, ["outer", "inner"] * 2),
        (add_ring(box(70, 0, 99, 30)), "outer"),
        (add_ring(box(75, 5, 80, 9)), "inner"),
    )


def _add_obstacles(v):
    for n in range(6):
        v.footprint(box(30 * n, 0, 30 * n + 11, 13))
    v.node((5, 5), tags={"building": "hut"})
    v.node((41, 13), tags={"building": "yes"})
    v.node((65, 5), tags={"building": "no"})
    v.way(v.nodes([(70 + 3 * n, 40 - 4 * n) for n in range(12)]), {"highway": ""})
    v.way(v.nodes(box(115, -5, 140, 20)), {"highway": "service"})
    v.way(v.nodes([(155, 5)]), {"highway": "path"})
    v.way([*v.nodes([(60, -5), (70, 20)]), 99_999], {"highway": "path"})
    v.way(v.nodes([(60, -6), (70, 21)]), {"highway": None})


def _add_edits(v):
    building_tags = {"building": "yes"}

    def add_matched_pair():
        v.new_plot()
        v.footprint(box(0, 0, 21, 19))
        refs = v.nodes(box(1, 1, 22, 21))
        return refs, v.way(refs, building_tags, version=3)

    refs, way_id = add_matched_pair()
    v.element("way", hour=30, id=way_id, version=4, visible=False)
    v.way(
        refs,
        building_tags,
        hour=80,
        id=way_id,
        version=2,
        edited_at=SNAPSHOT_TIME - timedelta(days=900),
    )
    refs, way_id = add_matched_pair()
    v.element("way", hour=5, id=way_id, version=4, visible=False)
    v.way(refs, building_tags, hour=100, id=way_id, version=5)
    refs, way_id = add_matched_pair()
    v.way(refs, {"building": "no"}, hour=7, id=way_id, version=3)
    refs, way_id = add_matched_pair()
    v.way(refs, {"building": "barn", "name": "New"}, hour=7, id=way_id, version=6)
    v.way(
        refs,
        {"building": "no"},
        hour=60,
        id=way_id,
        version=5,
        edited_at=SNAPSHOT_TIME + timedelta(hours=36),
    )
    refs, way_id = add_matched_pair()
    v.element("node", hour=24, id=refs[1], version=2, visible=False)
    refs, way_id = add_matched_pair()
    for n, (ref, (x, y)) in enumerate(zip(refs[:4], box(1, 1, 22, 21))):
        v.node((x + 9000, y), hour=20 * n, id=ref, version=2)
    v.element("way", hour=9, id=88_888, version=2, visible=False)

    v.new_plot()
    v.footprint(box(0, 0, 21, 19))
    v.way(v.nodes(box(1, 1, 22, 21), hour=300), building_tags, hour=2)
    v.way([*v.nodes([(30, 0), (40, 0)], hour=3), 77_777], building_tags, hour=2)
    existing_node = v.node((50, 0))
    null_lon_node = v.node((70, 0), lon=None)
    v.node((55, 1), hour=200, id=existing_node)
    v.node((70, 0), hour=1, id=null_lon_node)
    v.way(
        [existing_node, *v.nodes([(60, 0), (60, 9)], hour=1), existing_node],
        building_tags,
        hour=150,
    )
    v.way(
        [null_lon_node, *v.nodes([(80, 0), (80, 9)], hour=1), null_lon_node],
        building_tags,
        hour=4,
    )
    v.new_plot(3_000_003, -3_000_003)
    v.element("way", hour=11, id=v.building(box(0, 0, 9, 9)), version=2, visible=False)


def _add_releases(v):
    def add_release(file_name, release_no, hour, *lines):
        for text in lines:
            v.line(
                text,
                file_name,
                release_no=release_no,
                received_at=SNAPSHOT_TIME + timedelta(hours=hour),
            )

    unchanged = box(0, 0, 9, 9)
    moved = box(20, 0, 29, 9)
    removed = box(40, 0, 49, 9)
    for file_name in ("revised.geojson", "emptied.geojson"):
        for ring in (unchanged, unchanged, moved, removed):
            v.footprint(ring, file_name=file_name)
    revised_rings = (
        unchanged[::-1],
        box(29, 9, 35, 15),
        box(5, 5, 13, 13),
        box(60, 0, 69, 9),
    )
    add_release(
        "revised.geojson", 3, 10, "]}", *(v.feature([ring]) for ring in revised_rings)
    )
    add_release("revised.geojson", 2, 300, v.feature([removed]), v.feature([BOW_TIE]))
    add_release("emptied.geojson", 2, 150, "", "{}")
    add_release(
        "Revised.geojson", 2, 200, v.feature([removed]), v.feature((3, 3), "Point")
    )
    v.building(box(1, 1, 11, 12))


def _add_archives(v):
    first, second = (v.feature([box(20 * n, 0, 20 * n + 9, 9)]) for n in range(2))
    v.building(box(1, 1, 11, 12))
    valid_zip = create_zip(first=f"{first}\n")
    files = {
        "breaks.geojson": f"{first},\r\n\r{second}\n\n{first}".encode(),
        "bad_bytes.json": b"\xff\xfe\n"
        + first.replace("unused", " ?").encode().replace(b"?", b"\xe9")
        + b"\r",
        "empty.geojson": b"",
        "two_entries.zip": create_zip(
            z_stored_first=f"{first}\r\n{first}", a_stored_second=second
        ),
        "empty_entry.zip": create_zip(nothing=""),
        "no_entries.zip": create_zip(),
        "damaged.zip": valid_zip.replace(b"Polygon", b"Polygin"),
        "error_page.zip": b"<html>not found</html>",
        "nothing.zip": b"",
        "shouting.ZIP": valid_zip,
        "notes.txt": first.encode(),
    }
    v.tables["footprint_archives"] += [
        {"file_name": name, "content": data} for name, data in files.items()
    ]


def _add_reviews(v):
    line_id = v.footprint(box(0, 0, 21, 19))
    way_id = v.building(box(1, 1, 22, 21))
    reviews = (
        (line_id, 1, False),
        (line_id, 2, False),
        (line_id, 2, True),
        (line_id, 3, None),
        (99_999, 1, True),
    )
    for review_id, (reviewed_line_id, hour, label) in enumerate(reviews, 900_000):
        row = {
            "review_id": review_id,
            "line_id": reviewed_line_id,
            "reviewed_at": SNAPSHOT_TIME + timedelta(hours=hour),
        }
        v.tables["pair_reviews"].append(
            row | {"way_id": way_id, "same_building": label}
        )
        v.tables["footprint_reviews"].append(row | {"is_building": label})


def _add_regions(v):
    region_bounds = {
        REGION: (9.9, 49.9, 10.10013, 50.9),
        NEIGHBOUR_REGION: (10.1, 50.1, 12.0, 90.0),
        903: (-180.0, -90.0, -179.0, -80.0),
    }
    for region_id, bounds in region_bounds.items():
        row = {"region_id": region_id, "region_name": f"Region {region_id}"}
        v.tables["source_regions"].append(
            row | dict(zip(("west", "south", "east", "north"), bounds))
        )
