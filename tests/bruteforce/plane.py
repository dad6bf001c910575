"""Brute-force planar geometry with exact orientation predicates."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations, pairwise, product

EARTH_RADIUS = 6378137
EARTH_CIRCUMFERENCE = 40075016.685578488


def project(lon, lat):
    y = math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
    return EARTH_RADIUS * math.radians(lon), EARTH_RADIUS * y


def point_to_tile(x, y, zoom):
    tile_size = EARTH_CIRCUMFERENCE / 2**zoom
    indexes = math.floor((x + EARTH_CIRCUMFERENCE / 2) / tile_size), math.floor(
        (EARTH_CIRCUMFERENCE / 2 - y) / tile_size
    )
    return tuple(min(max(index, 0), 2**zoom - 1) for index in indexes)


def point_to_tile_pixel(x, y, zoom, col, row, extent):
    tile_size = EARTH_CIRCUMFERENCE / 2**zoom
    west = col * tile_size - EARTH_CIRCUMFERENCE / 2
    north = EARTH_CIRCUMFERENCE / 2 - row * tile_size
    return math.floor(extent * (x - west) / tile_size), math.floor(
        extent * (north - y) / tile_size
    )


def box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def tile_to_polygon(zoom, col, row):
    tile_size = EARTH_CIRCUMFERENCE / 2**zoom
    west = col * tile_size - EARTH_CIRCUMFERENCE / 2
    east = (col + 1) * tile_size - EARTH_CIRCUMFERENCE / 2
    south = EARTH_CIRCUMFERENCE / 2 - (row + 1) * tile_size
    north = EARTH_CIRCUMFERENCE / 2 - row * tile_size
    return Shape("Polygon", [[box(west, south, east, north)]])


def orientation(a, b, c):
    """Return 1 if c is left of the line from a to b, -1 if right, or 0 if collinear."""
    left = (b[0] - a[0]) * (c[1] - a[1])
    right = (b[1] - a[1]) * (c[0] - a[0])
    if isinstance(c[0], Fraction) or abs(left - right) <= 1e-9 * (
        abs(left) + abs(right)
    ):
        ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
        left = (bx - ax) * (cy - ay)
        right = (by - ay) * (cx - ax)
    return (left > right) - (left < right)


def on_segment(p, a, b):
    in_bbox = all(min(a[i], b[i]) <= p[i] <= max(a[i], b[i]) for i in (0, 1))
    return in_bbox and orientation(a, b, p) == 0


def classify_segment_intersection(a, b, c, d):
    """Return 'cross' for a proper crossing, else the set of endpoints lying on both segments."""
    if any(
        max(a[i], b[i]) < min(c[i], d[i]) or max(c[i], d[i]) < min(a[i], b[i])
        for i in (0, 1)
    ):
        return set()
    if (
        orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    ):
        return "cross"
    return {p for p in (a, b) if on_segment(p, c, d)} | {
        p for p in (c, d) if on_segment(p, a, b)
    }


def locate_point_in_rings(p, rings):
    """Return 1 if p is inside, 0 if on a ring, or -1 if outside, using even-odd ray casting."""
    inside = False
    for a, b in (edge for ring in rings for edge in pairwise(ring)):
        if on_segment(p, a, b):
            return 0
        if (a[1] > p[1]) != (b[1] > p[1]) and (orientation(a, b, p) > 0) == (
            b[1] > a[1]
        ):
            inside = not inside
    return 1 if inside else -1


def signed_area(ring):
    """Return the signed area of a ring, positive if it is counter-clockwise."""
    x0, y0 = ring[0] if ring else (0, 0)
    terms = (
        (a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0) for a, b in pairwise(ring)
    )
    return math.fsum(terms) / 2


def point_to_segment_distance(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy) if a != b else 0
    t = min(max(t, 0), 1)
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


@dataclass(eq=False)
class Shape:
    gtype: str
    polygons: list

    @property
    def is_areal(self):
        return self.gtype in ("Polygon", "MultiPolygon")

    @cached_property
    def rings(self):
        return [ring for polygon in self.polygons for ring in polygon]

    @cached_property
    def points(self):
        return [point for ring in self.rings for point in ring]

    @cached_property
    def segments(self):
        return [
            edge
            for ring in self.rings
            for edge in pairwise(ring * (2 if len(ring) == 1 else 1))
        ]

    @cached_property
    def box(self):
        xs, ys = zip(*self.points)
        return min(xs), min(ys), max(xs), max(ys)

    @cached_property
    def perimeter(self):
        return sum(math.dist(a, b) for a, b in self.segments)

    @cached_property
    def area(self):
        if not self.is_areal:
            return 0.0
        return sum(
            abs(signed_area(ring)) * (-1 if ring_idx else 1)
            for rings in self.polygons
            for ring_idx, ring in enumerate(rings)
        )

    @cached_property
    def centroid(self):
        if self.gtype == "Point":
            return self.points[0]
        if self.is_areal:
            edges = [
                [Fraction(v) for v in (*a, *b)] for a, b in self.canonical().segments
            ]
            masses = [
                (ax * by - bx * ay, (ax + bx) / 3, (ay + by) / 3)
                for ax, ay, bx, by in edges
            ]
        else:
            masses = [
                (
                    Fraction(math.dist(a, b)),
                    *((Fraction(u) + Fraction(v)) / 2 for u, v in zip(a, b)),
                )
                for a, b in self.segments
            ]
        return tuple(
            float(sum(m[0] * m[i] for m in masses) / sum(m[0] for m in masses))
            for i in (1, 2)
        )

    @cached_property
    def key(self):
        return repr((self.gtype, self.canonical().polygons))

    def with_rings(self, transform):
        return Shape(
            self.gtype, [[transform(ring) for ring in rings] for rings in self.polygons]
        )

    def projected(self):
        return self.with_rings(lambda ring: [project(*point) for point in ring])

    def shifted(self, dx, dy):
        return self.with_rings(lambda ring: [(x + dx, y + dy) for x, y in ring])

    def scaled(self, factor):
        return self.with_rings(lambda ring: [(x * factor, y * factor) for x, y in ring])

    def canonical(self):
        if not self.is_areal:
            return Shape(self.gtype, [[min(self.points, self.points[::-1])]])

        def normalize_ring(ring, clockwise):
            vertices = (ring if (signed_area(ring) < 0) == clockwise else ring[::-1])[
                :-1
            ]
            vertices = min(vertices[i:] + vertices[:i] for i in range(len(vertices)))
            return [*vertices, vertices[0]]

        polygons = [
            [
                normalize_ring(shell, True),
                *sorted(normalize_ring(hole, False) for hole in holes),
            ]
            for shell, *holes in self.polygons
        ]
        return Shape(self.gtype, sorted(polygons))

    def holds(self, point):
        return self.is_areal and locate_point_in_rings(point, self.rings) > 0

    def intersects(self, other):
        return (
            any(self.holds(ring[0]) for ring in other.rings)
            or any(other.holds(ring[0]) for ring in self.rings)
            or any(
                classify_segment_intersection(*e, *f)
                for e, f in product(self.segments, other.segments)
            )
        )

    def distance(self, other):
        pairs = [
            *product(self.points, other.segments),
            *product(other.points, self.segments),
        ]
        return min(point_to_segment_distance(p, *edge) for p, edge in pairs)

    def tiles(self, zoom):
        west, south, east, north = self.box
        first = point_to_tile(west, north, zoom)
        last = point_to_tile(east, south, zoom)
        if first == last:
            return [first]
        candidates = product(range(first[0], last[0] + 1), range(first[1], last[1] + 1))
        return [
            tile for tile in candidates if self.intersects(tile_to_polygon(zoom, *tile))
        ]

    @cached_property
    def cells(self):
        return self.tiles(12)


def covered_area(shapes, min_shapes):
    """Return the area covered by at least ``min_shapes`` shapes, summed over horizontal slabs."""
    shapes = [shape for shape in shapes if shape.is_areal]
    if len(shapes) < min_shapes:
        return 0.0
    x0, y0 = shapes[0].points[0]
    edges = [
        (n, (a[0] - x0, a[1] - y0), (b[0] - x0, b[1] - y0))
        for n, shape in enumerate(shapes)
        for a, b in shape.segments
        if a[1] != b[1]
    ]
    slab_bounds = {p[1] for _, a, b in edges for p in (a, b)}
    for (m, a, b), (n, c, d) in combinations(edges, 2):
        if m != n and classify_segment_intersection(a, b, c, d) == "cross":
            denominator = (b[0] - a[0]) * (d[1] - c[1]) - (b[1] - a[1]) * (d[0] - c[0])
            numerator = (c[0] - a[0]) * (d[1] - c[1]) - (c[1] - a[1]) * (d[0] - c[0])
            slab_bounds.add(
                a[1] + (numerator / denominator if denominator else 0) * (b[1] - a[1])
            )
    area = 0.0
    for low, high in pairwise(sorted(slab_bounds)):
        y, active_shapes, last_x = (low + high) / 2, set(), 0.0
        active_edges = (edge for edge in edges if (edge[1][1] > y) != (edge[2][1] > y))
        for x, n in sorted(
            (a[0] + (y - a[1]) / (b[1] - a[1]) * (b[0] - a[0]), n)
            for n, a, b in active_edges
        ):
            area += (x - last_x) * (high - low) * (len(active_shapes) >= min_shapes)
            active_shapes, last_x = active_shapes ^ {n}, x
    return area


def find_geometry_defect(shape, in_degrees=True):
    if not shape.points:
        return "empty"
    if in_degrees and any(
        abs(lon) > 180 or abs(lat) > 85.05 for lon, lat in shape.points
    ):
        return "out_of_range"
    if not shape.is_areal:
        return (
            "too_few_points"
            if shape.gtype == "LineString" and len(set(shape.points)) < 2
            else None
        )
    if any(ring and ring[0] != ring[-1] for ring in shape.rings):
        return "open_ring"
    polygons = [
        [ring[:1] + [b for a, b in pairwise(ring) if a != b] for ring in rings]
        for rings in shape.polygons
    ]
    if any(len(ring) < 4 for rings in polygons for ring in rings):
        return "too_few_points"
    if not all(_is_simple(ring) for rings in polygons for ring in rings):
        return "self_intersection"
    return None if _has_valid_ring_layout(polygons) else "ring_layout"


def _is_simple(ring):
    for (i, first), (j, second) in combinations(enumerate(pairwise(ring)), 2):
        allowed = (
            {first[1]}
            if j == i + 1
            else {first[0]} if (i, j) == (0, len(ring) - 2) else set()
        )
        if classify_segment_intersection(*first, *second) != allowed:
            return False
    return True


def _has_valid_ring_layout(polygons):
    if not all(polygons):
        return False
    rings = {
        (p, r): ring
        for p, polygon in enumerate(polygons)
        for r, ring in enumerate(polygon)
    }
    touch_points, graph_edges = set(), set()
    for key_a, key_b in combinations(rings, 2):
        for first, second in product(pairwise(rings[key_a]), pairwise(rings[key_b])):
            intersection = classify_segment_intersection(*first, *second)
            if intersection == "cross" or len(intersection) > 1:
                return False
            touch_points |= intersection
            if key_a[0] == key_b[0]:
                graph_edges |= {
                    (ring, ("at", key_a[0], point))
                    for point in intersection
                    for ring in (key_a, key_b)
                }
    for (p, r), ring in rings.items():
        for midpoint in _subsegment_midpoints(ring, touch_points):
            for q, (shell, *holes) in enumerate(polygons):
                if q != p and locate_point_in_rings(midpoint, [shell, *holes]) > 0:
                    return False
                in_other_hole = any(
                    locate_point_in_rings(midpoint, [hole]) > 0 for hole in holes
                )
                if (
                    q == p
                    and r > 0
                    and (locate_point_in_rings(midpoint, [shell]) < 0 or in_other_hole)
                ):
                    return False
    components = find_connected_components(graph_edges)
    return len(graph_edges) == sum(len(component) - 1 for component in components)


def _subsegment_midpoints(ring, touch_points):
    for a, b in pairwise(ring if touch_points else ring[:2]):
        for p, q in pairwise(
            sorted({a, b, *(t for t in touch_points if on_segment(t, a, b))})
        ):
            yield tuple((Fraction(u) + Fraction(v)) / 2 for u, v in zip(p, q))


def find_connected_components(edges, nodes=()):
    """Return the connected components of an undirected graph as sets of nodes."""
    neighbours = {node: set() for node in nodes}
    for u, v in edges:
        neighbours.setdefault(u, set()).add(v)
        neighbours.setdefault(v, set()).add(u)
    components, visited = [], set()
    for start in neighbours:
        component, frontier = set(), {start} - visited
        while frontier:
            component |= frontier
            frontier = {n for node in frontier for n in neighbours[node]} - component
        if component:
            components.append(component)
            visited |= component
    return components


def douglas_peucker(points, tolerance):
    if len(points) < 3:
        return points
    max_distance, split_idx = max(
        (point_to_segment_distance(p, points[0], points[-1]), i)
        for i, p in enumerate(points)
    )
    if max_distance <= tolerance:
        return [points[0], points[-1]]
    return douglas_peucker(points[: split_idx + 1], tolerance)[:-1] + douglas_peucker(
        points[split_idx:], tolerance
    )
