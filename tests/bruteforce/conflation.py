"""Expected rows for the conflation queries built on the comparison."""

import numpy as np

from tests.bruteforce.land import (
    Feature,
    group_by,
    is_building,
    find_nearby_pairs,
    get_tag,
)
from tests.bruteforce.plane import (
    Shape,
    find_connected_components,
    covered_area,
    point_to_tile,
)


def conflated_buildings(dataset):
    additions = [f for f in dataset.diff.unmapped if dataset.copies[f][0] == f.id]
    for f in dataset.map.buildings + additions:
        source = "both" if dataset.diff.label(f) == "both" else f.source
        yield source, f.id, f.name, f.building_type, f.shape.gtype, f.shape.area, *f.shape.centroid


def import_candidates(dataset):
    def build_projected_shapes(gtype, point_lists):
        in_bounds = (
            points
            for points in point_lists
            if all(p and abs(p[1]) <= 85.05 for p in points)
        )
        return [Shape(gtype, [[points]]).projected() for points in in_bounds]

    roads = (
        dataset.map.outline(way)
        for way in dataset.map.ways.values()
        if get_tag(way, "highway") is not None
    )
    conflict_layers = (
        [shape for *_, shape in dataset.map.relation_buildings() if shape],
        build_projected_shapes(
            "Point",
            (
                [dataset.map.position(i)]
                for i, node in dataset.map.nodes.items()
                if is_building(node)
            ),
        ),
        build_projected_shapes("LineString", (road.points for road in roads if road)),
    )
    candidates = [f for f in dataset.diff.unmapped if f.shape.is_areal]
    conflicts_by_layer = [
        {
            f
            for f, other in find_nearby_pairs(
                candidates, [Feature("", 0, s, {}) for s in shapes]
            )
            if f.shape.intersects(other.shape)
        }
        for shapes in conflict_layers
    ]
    for f in candidates:
        flags = dataset.copies[f][0] != f.id, *(
            f in conflicts for conflicts in conflicts_by_layer
        )
        yield f.id, *flags, not any(flags)


def one_to_one_matches(dataset):
    assigned = set()
    for p in sorted(
        dataset.diff.matches,
        key=lambda p: (-round(p.iou, 6), p.footprint.id, p.building.id),
    ):
        if not {p.footprint, p.building} & assigned:
            assigned |= {p.footprint, p.building}
            yield p.footprint.id, p.building.id, p.iou, p.rule


def dissolve_building_blocks(dataset):
    polygons = [b for b in dataset.map.buildings if b.shape.gtype == "Polygon"]
    edges = (
        (a, b)
        for a, b in find_nearby_pairs(polygons, polygons)
        if a.id < b.id and a.shape.intersects(b.shape)
    )
    for block in find_connected_components(edges, polygons):
        yield (
            min(b.id for b in block),
            len(block),
            covered_area([b.shape for b in block], 1),
            sum(dataset.diff.label(b) == "both" for b in block),
            len({p.footprint for b in block for p in dataset.diff.pairs_of[b]}),
        )


def split_dense_tiles(dataset, capacity=100):
    def iter_leaf_tiles(footprints, zoom):
        for tile, tile_footprints in group_by(
            footprints, lambda f: point_to_tile(*f.shape.centroid, zoom)
        ).items():
            if len(tile_footprints) > capacity and zoom < 20:
                yield from iter_leaf_tiles(tile_footprints, zoom + 1)
            else:
                yield zoom, *tile, len(tile_footprints), sum(
                    f.shape.area for f in tile_footprints
                )

    return iter_leaf_tiles(dataset.diff.unmapped, 4)


def density_clusters(points, radius, min_points):
    """Run DBSCAN on a mapping from ids to positions."""
    ids = np.array(list(points))
    positions = np.array([complex(*p) for p in points.values()])
    neighbors = {
        int(i): ids[abs(positions - pos) <= radius].tolist()
        for i, pos in zip(ids, positions)
    }
    core_ids = {i for i in neighbors if len(neighbors[i]) >= min_points}
    cluster_by_id = {}
    for component in find_connected_components(
        ((i, j) for i in core_ids for j in neighbors[i] if j in core_ids), core_ids
    ):
        cluster_by_id |= dict.fromkeys(component, min(component))
    for i in neighbors.keys() - core_ids:
        cluster_by_id[i] = min(
            (cluster_by_id[j] for j in neighbors[i] if j in core_ids), default=None
        )
    members = group_by(neighbors, cluster_by_id.get)
    for i, cluster in cluster_by_id.items():
        role = "core" if i in core_ids else "isolated" if cluster is None else "border"
        yield i, role, cluster, None if cluster is None else len(members[cluster])


def unmapped_settlements(dataset):
    return density_clusters(
        {f.id: f.shape.centroid for f in dataset.diff.unmapped}, 100, 5
    )
