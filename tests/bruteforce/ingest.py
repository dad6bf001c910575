"""Expected rows for the source ingestion and cleaning queries."""

from collections import Counter

from tests.bruteforce.land import classify, group_by, get_node_refs, unpack_archive


def read_footprints(dataset):
    return [
        (f.id, "bing", f.shape.gtype, len(f.shape.points), *f.shape.box)
        for f in dataset.footprints
    ]


def read_footprint_archives(dataset):
    for file in dataset.table("footprint_archives"):
        status, entry, lines = unpack_archive(file)
        areas = [
            shape.area
            for line_class, shape in map(classify, lines)
            if line_class == "valid"
        ]
        yield file["file_name"], status, entry, len(lines), len(areas), float(
            sum(areas)
        )


def audit_footprint_lines(dataset):
    for file_name, rows in group_by(
        dataset.table("footprint_lines"), lambda row: row["file_name"]
    ).items():
        counts = Counter(classify(row["line"])[0] for row in rows)
        yield file_name, len(rows), *(
            counts[k]
            for k in ("blank", "unparsable", "not_feature", "invalid", "valid")
        )


def invalid_geometries(dataset):
    for row in dataset.table("footprint_lines"):
        line_class, reason = classify(row["line"])
        if line_class == "invalid":
            yield "bing", row["line_id"], reason
    yield from (
        ("osm", i, reason)
        for i, reason in dataset.map.verdicts.items()
        if isinstance(reason, str)
    )


def normalize_geometries(dataset):
    for f in dataset.footprints + dataset.map.buildings:
        for p, polygon in enumerate(f.shape.polygons):
            for r, ring in enumerate(polygon):
                yield from (
                    (f.source, f.id, p, r, n, *point) for n, point in enumerate(ring)
                )


def building_measures(dataset):
    for f in dataset.footprints + dataset.map.buildings:
        yield f.source, f.id, f.shape.gtype, f.shape.area, f.shape.perimeter, *f.shape.centroid


def assemble_ways(dataset):
    for way in dataset.map.ways.values():
        refs, outline = get_node_refs(way), dataset.map.outline(way)
        measures = [None] * 5
        if outline and all(abs(lat) <= 85.05 for _, lat in outline.points):
            measures = outline.projected().perimeter, *outline.projected().box
        n_missing = sum(dataset.map.position(ref) is None for ref in refs)
        yield way["id"], outline and outline.gtype, len(refs), n_missing, *measures


def mapped_buildings(dataset):
    return [
        (b.id, b.building_type, b.name, b.shape.gtype, len(b.shape.points))
        for b in dataset.map.buildings
    ]


def assemble_relation_buildings(dataset):
    for relation_id, status, n_ways, shape in dataset.map.relation_buildings():
        if shape:
            n_shells = len(shape.polygons)
            yield relation_id, status, n_ways, n_shells, len(
                shape.rings
            ) - n_shells, shape.area
        else:
            yield relation_id, status, n_ways, None, None, None
