"""A stored comparison and optional tile pyramid, updated incrementally from map edits."""

from functools import partial

from pyspark.sql import DataFrame

from roofmatch.functions.geometry import BBOX_COLUMNS
from roofmatch.functions.grid import CELL_COLUMNS, TILE_COLUMNS
from roofmatch.jobs.stored_map import snapshot_to_change
from roofmatch.operators import pyramid, units
from roofmatch.operators.comparison import Comparison
from roofmatch.operators.cover import explode_to_cells, restrict_to_cells
from roofmatch.operators.edits import ELEMENT_KEY, get_effective_edits
from roofmatch.operators.features import stage_features
from roofmatch.operators.spatial_join import find_nearby_ids
from roofmatch.sources import DETECTED, ways
from roofmatch.sources.footprints import parse_footprint_outlines
from roofmatch.storage.key_ranges import KeyRanges
from roofmatch.storage.scratch import (
    broadcast_if_small,
    stage,
    stage_and_count,
    stage_keys,
)
from roofmatch.storage.store import Change, Pick, Store

_ROW_COLUMNS = [
    *CELL_COLUMNS,
    "source",
    "id",
    "name",
    "building_type",
    "geom",
    "shape_id",
    "x",
    "y",
]
_EXTENT_COLUMNS = ["id", "cells", *BBOX_COLUMNS]


class StoredComparison:
    """Keeps the 'elements', 'footprints', 'buildings', 'rows' and optional 'tiles' tables in sync.

    The 'uses' index maps each node to the building ways that reference it or previously did.
    ``has_yard`` is true if a footprint contains the building's centroid without intersecting the
    building. Only then can its label depend on other buildings.
    """

    def __init__(self, store: Store):
        self.store = store

    def create(
        self, lines: DataFrame, elements: DataFrame, with_tiles: bool = False
    ) -> None:
        """Compare footprint lines with a snapshot and write all tables, unless they already exist."""
        if self.store.has("rows"):
            return
        comparison = Comparison.of_outlines(
            parse_footprint_outlines(lines.select("line_id", "line")),
            ways.assemble_building_outlines(elements),
        )
        rows = comparison.rows().select(*_ROW_COLUMNS)
        snapshot = elements.select(*ways.EXTRACT_COLUMNS, "version")
        buildings = _add_yard_flag(comparison.buildings, comparison)
        no_shuffle_change = partial(Change, well_spread=True)
        changes = {
            "elements": snapshot_to_change(snapshot, keep_copies=True),
            "uses": no_shuffle_change(
                ways.build_node_way_index(elements), order=["ref", "id"]
            ),
            "footprints": no_shuffle_change(
                units.with_unit(comparison.footprints), order=units.UNIT_SORT_COLUMNS
            ),
            "buildings": no_shuffle_change(
                units.with_unit(buildings), order=units.UNIT_SORT_COLUMNS
            ),
            "rows": no_shuffle_change(rows, order=[*CELL_COLUMNS, "id"]),
        }
        if with_tiles:
            tiles = pyramid.build_pyramid(rows)
            changes["tiles"] = Change(
                tiles, order=[*TILE_COLUMNS, "feature"], well_spread=True
            )
        self.store.commit(changes)

    def rows(self) -> DataFrame:
        """Return the per-cell comparison for the current map."""
        return self.store.read("rows")

    def tiles(self) -> DataFrame:
        """Return the tile features for the current map."""
        return self.store.read("tiles")

    def refresh(self, edits: DataFrame) -> DataFrame | None:
        """Apply edits and return the replaced or emptied tiles, or None if tiles aren't stored."""
        changes = self.changes_for(edits)
        self.store.commit(changes)
        return changes["tiles"].replaces if "tiles" in changes else None

    def changes_for(self, edits: DataFrame) -> dict[str, Change]:
        """Compute the change to each table for a batch of edits.

        Only affected ways are reassembled. The comparison is rerun only in the cells they covered
        before or cover now, and only where a label can change. Every read of a stored table is
        pruned to the relevant ids or locations, and no table is shuffled in full.
        """
        stored_elements = self.store.read("elements", KeyRanges.of(edits, "id").pick)
        effective_edits, n_edits = stage_and_count(
            get_effective_edits(stored_elements, edits)
        )
        edited_keys = broadcast_if_small(effective_edits.select(*ELEMENT_KEY), n_edits)
        upserts = effective_edits.filter("visible")
        affected_ways = self._reached_ways(effective_edits)

        def read_updated_elements(ids: KeyRanges) -> DataFrame:
            unchanged_elements = self.store.read("elements", ids.pick).join(
                edited_keys, ELEMENT_KEY, "left_anti"
            )
            return unchanged_elements.unionByName(ids.pick(upserts))

        new_buildings = units.with_unit(
            stage_features(ways.fetch_outlines(read_updated_elements, affected_ways))
        )
        old_extents = stage(
            self._buildings(affected_ways.pick).select(*_EXTENT_COLUMNS)
        )
        affected_extents = old_extents.unionByName(
            new_buildings.select(*_EXTENT_COLUMNS)
        )
        cells = stage_keys(
            explode_to_cells(affected_extents).select(*CELL_COLUMNS).distinct()
        )
        comparison = self._compare_around(
            old_extents, new_buildings, affected_ways, cells
        )
        relabelled_rows = comparison.rows().filter(f"source = '{DETECTED}' OR in_doubt")
        relabelled_rows = stage(relabelled_rows.select(*_ROW_COLUMNS))
        stale_rows, unaffected_rows = self._split_rows(cells, comparison, old_extents)
        rows = unaffected_rows.unionByName(relabelled_rows)
        changes = {
            "elements": Change(effective_edits, ELEMENT_KEY),
            "uses": Change(ways.build_node_way_index(upserts)),
            "buildings": Change(
                _add_yard_flag(new_buildings, comparison),
                ["id"],
                replaces=affected_ways.values,
            ),
        }
        if self.store.has("tiles"):
            rows = stage(rows)
            changes["tiles"] = self._tile_change(rows, stale_rows, relabelled_rows)
        return {
            **changes,
            "rows": Change(rows, CELL_COLUMNS, replaces=cells, well_spread=True),
        }

    def _compare_around(
        self,
        old_extents: DataFrame,
        new_buildings: DataFrame,
        affected_ways: KeyRanges,
        cells: DataFrame,
    ) -> Comparison:
        """Compare the features in ``cells`` whose label may change and the buildings they depend on.

        Buildings need relabelling (``in_doubt``) if they were reassembled or are flagged ``has_yard``.
        Footprints need it if they are near such a building or an old extent. Other buildings near
        these footprints are included too, but without all their match candidates, so their own
        labels must be ignored.
        """
        unit_filter = units.build_unit_filter(cells)

        def filter_nearby(reference_df: DataFrame, df: DataFrame) -> DataFrame:
            df = df.filter(unit_filter)
            return KeyRanges.of(
                find_nearby_ids(explode_to_cells(df), explode_to_cells(reference_df)),
                "id",
            ).pick(df)

        yard_buildings = affected_ways.omit(
            self._buildings(lambda df: df.filter(unit_filter)).filter("has_yard")
        )
        to_relabel = stage(
            restrict_to_cells(
                new_buildings.unionByName(yard_buildings.drop("has_yard")), cells
            )
        )
        search_extents = old_extents.unionByName(to_relabel.select(*_EXTENT_COLUMNS))
        footprints = self.store.read(
            "footprints", partial(filter_nearby, search_extents)
        )
        footprints = stage(restrict_to_cells(footprints, cells))
        nearby_buildings = self._buildings(partial(filter_nearby, footprints)).filter(
            "NOT has_yard"
        )
        nearby_buildings = restrict_to_cells(
            nearby_buildings.join(affected_ways.values, "id", "left_anti"), cells
        )
        buildings = to_relabel.selectExpr("*", "true AS in_doubt").unionByName(
            nearby_buildings.selectExpr("* EXCEPT (has_yard)", "false AS in_doubt")
        )
        return Comparison(footprints, stage(buildings))

    def _split_rows(
        self, cells: DataFrame, comparison: Comparison, old_extents: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split the stored rows in ``cells`` into stale rows and unaffected rows."""
        stored_rows = self.rows().filter(KeyRanges.of(cells, "cell_col").in_ranges)
        stored_rows = stored_rows.join(cells, CELL_COLUMNS, "left_semi")
        detected_rows, mapped_rows = (
            stored_rows.filter(f"source {op} '{DETECTED}'") for op in ("=", "!=")
        )
        relabelled_ids = comparison.buildings.filter("in_doubt").select("id")
        line_ids = KeyRanges.of(comparison.footprints, "id")
        way_ids = KeyRanges.of(old_extents.select("id").union(relabelled_ids), "id")
        return (
            line_ids.pick(detected_rows).unionByName(way_ids.pick(mapped_rows)),
            line_ids.omit(detected_rows).unionByName(way_ids.omit(mapped_rows)),
        )

    def _buildings(self, row_filter: Pick) -> DataFrame:
        """Read stored buildings. If ``has_yard`` is missing, conservatively default it to true."""
        buildings = self.store.read("buildings", row_filter)
        has_yard_column = "has_yard" in buildings.columns
        return (
            buildings
            if has_yard_column
            else buildings.selectExpr("*", "true AS has_yard")
        )

    def _reached_ways(self, effective_edits: DataFrame) -> KeyRanges:
        """Return the ids of edited ways and of ways that the index lists for an edited node."""
        node_refs = KeyRanges.of(
            effective_edits.filter("type = 'node'").selectExpr("id AS ref"), "ref"
        )
        parent_ways = self.store.read("uses", node_refs.pick).select("id")
        return KeyRanges.of(
            effective_edits.filter("type = 'way'")
            .select("id")
            .union(parent_ways)
            .distinct(),
            "id",
        )

    def _tile_change(
        self, rows: DataFrame, stale_rows: DataFrame, relabelled_rows: DataFrame
    ) -> Change:
        """Rebuild the tile features for cells whose rows changed and for their ancestor tiles.

        An ancestor's overview points are aggregated from the new shapes under it and the stored
        features of the changed tiles' unchanged siblings. The rest of the pyramid isn't needed.
        """
        row_counts = (
            stale_rows.unionByName(relabelled_rows)
            .groupBy(*CELL_COLUMNS, "source", "id", "shape_id")
            .count()
        )
        stale_tiles = pyramid.explode_to_ancestor_tiles(
            pyramid.with_tile_columns(row_counts.filter("count = 1"))
        )
        stale_tiles = stage_keys(stale_tiles.select(*TILE_COLUMNS).distinct())

        shapes = pyramid.build_shape_features(rows).join(
            stale_tiles, TILE_COLUMNS, "left_semi"
        )
        child_tiles = stale_tiles.selectExpr(
            "*", "explode(sequence(0, 3)) AS child"
        ).selectExpr(
            "zoom + 1 AS zoom",
            "2 * tile_col + child % 2 AS tile_col",
            "2 * tile_row + shiftright(child, 1) AS tile_row",
        )
        siblings = self.tiles().filter(KeyRanges.of(child_tiles, "tile_col").in_ranges)
        siblings = siblings.join(child_tiles, TILE_COLUMNS, "left_semi").join(
            stale_tiles, TILE_COLUMNS, "left_anti"
        )
        overview_points = pyramid.build_overview_features(shapes.unionByName(siblings))
        return Change(
            shapes.unionByName(overview_points),
            TILE_COLUMNS,
            replaces=stale_tiles,
            well_spread=True,
        )


def _add_yard_flag(buildings: DataFrame, comparison: Comparison) -> DataFrame:
    """Add ``has_yard`` to buildings. The comparison must include all their candidate footprints."""
    disjoint_links = comparison.links.filter("NOT intersects")
    yard_flags = disjoint_links.selectExpr(
        "building_shape AS shape_id", "true AS has_yard"
    ).distinct()
    return buildings.join(stage_keys(yard_flags), "shape_id", "left").fillna(
        {"has_yard": False}
    )
