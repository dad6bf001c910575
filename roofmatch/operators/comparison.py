"""Compare detected footprints with mapped buildings.

The rules are evaluated per grid cell, on the unclipped geometries that cover it:

1. A *candidate* intersects a feature of the other source in that cell. Other features are 'alone'.
2. A candidate building matches by 'centroid' if any candidate footprint strictly contains its
   centroid. The two need not intersect: the footprint may lie in a U-shaped building's courtyard.
3. Otherwise it matches by 'area' if it covers more than ``AREA_THRESHOLD`` of a footprint and both
   are single polygons.
4. The remaining candidate buildings are 'unresolved'. Candidate footprints are 'covered'.
"""

from collections.abc import Sequence
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from roofmatch.functions.geometry import MIN_AREA
from roofmatch.functions.grid import CELL_COLUMNS
from roofmatch.operators.cover import explode_to_cells, restrict_to_cells
from roofmatch.operators.features import stage_features
from roofmatch.operators.row_numbers import ROW_NO, join_by_row_number, with_row_numbers
from roofmatch.operators.skew import skew_join
from roofmatch.operators.spatial_join import (
    find_candidate_pairs,
    deduplicate_pairs,
    with_spatial_relations,
)
from roofmatch.session import run_together
from roofmatch.sources import BOTH, DETECTED, MAPPED
from roofmatch.storage.scratch import (
    can_broadcast,
    broadcast_if_small,
    is_staged,
    stage,
    stage_and_count,
    stage_keys,
)

AREA_THRESHOLD = 0.75

UNRESOLVED = "unresolved"
COVERED = "covered"

_OUTCOMES = ("alone", "centroid", "area", UNRESOLVED)
_OUTCOME_SQL = f"""CASE WHEN by_centroid IS NULL THEN 'alone' WHEN by_centroid THEN 'centroid'
    WHEN best_ratio > {AREA_THRESHOLD}D THEN 'area' ELSE '{UNRESOLVED}' END"""
_LABEL_SQL = f"""CASE outcome WHEN 'alone' THEN source WHEN '{UNRESOLVED}' THEN outcome
    ELSE '{BOTH}' END"""


class Comparison:
    """Compares the staged features of both sources and exposes views of the result.

    Features are only compared if their ``scope`` columns are equal. The spatial join runs once, on
    first use.
    """

    def __init__(
        self, footprints: DataFrame, buildings: DataFrame, scope: Sequence[str] = ()
    ):
        self.footprints = footprints
        self.buildings = buildings
        self.scope = list(scope)

    @classmethod
    def of_outlines(
        cls, detected: DataFrame, mapped: DataFrame, scope: Sequence[str] = ()
    ) -> Self:
        """Create a comparison from the valid outlines of both sources."""
        staging_tasks = (
            partial(stage_features, outlines) for outlines in (detected, mapped)
        )
        return cls(*run_together(detected.sparkSession, staging_tasks), scope)

    @classmethod
    def around(cls, footprints: DataFrame, buildings: DataFrame) -> Self:
        """Compare a small set of footprints with a full map, filtered to the cells they cover."""
        cells = stage_keys(
            explode_to_cells(footprints).select(*CELL_COLUMNS).distinct()
        )
        return cls(footprints, stage(restrict_to_cells(buildings, cells)))

    @property
    def features(self) -> DataFrame:
        """The features of both sources."""
        return self.footprints.unionByName(self.buildings, allowMissingColumns=True)

    @property
    def links(self) -> DataFrame:
        """Per cell, the pairs of shapes that intersect or where one contains the other's centroid.

        A link represents ``n_footprints`` and ``n_buildings`` duplicates, whose lowest ids are
        ``line_id`` and ``way_id``. ``dx, dy`` is the offset from the building's centroid ``x, y``
        to the footprint's. ``area_ratio`` is the fraction of the footprint covered by the building,
        or null if the area rule doesn't apply. ``rule`` is the matching rule, or 'none'.
        """
        links, _ = self._counted_links
        return links

    @cached_property
    def _counted_links(self) -> tuple[DataFrame, int]:
        sides = explode_to_cells(self.footprints), explode_to_cells(self.buildings)
        related_pairs = with_spatial_relations(
            find_candidate_pairs(*sides, self.scope)
        ).filter("intersects OR holds_centroid")
        area_ratio = """IF(intersects AND a.geom.gtype = 'Polygon' AND b.geom.gtype = 'Polygon',
            try_divide(overlap, a.area), NULL)"""
        links = related_pairs.selectExpr(
            "* EXCEPT (a, b)",
            "a.shape_id AS footprint_shape",
            "a.id AS line_id",
            "a.n_copies AS n_footprints",
            "a.area AS footprint_area",
            "b.shape_id AS building_shape",
            "b.id AS way_id",
            "b.n_copies AS n_buildings",
            "b.area AS building_area",
            "b.x",
            "b.y",
            "a.x - b.x AS dx",
            "a.y - b.y AS dy",
            f"{area_ratio} AS area_ratio",
            f"""CASE WHEN holds_centroid THEN 'centroid'
                WHEN {area_ratio} > {AREA_THRESHOLD}D THEN 'area' ELSE 'none' END AS rule""",
        )
        return stage_and_count(links)

    def _if_few(self, df: DataFrame) -> DataFrame:
        # The link count bounds the broadcast size, so df must have at most one row per link.
        _, n_links = self._counted_links
        return broadcast_if_small(df, n_links)

    def contacts(self) -> DataFrame:
        """Return the links whose shapes intersect."""
        return self.links.filter("intersects")

    def overlaps(self) -> DataFrame:
        """Return the distinct pairs of intersecting shapes with their overlap ratios and IoU."""
        pairs = deduplicate_pairs(
            self.contacts(), [*self.scope, "footprint_shape", "building_shape"]
        )
        pairs = pairs.withColumn(
            "overlap", expr(f"IF(overlap < {MIN_AREA}D, 0D, overlap)")
        )
        return pairs.selectExpr(
            "*",
            "IF(overlap = 0, 0D, overlap / footprint_area) AS detected_share",
            "IF(overlap = 0, 0D, overlap / building_area) AS mapped_share",
            "IF(overlap = 0, 0D, overlap / (footprint_area + building_area - overlap)) AS iou",
        )

    def matches(self) -> DataFrame:
        """Return the ``overlaps`` that satisfy a matching rule."""
        return self.overlaps().filter("rule != 'none'")

    def per_building(self, links: DataFrame) -> DataFrame:
        """Expand each link to one row per ``way_id`` that shares its building shape."""
        return self._per_copy(links, self.buildings, "building_shape", "way_id")

    def per_pair(self, links: DataFrame) -> DataFrame:
        """Expand each link to one row per ``line_id, way_id`` pair that it represents."""
        links = self._per_copy(links, self.footprints, "footprint_shape", "line_id")
        return self.per_building(links)

    def _per_copy(
        self, links: DataFrame, features: DataFrame, shape_column: str, id_column: str
    ) -> DataFrame:
        ids = features.selectExpr(
            *self.scope, f"shape_id AS {shape_column}", f"id AS {id_column}"
        )
        return links.drop(id_column).join(ids, [shape_column, *self.scope])

    def verdicts(self, *extra_aggregates: str) -> DataFrame:
        """Return the ``outcome`` for each cell and candidate ``building_shape``.

        ``extra_aggregates`` are additional SQL aggregates over the links that the rules evaluate.
        """
        footprint_key = ["footprint_shape", *self.scope, *CELL_COLUMNS]
        candidates = self._if_few(self.contacts().selectExpr(*footprint_key))
        centroid_only_links = self.links.filter("NOT intersects").join(
            candidates, footprint_key, "left_semi"
        )
        return (
            self.contacts()
            .unionByName(centroid_only_links)
            .groupBy(*self.scope, *CELL_COLUMNS, "building_shape")
            .agg(
                expr("bool_or(intersects) AS is_candidate"),
                expr("bool_or(holds_centroid) AS by_centroid"),
                expr("max(area_ratio) AS best_ratio"),
                *map(expr, extra_aggregates),
            )
            .filter("is_candidate")
            .selectExpr("*", f"{_OUTCOME_SQL} AS outcome")
        )

    def _lone_footprints(
        self, footprints: DataFrame, cell_columns: Sequence[str]
    ) -> DataFrame:
        intersecting_keys = self.contacts().selectExpr(
            "footprint_shape AS shape_id", *self.scope, *cell_columns
        )
        return footprints.join(
            self._if_few(intersecting_keys), intersecting_keys.columns, "left_anti"
        )

    def _labelled(self, buildings: DataFrame, cell_columns: Sequence[str]) -> DataFrame:
        group_keys = [*self.scope, *cell_columns, expr("building_shape AS shape_id")]
        aggregates = (
            expr(f"max({name}) AS {name}") for name in ("by_centroid", "best_ratio")
        )
        match_stats = self.verdicts().groupBy(*group_keys).agg(*aggregates)
        return (
            skew_join(
                buildings,
                self._if_few(match_stats),
                ["shape_id", *self.scope, *cell_columns],
                "left",
            )
            .selectExpr(
                "* EXCEPT (by_centroid, best_ratio)", f"{_OUTCOME_SQL} AS outcome"
            )
            .selectExpr("*", f"{_LABEL_SQL} AS label")
        )

    def unmapped(self) -> DataFrame:
        """Return the footprints that don't intersect any building."""
        return self._lone_footprints(self.footprints, ())

    def labelled_buildings(self) -> DataFrame:
        """Return every building with its best ``outcome`` across all cells, and its ``label``.

        The label is 'osm' if the outcome is 'alone', 'both' for a match, otherwise 'unresolved'.
        """
        return self._labelled(self.buildings, ())

    def rows(self, keep_unresolved: bool = False) -> DataFrame:
        """Return per-cell results: 'alone' features keep their source, matched buildings get 'both'.

        If there are too many links to broadcast, only the feature keys are joined to them. This
        requires features that are staged, or stored using ``as_single_cell_features`` and
        ``with_row_numbers``.
        """
        _, n_links = self._counted_links
        explode_fn = (
            explode_to_cells
            if can_broadcast(n_links)
            else _explode_cells_with_row_numbers
        )
        footprints, buildings = sides = explode_fn(self.footprints), explode_fn(
            self.buildings
        )
        unmapped = self._lone_footprints(footprints, CELL_COLUMNS)
        labelled = self._labelled(buildings, CELL_COLUMNS)
        joined = _build_result_rows(unmapped, labelled, keep_unresolved).drop(ROW_NO)
        if can_broadcast(n_links) or not all(ROW_NO in side.columns for side in sides):
            return joined
        unmapped = unmapped.withColumn("outcome", lit("alone"))
        join_tasks = (
            partial(
                join_by_row_number, footprints, unmapped, "outcome", (COVERED, "alone")
            ),
            partial(join_by_row_number, buildings, labelled, "outcome", _OUTCOMES),
        )
        footprints, buildings = run_together(footprints.sparkSession, join_tasks)
        labelled = buildings.selectExpr("*", f"{_LABEL_SQL} AS label")
        result = _build_result_rows(
            footprints.filter("outcome = 'alone'"), labelled, keep_unresolved
        )
        return result.select(*joined.columns)

    def distinct_rows(self, keep_unresolved: bool = False) -> DataFrame:
        """Return at most one result row per feature, regardless of how many cells it covers."""
        return _build_result_rows(
            self.unmapped(), self.labelled_buildings(), keep_unresolved
        )

    def tagged_footprints(self, *attributes: str) -> DataFrame:
        """Return every footprint with ``n_touching``, ``n_matched`` and ``has_osm``.

        ``way_id`` is the lowest matched building id. The string ``attributes`` are copied from
        that building.
        """
        match_stats = self.overlaps().groupBy(
            *self.scope, expr("footprint_shape AS shape_id")
        )
        match_stats = match_stats.agg(
            expr("sum(n_buildings) AS n_touching"),
            expr("sum(IF(rule = 'none', 0, n_buildings)) AS n_matched"),
            expr("min(IF(rule = 'none', NULL, way_id)) AS way_id"),
        )
        if attributes:
            building_attributes = self.buildings.selectExpr(
                *self.scope, "id AS way_id", *attributes
            )
            match_stats = match_stats.join(
                building_attributes, [*self.scope, "way_id"], "left"
            )
        footprints = self.footprints.drop(*attributes)
        tagged = skew_join(
            footprints, self._if_few(match_stats), ["shape_id", *self.scope], "left"
        )
        defaults = {"n_touching": 0, "n_matched": 0} | dict.fromkeys(attributes, "")
        return tagged.fillna(defaults).selectExpr("*", "n_matched > 0 AS has_osm")


def _explode_cells_with_row_numbers(features: DataFrame) -> DataFrame:
    exploded = explode_to_cells(features)
    return with_row_numbers(exploded) if is_staged(features) else exploded


def _build_result_rows(
    unmapped_footprints: DataFrame, buildings: DataFrame, keep_unresolved: bool
) -> DataFrame:
    if not keep_unresolved:
        buildings = buildings.filter(f"label != '{UNRESOLVED}'")
    buildings = buildings.withColumn(
        "source", expr(f"IF(label = '{BOTH}', label, source)")
    )
    footprints = unmapped_footprints.withColumn("outcome", lit("alone"))
    return footprints.unionByName(buildings.drop("label"), allowMissingColumns=True)


def count_by_value(column: str, *values: str) -> list[Column]:
    """Build one ``n_<value>`` aggregate per value, counting the rows where ``column`` equals it."""
    return [expr(f"count_if({column} = '{value}') AS n_{value}") for value in values]


def count_by_source(results: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count the result rows in each group as ``n_bing``, ``n_osm`` and ``n_both``."""
    return results.groupBy(*group_keys).agg(
        *count_by_value("source", DETECTED, MAPPED, BOTH)
    )
