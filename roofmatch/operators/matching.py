"""Greedy one-to-one matching: best pairs first, using each footprint and building at most once."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roofmatch.operators.comparison import Comparison
from roofmatch.operators.components import connected_components
from roofmatch.operators.copies import rank_duplicates
from roofmatch.operators.skew import skew_join, with_group_rank
from roofmatch.storage.scratch import stage, stage_and_count

PAIRS_PER_TASK = 1_000_000
# Cross join the duplicates of two matched shapes if either has at most this many.
MAX_CROSS_JOIN_DUPLICATES = 8

_RANK_COLUMNS = ("cost", "line_id", "way_id")
_PAIR_KEY = ("line_id", "way_id")


def match_one_to_one(comparison: Comparison) -> DataFrame:
    """Select one-to-one matches by descending IoU and return ``line_id, way_id, iou, rule``."""
    columns = ("-round(iou, 6) AS cost", *_PAIR_KEY, "iou", "rule")
    matches = comparison.matches()
    is_hot_pair = f"least(n_footprints, n_buildings) > {MAX_CROSS_JOIN_DUPLICATES}"
    pairs = comparison.per_pair(matches.filter(f"NOT {is_hot_pair}"))
    pairs = pairs.selectExpr(*columns)
    if comparison.links.filter(is_hot_pair).count():
        duplicate_pairs = _expand_duplicate_pairs(
            comparison, matches.filter(is_hot_pair)
        )
        pairs = pairs.unionByName(duplicate_pairs.selectExpr(*columns))
    return match_greedily(pairs).drop("cost")


def _expand_duplicate_pairs(
    comparison: Comparison, hot_matches: DataFrame
) -> DataFrame:
    """Expand matches between heavily duplicated shapes into only the pairs that could be selected.

    Duplicates are matched in id order, so the n-th footprint pairs with the n-th building, offset
    by at most the number of duplicates that could be matched to other shapes.
    """
    for shape_col, count_col in (
        ("footprint_shape", "n_buildings"),
        ("building_shape", "n_footprints"),
    ):
        match_counts = (
            comparison.matches()
            .groupBy(shape_col)
            .agg(expr(f"sum({count_col}) AS all_{count_col}"))
        )
        hot_matches = skew_join(hot_matches, match_counts, [shape_col])
    footprints = rank_duplicates(comparison.footprints).toDF(
        "footprint_shape", "line_id", "nth"
    )
    buildings = rank_duplicates(comparison.buildings).toDF(
        "building_shape", "way_id", "copy_no"
    )
    min_rank = "nth - (all_n_buildings - n_buildings)"
    max_rank = "nth + (all_n_footprints - n_footprints)"
    return (
        hot_matches.drop(*_PAIR_KEY)
        .join(footprints, "footprint_shape")
        .selectExpr("*", f"explode(sequence({min_rank}, {max_rank})) AS copy_no")
        .join(buildings, ["building_shape", "copy_no"])
    )


def match_greedily(pairs: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Select pairs in ``cost, line_id, way_id`` order, skipping any with an already matched id.

    A pair that ranks first for both of its ids is always selected. Finding these mutual best pairs
    takes two aggregations and is repeated as long as it halves the remaining pairs. That leaves
    long chains, which are split into independent connected components. Each component is scanned
    sequentially, ``pairs_per_task`` pairs at a time.
    """
    pairs, n_pending = stage_and_count(pairs)
    round_matches, is_halving = [pairs.limit(0)], True
    while n_pending:
        if is_halving:
            selected = _find_mutual_best_pairs(pairs)
        else:
            ranked = with_group_rank(
                _with_component_ids(pairs), ["component"], _RANK_COLUMNS
            )
            selected = _match_within_components(
                ranked.filter(f"place <= {pairs_per_task}")
            )
        round_matches.append(stage(selected.select(*pairs.columns)))
        for id_col in _PAIR_KEY:
            pairs = pairs.join(round_matches[-1].select(id_col), id_col, "left_anti")
        pairs, n_remaining = stage_and_count(pairs)
        is_halving = 2 * n_remaining <= n_pending
        n_pending = n_remaining
    return reduce(DataFrame.unionByName, round_matches)


def _find_mutual_best_pairs(pairs: DataFrame) -> DataFrame:
    fields_sql = ", ".join(
        [*_RANK_COLUMNS, *(name for name in pairs.columns if name not in _RANK_COLUMNS)]
    )
    best_per_footprint, best_per_building = (
        pairs.groupBy(id_col)
        .agg(expr(f"min(struct({fields_sql})) AS pair"))
        .select("pair.*")
        for id_col in _PAIR_KEY
    )
    return best_per_footprint.join(best_per_building, list(_PAIR_KEY), "left_semi")


def _with_component_ids(pairs: DataFrame) -> DataFrame:
    keyed = pairs.selectExpr("*", "'line ' || line_id AS node")
    edges = keyed.selectExpr("node AS u", "'way ' || way_id AS v")
    return skew_join(keyed, connected_components(edges), ["node"]).drop("node")


def _match_within_components(pairs: DataFrame) -> DataFrame:
    sorted_pairs = pairs.repartition("component").sortWithinPartitions(
        "component", *_RANK_COLUMNS
    )
    return sorted_pairs.mapInArrow(_select_disjoint_pairs, pairs.schema)


def _select_disjoint_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_component = None
    matched_footprints = set()
    matched_buildings = set()
    for batch in batches:
        mask = []
        columns = (batch[name].to_pylist() for name in ("component", *_PAIR_KEY))
        for component, line_id, way_id in zip(*columns):
            if component != current_component:
                current_component = component
                matched_footprints = set()
                matched_buildings = set()
            mask.append(
                line_id not in matched_footprints and way_id not in matched_buildings
            )
            if mask[-1]:
                matched_footprints.add(line_id)
                matched_buildings.add(way_id)
        yield batch.filter(pa.array(mask, pa.bool_()))
