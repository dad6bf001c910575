"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Two similar sets share a shingle in their prefixes under any global ordering of the shingles. The
join applies this prefix filter under several orderings before it verifies a candidate pair:

1. Shingles are counted over the whole corpus and ordered rarest first. The prefix of most documents
   then holds only shingles unique to that document, so those documents are pruned.
2. Identical sets are deduplicated. All sets with a given shingle in their prefix are grouped by its
   pivot, which a cluster of similar sets shares for nearly all shingles. No pairs are enumerated.
3. Each pivot group is split into tiles of bounded size. Within a tile, the remaining prefix filters
   are intersected with the first, and the candidates are verified (see ``prefix_filters``).
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from roofmatch.llm import prefix_filters
from roofmatch.llm.blocks import (
    TextBlock,
    group_start_mask,
    list_array_from_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from roofmatch.llm.shared_keys import HOT_KEY_THRESHOLD, summarize_shared_keys
from roofmatch.llm.shingles import describe_shingles, list_shingles, shingle_sets
from roofmatch.llm.tables import stage_table
from roofmatch.operators.components import connected_components
from roofmatch.operators.skew import skew_join
from roofmatch.storage.scratch import broadcast_if_small, stage_and_count, stage_keys

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
N_ORDERS = 3
# A tile holds two blocks. A set's weight is its size plus an overhead that also caps sets per block.
BLOCK_WEIGHT = 400_000
_WEIGHT_SQL = "size + 1000"


class JaccardJoin:
    """Match documents whose sets of ``width``-word shingles are at least ``percent`` similar.

    Tokenization and shingling follow ``shingle_sets``; shingles are compared by 64-bit hashes. A
    null or wordless text has an empty set and never matches, nor does a row with a null id. Texts
    are never truncated. Rows are deduplicated by id, keeping the lexicographically greatest text.
    The threshold is inclusive. Other columns are ignored, and an empty input produces an empty
    result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        percent: int = SIMILARITY_PERCENT,
        n_orders: int = N_ORDERS,
        block_weight: int = BLOCK_WEIGHT,
        hot_occurrences: int = HOT_KEY_THRESHOLD,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "a shingle needs a word, and a similarity is from 1 to 100 percent"
            )
        self._percent = percent
        self._n_orders = n_orders
        self._block_weight = block_weight
        docs = _deduplicate_by_id(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
        shingle_stats = docs.withColumn("set", describe_shingles("text", width))
        self._documents = stage_table(shingle_stats.select("doc_id", "set.*"))

        rarest_shingles = _find_rarest_shared_shingles(
            docs.dropna(subset="doc_id"), width, percent, hot_occurrences
        )
        self._prefixes = stage_table(
            _distinct_prefixes(self._documents, rarest_shingles, percent)
        )
        candidates = docs.join(
            stage_keys(self._prefixes.select("doc_id")), "doc_id", "left_semi"
        )
        shingled = candidates.select(
            "doc_id", list_shingles("text", width).alias("shingles")
        )
        self._sets = stage_table(shingled)

    def copies(self) -> DataFrame:
        """Return ``doc_id, first_id`` for each document whose set duplicates that of a smaller id."""
        canonical_ids = self._prefixes.selectExpr("digest", "doc_id AS first_id")
        members = self._documents.select("doc_id", "digest").join(
            canonical_ids, "digest"
        )
        return members.filter("doc_id != first_id").drop("digest")

    def pairs(self) -> DataFrame:
        """Return ``u, v, n_common, n_either`` for all similar pairs of distinct sets.

        Each set is identified by its smallest id; ``copies`` returns the others. The output is
        quadratic in the number of near-duplicates, so prefer ``classes`` unless the pairs are needed.
        """
        tiles = _expand_block_pairs(self._groups().selectExpr("*", "n_blocks AS n_met"))
        return self._per_tile(
            tiles, prefix_filters.find_similar_pairs, prefix_filters.PAIR_SCHEMA
        ).distinct()

    def classes(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id``, labelling each component by its smallest id.

        Pairs that are already connected are skipped, so the cost is linear in the number of
        near-duplicates. Each block of a group is first compared only with block 0, which connects
        most sets to the group's core. Only the remaining sets are then compared with all blocks.
        """
        find_tile_components = partial(
            self._per_tile,
            function=prefix_filters.find_connected_components,
            schema=prefix_filters.MEMBER_SCHEMA,
        )
        tile_ids_sql = (
            "IF(block = 0, sequence(1, greatest(n_blocks - 1, 1)), array(block))"
        )
        tiles = self._groups().selectExpr(
            "*", f"explode({tile_ids_sql}) AS tile", "int(NULL) AS side"
        )
        members = stage_table(find_tile_components(tiles))
        unresolved = _assign_blocks(members.filter("n_blocks > 2"), self._block_weight)
        links = members.union(
            find_tile_components(_expand_block_pairs(unresolved))
        ).filter("doc_id != component")
        edges = links.selectExpr("doc_id AS u", "component AS v").union(self.copies())
        labels = stage_table(connected_components(stage_table(edges)))

        component_ids = labels.groupBy("component").agg(
            expr("min(node) AS component_id")
        )
        doc_components = skew_join(
            labels, component_ids, ["component"]
        ).withColumnRenamed("node", "doc_id")
        return self._documents.join(doc_components, "doc_id", "left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
        )

    def _groups(self) -> DataFrame:
        """Return ``MEMBER_SCHEMA`` rows with their ``block`` for pivot groups with multiple sets."""
        members = self._prefixes.selectExpr("*", "explode(pivots) AS pivot")
        group_stats = members.groupBy("pivot").agg(
            expr(f"ceil(sum({_WEIGHT_SQL}) / {self._block_weight}) AS n_blocks"),
            expr("min(size) AS least"),
            expr("count(*) AS n_sets"),
        )
        can_match_sql = (
            f"n_shared * {100 + self._percent} >= {self._percent} * (size + least)"
        )
        candidates = skew_join(
            members, group_stats.filter("n_sets > 1"), ["pivot"]
        ).filter(can_match_sql)
        block_sql = "pmod(xxhash64(doc_id), n_blocks) AS block"
        return candidates.selectExpr(
            "*", block_sql, "doc_id AS component", "false AS in_core"
        )

    def _per_tile(self, tiles: DataFrame, function: Callable, schema: str) -> DataFrame:
        """Join members to their shingle sets and apply ``function`` to each ``pivot, tile`` group."""
        percent, n_orders = self._percent, self._n_orders
        return (
            tiles.select(
                "tile",
                "block",
                "side",
                *StructType.fromDDL(prefix_filters.MEMBER_SCHEMA).names,
            )
            .join(self._sets, "doc_id")
            .groupBy("pivot", "tile")
            .applyInArrow(lambda tile: function(tile, percent, n_orders), schema)
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the rows with the smallest id in each component. ``options`` go to ``JaccardJoin``."""
    components = JaccardJoin(docs, **options).classes()
    duplicate_ids = stage_keys(
        components.filter("doc_id != component_id").select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").to(docs.schema)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    duplicate_ids, n_duplicate_ids = stage_and_count(
        docs.groupBy("doc_id").count().filter("count > 1")
    )
    if not n_duplicate_ids:
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids, n_duplicate_ids)
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text"))
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)


def _find_rarest_shared_shingles(
    docs: DataFrame, width: int, percent: int, hot_occurrences: int
) -> DataFrame:
    """Return ``doc_id, n_shared, keys, pivots``, rarest first, up to the maximum prefix length."""

    def extract_shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        offsets, shingles = shingle_sets(block, width)
        return np.repeat(np.arange(len(block)), np.diff(offsets)), shingles

    def select_rarest(
        doc_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray, pivots: np.ndarray
    ):
        order = np.lexsort([pivots, counts.astype(np.uint64) << 32 | keys, doc_ids])
        doc_starts = np.flatnonzero(group_start_mask(doc_ids[order]))
        n_shared = np.diff(doc_starts, append=len(doc_ids))
        lengths = n_shared * (100 - percent) // 100 + 1
        offsets = lengths_to_offsets(lengths)
        prefix_indices = order[concat_ranges(doc_starts, lengths)]
        return pa.record_batch(
            {
                "doc_id": doc_ids[order[doc_starts]],
                "n_shared": n_shared,
                "keys": list_array_from_offsets(
                    offsets, keys[prefix_indices].view(np.int32)
                ),
                "pivots": list_array_from_offsets(offsets, pivots[prefix_indices]),
            }
        )

    schema = "doc_id bigint, n_shared bigint, keys array<int>, pivots array<bigint>"
    return summarize_shared_keys(
        docs, extract_shingles, select_rarest, schema, hot_occurrences
    )


def _distinct_prefixes(
    documents: DataFrame, rarest_shingles: DataFrame, percent: int
) -> DataFrame:
    """Return ``digest, doc_id, size, n_shared, prefix, pivots`` per set with enough shared shingles.

    Shingles unique to a set come first in its prefix but cannot match, so they are omitted.
    """
    length_sql = f"int(n_shared - (size * {percent} + 99) DIV 100 + 1)"
    summary_sql = f"""first(struct(size, n_shared, slice(keys, 1, {length_sql}) AS prefix,
        array_distinct(slice(pivots, 1, {length_sql})) AS pivots)) AS about"""
    candidates = documents.join(rarest_shingles, "doc_id").filter(f"{length_sql} > 0")
    distinct_sets = candidates.groupBy("digest").agg(
        expr("min(doc_id) AS doc_id"), expr(summary_sql)
    )
    return distinct_sets.select("digest", "doc_id", "about.*")


def _assign_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Add ``block`` and ``n_met``. Core blocks come last and are paired only with non-core blocks."""
    block_counts = members.groupBy("pivot").agg(
        expr(f"ceil(sum(IF(in_core, {_WEIGHT_SQL}, 0)) / {block_weight}) AS n_inside"),
        expr(f"ceil(sum(IF(in_core, 0, {_WEIGHT_SQL})) / {block_weight}) AS n_outside"),
    )
    return skew_join(
        members, block_counts.filter("n_outside > 0"), ["pivot"]
    ).selectExpr(
        "*",
        """IF(in_core, n_outside + pmod(xxhash64(doc_id), n_inside),
            pmod(xxhash64(doc_id), n_outside)) AS block""",
        "n_outside + IF(in_core, 0, n_inside) AS n_met",
    )


def _expand_block_pairs(members: DataFrame) -> DataFrame:
    """Add ``tile`` and ``side``, pairing each ``block`` with its group's first ``n_met`` blocks."""
    return members.selectExpr(
        "*", "explode(sequence(0, n_met - 1)) AS other"
    ).selectExpr(
        "*",
        "shiftleft(least(block, other), 32) + greatest(block, other) AS tile",
        "nullif(block, other) AS side",
    )
