"""Streaming jobs that consume the OSM edit feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from roofmatch.functions.tags import has_building_tag
from roofmatch.jobs.stored_comparison import StoredComparison
from roofmatch.operators.edits import ELEMENT_KEY
from roofmatch.operators.features import build_valid_features
from roofmatch.sources import ways
from roofmatch.storage.key_ranges import KeyRanges
from roofmatch.storage.scratch import stage
from roofmatch.storage.store import Change, Store
from roofmatch.streaming.commits import commit_batches

_HOUR_MICROS = 3_600_000_000
_EDIT_COUNTS = {
    "n_created": "visible AND version = 1",
    "n_modified": "visible AND version != 1",
    "n_deleted": "NOT visible",
}


def _deduplicate_edits(edits: DataFrame) -> DataFrame:
    return edits.dropDuplicates([*ELEMENT_KEY, "version"])


def track_latest_elements(edits: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each edited element's highest version and its ``n_versions`` into 'latest'."""
    payload = struct(*(name for name in edits.columns if name not in ELEMENT_KEY))
    latest = (
        _deduplicate_edits(edits)
        .groupBy(*ELEMENT_KEY)
        .agg(max_by(payload, "version").alias("row"), expr("count(*) AS n_versions"))
        .select(*ELEMENT_KEY, "row.*", "n_versions")
    )

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        return {"latest": Change(batch_df, ELEMENT_KEY)}

    return commit_batches(latest, store, build_changes, "update")


def count_building_edits(
    edits: DataFrame, snapshot: DataFrame, store: Store, max_delay_hours: int = 24
) -> DataStreamWriter:
    """Maintain counts of created, modified and deleted building ways per UTC edit hour in 'hours'.

    A way counts as a building if either the edit or the snapshot tags it as one, since deletions
    have no tags. Edits published more than ``max_delay_hours`` after they were made are routed to
    'too_late' instead. Unlike a watermark, this check depends only on the row, so the counts are
    independent of batching. The first run stores the snapshot's building ids, sorted for lookups.
    """
    if not store.has("known"):
        building_ids = ways.filter_tagged_buildings(snapshot).select("id").distinct()
        store.commit({"known": Change(building_ids, order=["id"])})
    edited_micros = "unix_micros(edited_at)"
    is_late = f"unix_micros(published_at) - {edited_micros} > {max_delay_hours * _HOUR_MICROS}"
    hour_expr = f"timestamp_micros({edited_micros} - pmod({edited_micros}, {_HOUR_MICROS})) AS hour_start"

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        known_ids = KeyRanges.of(batch_df, "id").pick(store.read("known"))
        known_ids = known_ids.withColumn("was_building", lit(True))
        building_edits = batch_df.join(known_ids, "id", "left").filter(
            col("was_building") | has_building_tag()
        )
        building_edits = stage(building_edits.drop("was_building"))

        indicators = (
            f"bigint({condition}) AS {name}" for name, condition in _EDIT_COUNTS.items()
        )
        counts = building_edits.filter(f"NOT {is_late}").selectExpr(
            hour_expr, *indicators
        )
        if store.has("hours"):
            counts = counts.unionByName(
                store.read("hours").join(counts, "hour_start", "left_semi")
            )
        hourly_counts = counts.groupBy("hour_start").agg(
            *(F.sum(n).alias(n) for n in _EDIT_COUNTS)
        )
        late_edits = building_edits.filter(is_late).hint("rebalance")
        return {
            "hours": Change(hourly_counts, ["hour_start"]),
            "too_late": Change(late_edits),
        }

    return commit_batches(
        _deduplicate_edits(edits.filter("type = 'way'")), store, build_changes
    )


def assemble_new_buildings(
    edits: DataFrame, snapshot: DataFrame, store: Store
) -> DataStreamWriter:
    """Append each new building to 'buildings' once its way and all of its nodes are available.

    Only first versions are processed. Node positions in the snapshot take precedence over the
    feed. ``complete_at`` is the latest publication time among the rows the building depends on.

    'nodes' stores nodes from both sources by id. Incomplete ways are buffered in 'waiting', and
    'wanted' indexes them by node id, so each batch reads only the affected ways and nodes.
    """
    if not store.has("nodes"):
        store.commit({"nodes": Change(_get_snapshot_nodes(snapshot), order=["ref"])})
    complete_at = expr(
        "max(greatest(way.published_at, node_published_at)) AS complete_at"
    )

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        batch_nodes = ways.get_node_positions(
            batch_df, "published_at AS node_published_at"
        )
        batch_refs = KeyRanges.of(batch_nodes, "ref")
        stored_nodes = store.read("nodes")
        new_nodes = stage(
            batch_nodes.join(batch_refs.pick(stored_nodes), "ref", "left_anti")
        )
        candidate_ways = new_ways = ways.get_building_ways(batch_df, "published_at")
        if store.has("waiting"):
            affected_ids = KeyRanges.of(batch_refs.pick(store.read("wanted")), "id")
            candidate_ways = candidate_ways.unionByName(
                affected_ids.pick(store.read("waiting"))
            )
        candidate_ways = stage(candidate_ways)

        required_refs = KeyRanges.of(
            candidate_ways.selectExpr("explode(refs) AS ref"), "ref"
        )
        node_positions = required_refs.pick(stored_nodes.unionByName(new_nodes)).dropna(
            subset=["x", "y"]
        )
        assembled = stage(
            ways.assemble_geometries(candidate_ways, node_positions, complete_at).drop(
                "published_at"
            )
        )
        pending_ways = new_ways.join(
            assembled.filter("n_missing > 0"), "id", "left_semi"
        )
        return {
            "buildings": Change(build_valid_features(ways.as_outlines(assembled))),
            "nodes": Change(new_nodes),
            "waiting": Change(
                pending_ways, ["id"], assembled.filter("n_missing = 0"), order=["id"]
            ),
            "wanted": Change(
                pending_ways.selectExpr("explode(refs) AS ref", "id"),
                order=["ref", "id"],
            ),
        }

    first_versions = _deduplicate_edits(edits.filter("visible AND version = 1"))
    return commit_batches(first_versions, store, build_changes)


def maintain_comparison(
    edits: DataFrame, comparison: StoredComparison
) -> DataStreamWriter:
    """Apply each batch to a stored comparison. Versions make replays idempotent without state."""
    return commit_batches(edits, comparison.store, comparison.changes_for)


def _get_snapshot_nodes(snapshot: DataFrame) -> DataFrame:
    """Return all snapshot nodes, even those without a position, since they override the feed."""
    position_exprs = "id AS ref", "double(lon) AS x", "double(lat) AS y"
    null_published_at = "timestamp(NULL) AS node_published_at"
    return snapshot.filter("type = 'node'").selectExpr(
        *position_exprs, null_published_at
    )
