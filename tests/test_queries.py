"""Test queries with exact results against brute-force references and, where available, SQL."""

import pytest

from roofmatch.plans import ingest, regions, updates
from tests.support import assert_same_rows, run_duckdb_query

EXACT_QUERIES = {
    "ingest": """read_footprints read_footprint_archives audit_footprint_lines invalid_geometries
        normalize_geometries building_measures assemble_ways mapped_buildings
        assemble_relation_buildings""",
    "compare": """diff_rows diff_keep_unresolved diff_dedup building_cells cell_counts
        intersecting_pairs pair_overlaps unmatched_buildings match_by_centroid match_by_area
        tag_footprints_has_osm""",
    "coverage": """region_coverage coverage_by_zoom top_gap_cells match_rate_by_type
        match_rate_by_contributor area_threshold_sweep""",
    "quality": """cell_border_conflicts merged_and_split_buildings overlap_clusters
        same_source_overlaps nearest_mapped_building imagery_offsets align_imagery
        match_gain_from_alignment rule_accuracy vanished_buildings""",
    "conflation": """conflated_buildings import_candidates one_to_one_matches
        dissolve_building_blocks split_dense_tiles unmapped_settlements""",
    "tiles": """tile_bins tile_weighted_centroids pyramid_by_centroid pack_tiles compare_tile_sets
        clip_to_tiles coalesce_tile_features hilbert_ordered_output""",
    "regions": "cut_region_extracts diff_by_region region_tile_sets",
    "updates": """apply_map_changes upsert_footprint_releases release_changes
        refresh_diff_after_edits refresh_tiles_after_edits label_transitions
        daily_coverage_history""",
}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(ingest.assemble_ways, ingest.ASSEMBLED_WAYS_SQL, id="ways"),
        pytest.param(
            regions.cut_region_extracts, regions.EXTRACT_SIZES_SQL, id="extracts"
        ),
        pytest.param(
            updates.apply_map_changes, updates.EDITED_ELEMENTS_SQL, id="edits"
        ),
    ],
)
def test_query_matches_reference_sql(spark, land, query, sql):
    assert_same_rows(query(spark, land.folder), run_duckdb_query(sql, land.folder))
