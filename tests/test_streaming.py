"""Streaming results match batch results despite out-of-order input and a mid-commit crash."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roofmatch.functions.grid import CELL_COLUMNS
from roofmatch.jobs.stored_comparison import StoredComparison
from roofmatch.plans import inputs
from roofmatch.plans.compare import ROW_COLUMNS
from roofmatch.sources.tables import SCHEMAS
from roofmatch.storage.store import Store
from roofmatch.streaming import edits, footprints
from tests.bruteforce import streams, updates
from tests.bruteforce.land import classify, distinct
from tests.support import CrashingStore, assert_same_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def scans(spark, store, monkeypatch, capsys):
    """Record the table name and pushed filters of each store scan in checkpointed query plans."""
    dataframe_cls = type(spark.range(0))
    recorded_scans = []
    checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        df.explain("formatted")
        scan_pattern = rf"Location: .*{re.escape(store.path)}/(\w+)/\w+[],].*\n(PushedFilters: .*)?"
        recorded_scans.extend(re.findall(scan_pattern, capsys.readouterr().out))
        return checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return recorded_scans


def assert_scans_are_filtered(scans, **keys):
    assert {table for table, _ in scans} == keys.keys()
    for table, filters in scans:
        assert re.search(rf"(In|Equal|EqualTo)\(({keys[table]}),", filters), table


@pytest.fixture
def replay(spark, land, store, tmp_path):
    """Run ``job(stream, store)`` on three shuffled batches, crash in the second, and restart."""

    def run(table_name, job, crash_after_publishing, setup_commits=0):
        table = pq.read_table(f"{land.folder}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        shuffled_indices = random.Random(7).sample(range(len(table)), len(table))
        input_dir.mkdir()
        for batch in range(3):
            pq.write_table(
                table.take(shuffled_indices[batch::3]), input_dir / f"{batch}.parquet"
            )
        stream = spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", 1
        )
        stream = stream.parquet(str(input_dir))
        crashing_store = CrashingStore(
            spark, store.path, setup_commits + 2, crash_after_publishing
        )
        with pytest.raises(StreamingQueryException, match="Crash"):
            job(stream, crashing_store).trigger(
                availableNow=True
            ).start().awaitTermination()
        job(stream, store).trigger(availableNow=True).start().awaitTermination()

    return run


def test_ingests_footprints_and_quarantines_invalid_lines(land, store, replay):
    replay(
        "footprint_updates", footprints.ingest_footprints, crash_after_publishing=True
    )
    stored_df = store.read("footprints").select(
        "id", *CELL_COLUMNS, "file_name", "release_no", "geom.gtype", "area"
    )
    assert_same_rows(stored_df, streams.ingested_footprints(land))
    lines = distinct(land.table("footprint_updates"), "line_id")
    line_classes = ((row["line_id"], classify(row["line"])[0]) for row in lines)
    quarantine_df = store.read("quarantine").select("line_id", "line_class")
    assert_same_rows(quarantine_df, [row for row in line_classes if row[1] != "valid"])


def test_tagged_footprints_match_batch(spark, land, store, replay, scans):
    def job(lines_df, target_store):
        return footprints.tag_footprints(
            lines_df, inputs.comparison(spark, land.folder).buildings, target_store
        )

    replay("footprint_updates", job, crash_after_publishing=False, setup_commits=1)
    assert_scans_are_filtered(scans, buildings="unit")
    tagged_df = store.read("tagged").select(
        "id", "release_no", "has_osm", "n_touching", "n_matched", "way_id"
    )
    assert_same_rows(tagged_df, streams.tagged_footprints(land))


def test_footprint_dots_match_batch(land, store, replay):
    replay("footprint_lines", footprints.track_dots, crash_after_publishing=True)
    assert_same_rows(store.read("dots"), streams.footprint_dots(land))


def test_latest_elements_match_batch(land, store, replay):
    replay("map_changes", edits.track_latest_elements, crash_after_publishing=False)
    columns = (
        "type id version visible edited_at lat lon tags.building n_versions".split()
    )
    assert_same_rows(
        store.read("latest").select(*columns), streams.latest_elements(land)
    )


def test_counts_hourly_building_edits_and_records_late_events(
    spark, land, store, replay, scans
):
    def job(changes_df, target_store):
        return edits.count_building_edits(
            changes_df, inputs.elements(spark, land.folder), target_store
        )

    replay("map_changes", job, crash_after_publishing=True, setup_commits=1)
    assert_scans_are_filtered(scans, known="id")
    assert_same_rows(store.read("hours"), streams.hourly_building_edits(land))
    late_edits = [
        (edit["id"], edit["version"])
        for edit in streams.building_edits(land, too_late=True)
    ]
    assert_same_rows(store.read("too_late").select("id", "version"), late_edits)


def test_new_buildings_match_batch(spark, land, store, replay, scans):
    def job(changes_df, target_store):
        return edits.assemble_new_buildings(
            changes_df, inputs.elements(spark, land.folder), target_store
        )

    replay("map_changes", job, crash_after_publishing=False, setup_commits=1)
    assert_scans_are_filtered(scans, nodes="ref", wanted="ref", waiting="id")
    columns = "id building_type name geom.gtype area complete_at".split()
    assert_same_rows(
        store.read("buildings").select(*columns), streams.new_buildings(land)
    )


def test_incremental_comparison_matches_batch(spark, land, store, replay, scans):
    def job(changes_df, target_store):
        return edits.maintain_comparison(changes_df, StoredComparison(target_store))

    comparison = StoredComparison(store)
    comparison.create(
        inputs.lines(spark, land.folder), inputs.elements(spark, land.folder)
    )
    replay("map_changes", job, crash_after_publishing=True)
    keys = {
        "elements": "id",
        "uses": "ref",
        "buildings": "id|unit",
        "footprints": "unit",
    }
    assert_scans_are_filtered(scans, **keys)
    assert_same_rows(
        comparison.rows().select(*ROW_COLUMNS, "x", "y"),
        updates.refresh_diff_after_edits(land),
    )
