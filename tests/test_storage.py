"""Test that store commits are atomic and intermediate results use the shared folder."""

from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from roofmatch.jobs.stored_footprints import StoredFootprints
from roofmatch.jobs.stored_map import StoredMap
from roofmatch.operators import units
from roofmatch.operators.cover import restrict_to_cells
from roofmatch.plans import inputs
from roofmatch.storage import store as store_module
from roofmatch.storage.files import Location
from roofmatch.storage.key_ranges import MAX_RANGES, KeyRanges
from roofmatch.storage.scratch import get_shared_folder
from roofmatch.storage.store import Change, Store
from tests.bruteforce import updates
from tests.support import Crash, CrashingStore, assert_same_rows, get_executed_plan


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(rows, "key int, value string").coalesce(
        1
    )


def test_commit_upserts_and_deletes_by_key(store, table):
    store.commit({"t": Change(table((1, "a"), (1, "b"), (2, "c"), (3, "d")))})
    snapshot_df = store.read("t")
    store.commit(
        {"t": Change(table((1, "e")), ["key"], replaces=table((1, ""), (2, "")))}
    )
    assert_same_rows(store.read("t"), [(1, "e"), (3, "d")])
    assert snapshot_df.count() == 4


def test_failed_commit_leaves_all_tables_unchanged(spark, store, table):
    store.commit({"t": Change(table((1, "a"))), "u": Change(table((1, "b")))}, step=1)
    change = Change(table((1, "lost")), ["key"])
    with pytest.raises(Crash):
        CrashingStore(spark, store.path, in_commit=2).commit(
            {"t": change, "u": change}, step=2
        )
    assert store.progress() == {"step": 1}
    assert_same_rows(store.read("t").union(store.read("u")), [(1, "a"), (1, "b")])


def test_merge_and_compaction_preserve_rows(store, table, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    store.commit({"t": Change(table((1, "a"), (2, "a"), (3, "a")))})
    store.commit({"t": Change(table(), ["key"], replaces=table((1, "")))})
    store.commit({"t": Change(table((2, "b"), (4, "b")), ["key"])})
    store.commit({"t": Change(table((4, "c")), ["key"])})
    expected = [(2, "b"), (3, "a"), (4, "c")]
    assert_same_rows(store.read("t"), expected)
    store.compact("t")
    assert_same_rows(store.read("t"), expected)
    assert len(store.read("t").inputFiles()) == 1


def test_merge_keeps_base_part_and_combines_deltas(store, table, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    store.commit({"t": Change(table((0, "a"), (1, "a")))})
    base_files = set(store.read("t").inputFiles())
    for value in "bcdef":
        store.commit({"t": Change(table((1, value)), ["key"])})
    data_files = {uri for uri in store.read("t").inputFiles() if "-keys/" not in uri}
    assert base_files < data_files and len(data_files - base_files) == 1
    assert_same_rows(store.read("t"), [(0, "a"), (1, "f")])


def test_append_table_limits_part_count_and_keeps_parts_sorted(
    store, table, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    for n in range(8):
        store.commit({"t": Change(table((9 - n, "a"), (n - 9, "a")), order=["key"])})
    files = [urlsplit(uri).path for uri in store.read("t").inputFiles()]
    keys_per_file = [pq.read_table(file)["key"].to_pylist() for file in files]
    assert len(files) <= 3
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert sorted(sum(keys_per_file, [])) == [*range(-9, -1), *range(2, 10)]


def test_key_ranges_select_matching_rows_and_prune_gaps(spark):
    df = spark.range(-3000, 3000).selectExpr("id * 10000 AS id")
    expected_df = df.filter("id BETWEEN -5000000 AND -3000000 OR id % 1000000 = 0")
    keys = KeyRanges.of(expected_df, "id")
    assert_same_rows(keys.pick(df), expected_df.collect())
    assert df.filter(keys.in_ranges).count() == expected_df.count() > MAX_RANGES
    assert KeyRanges.of(df.limit(0), "id").pick(df).isEmpty()


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path / "record.json"))
    location.publish_text("first")
    with pytest.raises(FileExistsError):
        location.publish_text("second")
    assert location.read_text() == "first"


def test_merge_handles_out_of_order_and_replayed_edits(spark, land, store):
    stored = StoredMap(store)
    edits_df = inputs.edits(spark, land.folder)
    stored.create(inputs.elements(spark, land.folder))
    for batch_df in (
        edits_df.filter("NOT visible OR version > 3"),
        edits_df.filter("visible"),
        edits_df,
    ):
        stored.merge(batch_df)
    expected = [row[:3] for row in updates.apply_map_changes(land)]
    assert_same_rows(stored.elements().select("type", "id", "version"), expected)


def test_late_arriving_release_does_not_overwrite_newer_release(spark, land, store):
    stored = StoredFootprints(store)
    releases_df = inputs.releases(spark, land.folder)
    stored.create(inputs.lines(spark, land.folder))
    for batch_df in (
        releases_df.filter("release_no > 2"),
        releases_df.filter("release_no = 2"),
        releases_df,
    ):
        stored.merge(batch_df)
    expected = [row[:2] for row in updates.upsert_footprint_releases(land)]
    assert_same_rows(stored.footprints().select("file_name", "id"), expected)


def test_unit_filter_is_pushed_down_and_keeps_matching_features(
    spark, land, store, capsys
):
    buildings_df = inputs.comparison(spark, land.folder).buildings
    store.commit(
        {"buildings": Change(units.cluster_by_unit(units.with_unit(buildings_df)))}
    )
    # One building spans the corner where four units meet; this cell is in one of those units.
    cells_df = spark.createDataFrame([(2048, 2047)], "cell_col int, cell_row int")
    nearby_df = store.read("buildings").filter(units.build_unit_filter(cells_df))
    assert "PushedFilters: [In(unit" in get_executed_plan(nearby_df, capsys)
    expected = [(b.id,) for b in land.map.buildings if (2048, 2047) in b.shape.cells]
    assert_same_rows(restrict_to_cells(nearby_df, cells_df).select("id"), expected)
    assert nearby_df.count() < len(land.map.buildings) / 10


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
