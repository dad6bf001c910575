"""Test that writing and refreshing a stored comparison avoids shuffling unaffected data."""

import pytest

from roofmatch.jobs.stored_comparison import StoredComparison
from roofmatch.operators.comparison import Comparison
from roofmatch.plans import inputs
from roofmatch.plans.compare import ROW_COLUMNS
from roofmatch.storage import scratch
from roofmatch.storage.key_ranges import KeyRanges
from roofmatch.storage.store import Store
from tests.bruteforce import outputs, updates
from tests.bruteforce.land import ReferenceDataset
from tests.bruteforce.plane import box
from tests.support import assert_same_rows
from tests.village import U_SHAPE, DatasetBuilder


@pytest.fixture(scope="module")
def street(tmp_path_factory, sample_dir):
    """Build a dataset with 40 unaffected buildings, plus edits that relabel unedited neighbours."""
    builder = DatasetBuilder()
    for x in range(0, 800, 20):
        builder.footprint(box(x, 0, x + 9, 9))
        builder.building(box(x + 1, 1, x + 10, 10))

    builder.new_plot()
    builder.building(U_SHAPE)
    builder.footprint(box(8, 7, 22, 21))
    builder.footprint(box(-9, 11, 2, 18))
    builder.element(
        "way",
        hour=1,
        id=builder.building(box(20, 19, 25, 26)),
        version=2,
        visible=False,
    )

    builder.new_plot()
    builder.way(builder.nodes(U_SHAPE), {"building": "yes"}, hour=1)
    builder.footprint(box(8, 7, 22, 21))
    builder.footprint(box(-9, 11, 2, 18))
    builder.way(
        builder.nodes(box(20, 19, 25, 26)), {"building": "shed"}, hour=2, version=3
    )

    builder.new_plot()
    builder.footprint(box(0, 0, 700, 700))
    builder.building(box(650, 650, 660, 660))
    builder.element(
        "way", hour=1, id=builder.building(box(5, 5, 15, 15)), version=2, visible=False
    )

    builder.new_plot(north=5_003_007)
    builder.footprint(box(650, 650, 660, 660))
    builder.way(builder.nodes(box(0, 0, 700, 700)), {"building": "hall"}, hour=1)
    return ReferenceDataset(
        builder.write(tmp_path_factory.mktemp("street"), sample_dir)
    )


def create_stored_diff(spark, dataset, folder, with_tiles=False):
    stored = StoredComparison(Store(spark, str(folder)))
    stored.create(
        inputs.lines(spark, dataset.folder),
        inputs.elements(spark, dataset.folder),
        with_tiles,
    )
    return stored


def test_refresh_compares_only_affected_features(spark, street, tmp_path, monkeypatch):
    stored = create_stored_diff(spark, street, tmp_path)
    edits_df = inputs.edits(spark, street.folder)
    original_rows = Comparison.rows
    feature_counts = []

    def spy_rows(comparison):
        feature_counts.append(comparison.features.count())
        return original_rows(comparison)

    monkeypatch.setattr(Comparison, "rows", spy_rows)
    for batch_df in (edits_df.filter("version < 3"), edits_df.filter("version = 3")):
        stored.refresh(batch_df)
    expected = updates.refresh_diff_after_edits(street)
    assert_same_rows(stored.rows().select(*ROW_COLUMNS, "x", "y"), expected)
    assert 0 < max(feature_counts) < 20


def test_join_prefilter_is_selective_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_KEYS", 100)
    df = spark.range(-10_000, 10_000)
    keys = KeyRanges.of(df.filter("id % 20 = 0"), "id")
    assert_same_rows(keys.pick(df), [(n,) for n in range(-10_000, 10_000, 20)])
    assert_same_rows(keys.omit(df), [(n,) for n in range(-10_000, 10_000) if n % 20])
    assert keys.sieve.passed(df).count() < 1300


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of the latest data write to each stored table."""
    original_write, plans = Store._write_folder, {}

    def spy_write(store, folder, df):
        if not folder.endswith("-keys"):
            plans[folder.split("/")[0]] = (
                df._jdf.queryExecution().executedPlan().toString()
            )
        original_write(store, folder, df)

    monkeypatch.setattr(Store, "_write_folder", spy_write)
    return plans


def test_large_batch_replaces_tiles_without_range_partitioning(
    spark, land, tmp_path, monkeypatch, write_plans
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_KEYS", 3)
    stored = create_stored_diff(spark, land, tmp_path, with_tiles=True)
    assert "rangepartitioning" not in write_plans["tiles"]
    stored.refresh(inputs.edits(spark, land.folder))
    assert "rangepartitioning" not in write_plans["tiles"]
    assert_same_rows(
        stored.tiles().drop("geom"), outputs.tile_features(land.edited_diff.rows)
    )


def test_initial_tables_are_written_without_shuffle(
    spark, street, tmp_path, write_plans
):
    create_stored_diff(spark, street, tmp_path)
    assert "rangepartitioning" not in write_plans.pop("rows")
    assert write_plans.keys() == {"elements", "uses", "footprints", "buildings"}
    assert not [table for table, plan in write_plans.items() if " Exchange " in plan]
