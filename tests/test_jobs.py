"""Test jobs end to end, from input files to output on disk."""

import json
from functools import partial
from pathlib import Path

import pytest

from roofmatch.__main__ import main
from roofmatch.functions.geometry import BBOX_COLUMNS
from roofmatch.functions.grid import TILE_COLUMNS
from roofmatch.jobs.diff import FOOTPRINT_FILES_CONF_KEY, read_output, run_diff
from roofmatch.jobs.regions import diff_regions, read_region_output
from roofmatch.jobs.resumable import build_pyramid_by_zoom, compare_in_batches
from roofmatch.jobs.stored_comparison import StoredComparison
from roofmatch.plans import conflation, ingest, inputs
from roofmatch.plans.compare import ROW_COLUMNS
from roofmatch.storage.store import Store
from tests.bruteforce import compare, outputs
from tests.bruteforce.land import classify, shape_from_geojson
from tests.bruteforce.plane import signed_area
from tests.support import Crash, CrashingStore, assert_same_rows, collect_rows
from tests.village import NEIGHBOUR_REGION, REGION, create_zip

DESCRIPTION_COLUMNS = ("source", "name", "building_type", "gtype", "n_points")


@pytest.fixture(scope="module")
def files(spark, land, tmp_path_factory):
    """Write the dataset as a map extract and as footprint files in each supported format."""
    folder = tmp_path_factory.mktemp("files")
    lines = land.table("footprint_lines")
    inputs.elements(spark, land.folder).write.orc(str(folder / "map.orc"))
    text = "".join(f"{row['line']}\n" for row in lines)
    numbered_text = "".join(f"{row['line_id']}\t{row['line']}\n" for row in lines)
    (folder / "lines.geojson").write_bytes(text.encode())
    (folder / "lines.zip").write_bytes(create_zip(lines=text))
    (folder / "numbered.geojson").write_bytes(numbered_text.encode())
    return {path.name: str(path) for path in folder.iterdir()}


def read_output_lines(folder):
    return [
        line
        for part in Path(folder).glob("part-*")
        for line in part.read_bytes().splitlines()
    ]


def test_cli_builds_pyramid_from_configured_files_by_default(
    spark, land, files, tmp_path
):
    spark.conf.set(FOOTPRINT_FILES_CONF_KEY, files["numbered.geojson"])
    table_dir = tmp_path / "table"
    publish_dir = tmp_path / "site"
    try:
        main(
            [
                files["map.orc"],
                str(table_dir),
                "--numbered-lines",
                "--publish-to",
                str(publish_dir),
            ]
        )
    finally:
        spark.conf.unset(FOOTPRINT_FILES_CONF_KEY)
    assert len(list(table_dir.glob("zoom=*"))) == 9
    tiles_df = read_output(spark, str(table_dir)).drop("geom")
    assert (
        len(list(publish_dir.rglob("*.mvt")))
        == tiles_df.select(*TILE_COLUMNS).distinct().count()
    )
    assert_same_rows(tiles_df, outputs.tile_features(land.diff.rows))


def test_dedupe_with_keep_unresolved_writes_each_building_once(
    spark, land, files, tmp_path
):
    paths = files["map.orc"], str(tmp_path), files["lines.geojson"]
    run_diff(spark, *paths, 8, "Orc", dedupe=True, keep_unresolved=True)
    output_df = read_output(spark, str(tmp_path), "Orc")
    assert output_df.filter("source != 'bing'").count() == len(land.map.buildings)


@pytest.mark.parametrize(
    "mistake",
    [
        {"extract_path": "map.parquet"},
        {"footprint_path": "lines.json"},
        {"footprint_path": None},
        {"output_format": "orc"},
        {"source": "both"},
        {"num_partitions": 0},
    ],
)
def test_invalid_parameter_raises_before_writing_output(
    spark, files, tmp_path, mistake
):
    parameters = {
        "extract_path": files["map.orc"],
        "footprint_path": files["lines.geojson"],
    }
    with pytest.raises(ValueError):
        run_diff(spark, output_path=str(tmp_path / "output"), **parameters | mistake)
    assert not (tmp_path / "output").exists()


def test_rerunning_regions_overwrites_only_their_partitions(spark, land, tmp_path):
    lines_df = inputs.lines(spark, land.folder)
    elements_df = inputs.elements(spark, land.folder)
    regions_df = inputs.regions(spark, land.folder)

    def count_by_region():
        return dict(
            read_region_output(spark, str(tmp_path))
            .groupBy("region_id")
            .count()
            .collect()
        )

    diff_regions(lines_df, elements_df, regions_df, str(tmp_path))
    expected_counts = count_by_region()
    initial_files = set(tmp_path.glob("*/part-*"))
    # Rerun the first region unchanged. The second now has no lines and covers an empty polar area.
    rerun_df = regions_df.filter(f"region_id IN ({REGION}, {NEIGHBOUR_REGION})")
    rerun_df = rerun_df.replace(50.1, 89.0, "south")
    diff_regions(
        lines_df.filter(f"region_id != {NEIGHBOUR_REGION}"),
        elements_df,
        rerun_df,
        str(tmp_path),
    )
    del expected_counts[NEIGHBOUR_REGION]
    assert count_by_region() == expected_counts
    replaced_partitions = {
        path.parent.name for path in initial_files - set(tmp_path.glob("*/part-*"))
    }
    assert replaced_partitions == {
        f"region_id={REGION}",
        f"region_id={NEIGHBOUR_REGION}",
    }


def test_interrupted_comparison_resumes_with_unfinished_units(spark, land, tmp_path):
    build_comparison = partial(inputs.comparison, spark, land.folder)
    store = Store(spark, str(tmp_path))
    with pytest.raises(Crash):
        compare_in_batches(
            CrashingStore(spark, store.path, in_commit=3), build_comparison, waves=2
        )
    committed_rows = collect_rows(store.read("rows").select(*ROW_COLUMNS))
    compare_in_batches(store, pytest.fail, waves=2)
    assert_same_rows(store.read("rows").select(*ROW_COLUMNS), compare.diff_rows(land))
    assert_same_rows(
        store.read("rows").filter("attempt = 1").select(*ROW_COLUMNS), committed_rows
    )
    assert 0 < len(committed_rows) < len(land.diff.rows)

    paths_before = set(tmp_path.rglob("*"))
    compare_in_batches(store, pytest.fail, waves=2)
    assert set(tmp_path.rglob("*")) == paths_before


def test_interrupted_pyramid_resumes_from_last_completed_zoom(spark, land, tmp_path):
    build_rows = inputs.comparison(spark, land.folder).rows
    store = Store(spark, str(tmp_path))
    with pytest.raises(Crash):
        build_pyramid_by_zoom(CrashingStore(spark, store.path, in_commit=3), build_rows)
    build_pyramid_by_zoom(store)
    tiles_df = store.read("tiles")
    assert_same_rows(
        tiles_df.drop("geom", "attempt"), outputs.tile_features(land.diff.rows)
    )
    assert_same_rows(
        tiles_df.filter("attempt = 1").select("zoom").distinct(), [(11,), (12,)]
    )


def test_pyramid_refresh_matches_full_rebuild_and_is_idempotent(spark, land, tmp_path):
    stored = StoredComparison(Store(spark, str(tmp_path)))
    edits_df = inputs.edits(spark, land.folder)
    stored.create(
        inputs.lines(spark, land.folder),
        inputs.elements(spark, land.folder),
        with_tiles=True,
    )
    stored.refresh(edits_df)
    assert stored.refresh(edits_df).isEmpty()
    assert_same_rows(
        stored.tiles().drop("geom"), outputs.tile_features(land.edited_diff.rows)
    )


def test_rejected_lines_are_quarantined_unmodified(spark, land, tmp_path):
    ingest.audit_footprint_lines(spark, land.folder, str(tmp_path))
    lines = (
        (row["line_id"], row["line"], classify(row["line"])[0])
        for row in land.table("footprint_lines")
    )
    quarantine_df = spark.read.parquet(str(tmp_path)).select(
        "line_id", "line", "line_class"
    )
    assert_same_rows(quarantine_df, [line for line in lines if line[-1] != "valid"])


def test_import_files_contain_ready_footprints_in_source_coordinates(
    spark, land, tmp_path
):
    candidates_df = conflation.import_candidates(spark, land.folder, str(tmp_path))
    ready_ids = {row.line_id for row in candidates_df.filter("ready").collect()}
    shapes = [
        shape_from_geojson(json.loads(line)["geometry"])
        for line in read_output_lines(tmp_path)
    ]
    expected = [
        footprint.shape.key
        for footprint in land.footprints
        if footprint.id in ready_ids
    ]
    assert sorted(shape.projected().key for shape in shapes) == sorted(expected)
    assert all(signed_area(shape.rings[0]) > 0 for shape in shapes)
