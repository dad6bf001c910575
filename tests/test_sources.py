"""Test reading footprint lines and files. All malformed content here is synthetic."""

import io
import logging
import tracemalloc
import zipfile
from itertools import batched

import pytest

from roofmatch.operators.features import validate_outlines, stage_features
from roofmatch.plans import ingest, inputs
from roofmatch.sources.archives import (
    detect_file_format,
    read_footprint_files,
    unpack_files,
)
from roofmatch.sources.footprints import (
    parse_footprint_outlines,
    line_class,
    parse_lines,
)
from roofmatch.sources.ways import read_extract
from roofmatch.sources.zip_entry import FirstZipEntry, UnreadableZipError
from tests.support import assert_same_rows
from tests.village import LINE_CASES, create_zip

COMPRESSION_METHODS = (
    zipfile.ZIP_STORED,
    zipfile.ZIP_DEFLATED,
    zipfile.ZIP_BZIP2,
    zipfile.ZIP_LZMA,
)


class UnseekableStream(io.BytesIO):
    """A non-seekable stream that forces the ZIP writer to put sizes in trailing data descriptors."""

    def seek(self, *_):
        raise OSError


def create_two_entry_zip(first_content, method, target=io.BytesIO, zip64=False):
    with zipfile.ZipFile(buffer := target(), "w", method) as archive:
        with archive.open("première", "w", force_zip64=zip64) as entry:
            entry.write(first_content)
        archive.writestr("second", "unread" * 50)
    return buffer.getvalue()


def create_lines_df(spark, *classes):
    lines = [
        line
        for line, line_class in LINE_CASES.items()
        if line_class in classes or not classes
    ]
    return spark.createDataFrame(
        list(enumerate(lines)), "line_id long, line string"
    ).coalesce(1)


def test_classify_line_returns_expected_class(spark):
    classified_df = validate_outlines(parse_lines(create_lines_df(spark))).select(
        "line", line_class()
    )
    assert dict(classified_df.collect()) == LINE_CASES


def test_strict_mode_rejects_only_non_feature_json(spark):
    parse_lines(
        create_lines_df(spark, "blank", "unparsable", "invalid", "valid"), strict=True
    ).collect()
    with pytest.raises(Exception, match="not a GeoJSON feature"):
        parse_lines(create_lines_df(spark, "not_feature"), strict=True).collect()


def test_dropped_geometry_count_is_logged(spark, caplog):
    with caplog.at_level(logging.INFO, "roofmatch"):
        stage_features(parse_footprint_outlines(create_lines_df(spark)))
    valid_count, invalid_count = map(
        list(LINE_CASES.values()).count, ("valid", "invalid")
    )
    assert (
        f"kept {valid_count} geometries and dropped {invalid_count} as invalid"
        in caplog.text
    )


def test_dropped_building_count_matches_invalid_geometries(spark, land, caplog):
    with caplog.at_level(logging.INFO, "roofmatch"):
        stage_features(inputs.load_mapped_outlines(spark, land.folder))
    invalid_count = (
        ingest.invalid_geometries(spark, land.folder).filter("source = 'osm'").count()
    )
    assert (
        f"kept {len(land.map.buildings)} geometries and dropped {invalid_count} as"
        in caplog.text
    )


@pytest.mark.parametrize("method", COMPRESSION_METHODS)
@pytest.mark.parametrize("target", [io.BytesIO, UnseekableStream])
@pytest.mark.parametrize("zip64", [False, True])
def test_zip_reader_requires_only_intact_first_entry(method, target, zip64):
    content = b"".join(b"line %d PK\x07\x08\n" % n for n in range(200))
    archive = create_two_entry_zip(content, method, target, zip64)
    entry_bytes = archive[: archive.index(b"PK\x03\x04", 1)]
    for chunk_size in (1, 7, len(archive)):
        entry = FirstZipEntry(map(bytes, batched(entry_bytes, chunk_size)))
        assert (entry.name, b"".join(entry.content())) == ("première", content)
    for corrupt_bytes in (
        entry_bytes[:-40],
        entry_bytes[:150] + b"\x55" * 9 + entry_bytes[159:],
    ):
        with pytest.raises(UnreadableZipError):
            list(FirstZipEntry([corrupt_bytes]).content())


def test_large_zip_entry_streams_with_low_peak_memory():
    archive = create_two_entry_zip(bytes(100 << 20), zipfile.ZIP_DEFLATED)
    tracemalloc.start()
    size = sum(map(len, FirstZipEntry([archive]).content()))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == 100 << 20 > 20 * peak


def test_reading_by_path_and_by_content_returns_same_lines(spark, tmp_path):
    large_content = b"".join(b"lost %d\n" % n for n in range(300_000))
    stored_zip, lzma_zip = (
        create_two_entry_zip(large_content, method)
        for method in COMPRESSION_METHODS[::3]
    )
    files = {
        "_x.geojson": b"1\n",
        "_x.zip": create_zip(first="2"),
        ".x.json": b"\xef\xbb\xbf3\r4\r",
        "marked 100%.geojson": b"\xef\xbb\xbf5",
        "cut #1?.zip": create_two_entry_zip(b"6\r\n7", zipfile.ZIP_DEFLATED)[:90],
        "late_damage.zip": stored_zip.replace(b"lost 299999", b"lost 299990"),
        "damaged_lzma.zip": lzma_zip[:500] + b"\xff" * 50 + lzma_zip[550:],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    by_path_df = read_footprint_files(spark, [str(tmp_path / name) for name in files])
    by_content_df = unpack_files(
        spark.createDataFrame(files.items(), "file_name string, content binary")
    )
    for lines_df in (by_path_df, by_content_df):
        assert_same_rows(
            lines_df.select("line").dropna(), [(line,) for line in "1234567"]
        )
    unreadable_df = by_content_df.filter("status = 'unreadable'").select("file_name")
    assert_same_rows(unreadable_df, [("late_damage.zip",), ("damaged_lzma.zip",)])


def test_reads_files_by_extension_and_reports_skipped_files(spark, tmp_path, caplog):
    files = {
        "plain [1].geojson": b"one\r\ntwo",
        "other.json": b"three\n",
        "packed.zip": create_zip(first="four\nfive\n", second="unread"),
        "page.zip": b"<html></html>",
        "notes.txt": b"unread",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    lines = dict(
        read_footprint_files(spark, [str(tmp_path / name) for name in files]).collect()
    )
    assert sorted(lines.values()) == ["five", "four", "one", "three", "two"]
    assert "page.zip" in caplog.text
    assert "notes.txt" in caplog.text
    for name, expected_error in (
        ("notes.txt", "unsupported"),
        ("page.zip", "unreadable"),
    ):
        with pytest.raises(Exception, match=expected_error):
            read_footprint_files(spark, [str(tmp_path / name)], strict=True)


def test_file_with_null_content_is_fetched_from_url(spark, tmp_path):
    (tmp_path / "remote.zip").write_bytes(create_zip(entry="one\n"))
    files = [((tmp_path / "remote.zip").as_uri(), None)]
    lines_df = unpack_files(
        spark.createDataFrame(files, "file_name string, content binary")
    )
    assert_same_rows(
        lines_df.select("entry_name", "line"), [("entry", None), ("entry", "one")]
    )


def test_format_detection_ignores_url_query_string():
    assert detect_file_format("https://example.org/state.zip?edition=2") == "zip"


def test_extract_missing_required_column_is_rejected(spark, land, tmp_path):
    path = str(tmp_path / "map.orc")
    inputs.elements(spark, land.folder).drop("nds").write.orc(path)
    with pytest.raises(ValueError, match="lacks the columns nds"):
        read_extract(spark, path)
