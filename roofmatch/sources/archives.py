"""Read raw footprint files, either plain text or zip archives, detecting the format by extension.

Text is decoded as UTF-8 with invalid bytes replaced and any leading byte order mark removed,
matching Spark's text reader. Lines end at LF, CR or CRLF.
"""

import codecs
import io
import logging
import urllib.request
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from roofmatch.sources.tables import repartition_if_needed
from roofmatch.sources.zip_entry import FirstZipEntry, UnreadableZipError
from roofmatch.storage.files import (
    resolve_absolute_uris,
    is_hidden_file,
    load_files,
    get_task_file_system,
)
from roofmatch.storage.scratch import broadcast_if_small, stage_and_count

log = logging.getLogger(__name__)

_FILE_METADATA_FIELDS = dict.fromkeys(
    ["file_name", "status", "entry_name"], pa.string()
)
_UNPACKED_SCHEMA = pa.struct(
    {"first_id": pa.int64(), **_FILE_METADATA_FIELDS, "lines": pa.list_(pa.string())}
)
_BLOCK_BYTES = 1 << 20
_CHARACTERS_PER_BATCH = 8 << 20
_TASKS_PER_CORE = 2
_IDS_PER_TASK = 1 << 36


def _is_http_url(path: str) -> bool:
    return path.startswith(("https://", "http://"))


def strip_url_query(path: str) -> str:
    """Return the path component of an HTTP(S) URL, without its query. Other paths are unchanged."""
    return urlsplit(path).path if _is_http_url(path) else path


def detect_file_format(path: str) -> str:
    """Return 'plain', 'zip' or 'unsupported' based on the case-sensitive file extension."""
    if strip_url_query(path).rstrip("/").endswith((".geojson", ".json")):
        return "plain"
    return "zip" if strip_url_query(path).endswith(".zip") else "unsupported"


def unpack_files(files: DataFrame, strict: bool = False) -> DataFrame:
    """Unpack ``file_name, content`` rows into lines, evenly partitioned regardless of file size.

    Each file also emits one row with a null ``line``, so every file appears in the output. All rows
    include the file's ``status`` ('plain', 'zip', 'unreadable' or 'unsupported') and ``entry_name``;
    only the first entry of a zip is read. If ``content`` is null, the file is streamed from the URI
    in ``file_name``. Unreadable files are logged, or fail the job if ``strict`` is set.
    """
    chunks = files.select("file_name", "content").mapInArrow(
        lambda batches: _to_record_batches(_iter_batch_chunks(batches, strict)),
        "first_id bigint, file_name string, status string, entry_name string, lines array<string>",
    )
    chunks, n_unreadable = stage_and_count(chunks, each="int(status = 'unreadable')")
    if n_unreadable:
        # The checksum is verified last, so drop any lines that a corrupt entry already emitted.
        unreadable = chunks.filter("status = 'unreadable'")
        for file in unreadable.select("file_name").distinct().toLocalIterator():
            log.warning("footprint file is unreadable: %s", file.file_name)
        unreadable_names = broadcast_if_small(
            unreadable.select("file_name"), n_unreadable
        )
        chunks = chunks.join(unreadable_names, "file_name", "left_anti").unionByName(
            unreadable
        )
    lines = chunks.selectExpr("* EXCEPT (lines)", "posexplode(lines) AS (place, line)")
    lines = lines.selectExpr(
        *_FILE_METADATA_FIELDS, "line", "first_id + place AS line_id"
    )
    return lines.repartition("line_id")


def read_footprint_files(
    spark: SparkSession, paths: Sequence[str], strict: bool = False
) -> DataFrame:
    """Read files as ``line_id, line`` rows. Unreadable files are logged, or raise if ``strict``.

    Plain files are split across tasks, and a plain path may also be a directory. Zips, downloads
    and files that Spark treats as hidden are each streamed by a single task. Line IDs are unique
    within the run.
    """
    splittable_paths = []
    streamed_paths = []
    download_urls = []
    for path in dict.fromkeys(paths):
        if detect_file_format(path) == "unsupported":
            if strict:
                raise ValueError(f"footprint file is unsupported: {path}")
            log.warning("footprint file is unsupported: %s", path)
        elif _is_http_url(path):
            download_urls.append(path)
        elif detect_file_format(path) == "zip" or is_hidden_file(spark, path):
            streamed_paths.append(path)
        else:
            splittable_paths.append(path)

    text_df = load_files(spark, splittable_paths, "text")
    lines = text_df.selectExpr(
        "monotonically_increasing_id() AS line_id", "value AS line"
    )
    lines = repartition_if_needed(lines, "line_id", even_splits=True)
    if not (uris := resolve_absolute_uris(spark, streamed_paths) + download_urls):
        return lines
    files = pa.table({"file_name": uris, "content": pa.nulls(len(uris), pa.binary())})
    n_tasks = min(len(uris), _TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    unpacked = unpack_files(spark.createDataFrame(files).repartition(n_tasks), strict)
    streamed_lines = unpacked.filter("line IS NOT NULL").selectExpr(
        "-1 - line_id AS line_id", "line"
    )
    return lines.unionByName(streamed_lines)


def parse_line_ids(lines: DataFrame) -> DataFrame:
    """Split lines prefixed with an ID and a tab into ``line_id`` and ``line``."""
    fields = lines.selectExpr(r"split(line, '\t', 2) AS fields")
    return fields.selectExpr("bigint(fields[0]) AS line_id", "fields[1] AS line")


def _iter_batch_chunks(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[tuple]:
    for batch in batches:
        for file_name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            yield from _iter_file_chunks(file_name, _blocks(file_name, content), strict)


def _iter_file_chunks(
    file_name: str, blocks: Iterator[bytes], strict: bool
) -> Iterator[tuple]:
    """Yield ``_FILE_METADATA_FIELDS`` values with each chunk of lines, ending with a null line."""
    status, entry_name = detect_file_format(file_name), None
    try:
        if status == "zip":
            entry = FirstZipEntry(blocks)
            entry_name, blocks = entry.name, entry.content()
        if status != "unsupported":
            yield from (
                (file_name, status, entry_name, lines)
                for lines in _decode_lines(blocks)
            )
    except UnreadableZipError:
        status, entry_name = "unreadable", None
    if strict and status not in ("plain", "zip"):
        raise ValueError(f"footprint file is {status}: {file_name}")
    yield file_name, status, entry_name, [None]


def _blocks(uri: str, content: pa.BinaryScalar) -> Iterator[bytes]:
    """Yield a file's bytes in blocks. Transfer errors fail the task and don't count as corruption."""
    if content.is_valid:
        stream = pa.BufferReader(content.as_buffer())
    elif _is_http_url(uri):
        stream = urllib.request.urlopen(uri, timeout=600)
    else:
        fs, path = get_task_file_system(uri)
        stream = fs.open_input_stream(path, compression=None)
    with stream:
        yield from iter(partial(stream.read, _BLOCK_BYTES), b"")
        if getattr(stream, "length", None):
            raise ConnectionError(
                f"the download ended {stream.length} bytes early: {uri}"
            )


def _decode_lines(blocks: Iterable[bytes]) -> Iterator[list[str]]:
    utf8_decoder = codecs.getincrementaldecoder("utf-8-sig")("replace")
    decoder = io.IncrementalNewlineDecoder(utf8_decoder, translate=True)
    partial_line = ""
    for block in blocks:
        *lines, partial_line = (partial_line + decoder.decode(block)).split("\n")
        yield lines
    if remainder := partial_line + decoder.decode(b"", final=True):
        yield remainder.removesuffix("\n").split("\n")


def _to_record_batches(chunks: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Assign each chunk its first line ID and yield size-limited batches, which may span files."""
    rows = []
    n_characters = 0
    next_id = TaskContext.get().partitionId() * _IDS_PER_TASK
    for *file_metadata, lines in chunks:
        rows.append((next_id, *file_metadata, lines))
        next_id += len(lines)
        n_characters += len(lines) + sum(map(len, filter(None, lines)))
        if n_characters >= _CHARACTERS_PER_BATCH:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _UNPACKED_SCHEMA))
            rows, n_characters = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _UNPACKED_SCHEMA))
