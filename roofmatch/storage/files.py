"""File and directory utilities for any file system that Spark supports."""

import posixpath
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import cache
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from roofmatch.session import derive_session, rebind_to_session

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def load_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    settings: Mapping[str, str] | None = None,
    **options: str,
) -> DataFrame:
    """Load any number of literal paths, listing them with one task per core.

    By default, Spark would expand glob characters and start one listing task per path.
    File partitioning ``settings`` apply only to this scan.
    """
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    listing_settings = {
        _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
    }
    read_session = derive_session(spark, {**listing_settings, **(settings or {})})
    return rebind_to_session(
        spark, read_session.read.load(escaped_paths, file_format, **options)
    )


def is_hidden_file(spark: SparkSession, path: str) -> bool:
    """Return whether Spark skips this file because of its name, even when passed explicitly."""
    return (
        posixpath.basename(path).startswith(("_", "."))
        and Location(spark, path).is_file()
    )


def resolve_absolute_uris(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Resolve paths to absolute URIs that tasks can open."""
    resolve_dir_uri = cache(
        lambda directory: Location(spark, directory or ".").uri.rstrip("/")
    )
    return [
        f"{resolve_dir_uri(directory)}/{quote(name)}"
        for directory, name in map(posixpath.split, paths)
    ]


def get_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for an absolute URI. Tasks can't use Hadoop's API."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


class Location:
    """A path on the Hadoop file system selected by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The absolute URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._files.isFile(self._path)

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return sorted entry names, excluding dotfiles, or an empty list if the path is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a text file. Raise ``FileExistsError`` if it already exists."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self.uri} was written by another run")
