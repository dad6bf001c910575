"""A footprint table that always holds the latest release of each file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roofmatch.operators.features import stage_features
from roofmatch.operators.releases import (
    RELEASE_KEY,
    get_release_lines,
    get_latest_releases,
)
from roofmatch.sources.footprints import parse_footprint_outlines
from roofmatch.storage.scratch import stage_keys
from roofmatch.storage.store import Change, Store


class StoredFootprints:
    """Manages a store's 'footprints' and 'releases' tables, which are always committed together.

    'releases' tracks each file's release, even if that release has no valid footprints.
    """

    def __init__(self, store: Store):
        self.store = store

    def create(self, lines: DataFrame) -> None:
        """Write the footprints in ``lines`` as release 1, unless the table already exists."""
        if self.store.has("footprints"):
            return
        initial_lines = lines.withColumn("release_no", lit(1))
        footprints = stage_features(parse_footprint_outlines(initial_lines))
        releases = initial_lines.select(*RELEASE_KEY).distinct()
        self.store.commit(
            {"footprints": Change(footprints), "releases": Change(releases)}
        )

    def merge(self, updates: DataFrame) -> None:
        """Replace each file's footprints with its latest release, if newer than the stored one."""
        stored_releases = self.store.read("releases").withColumnRenamed(
            "release_no", "stored_no"
        )
        incoming_releases = get_latest_releases(updates).join(
            stored_releases, "file_name", "left"
        )
        new_releases = stage_keys(
            incoming_releases.filter("release_no > coalesce(stored_no, 1)").select(
                *RELEASE_KEY
            )
        )
        footprints = stage_features(
            parse_footprint_outlines(get_release_lines(updates, new_releases))
        )
        self.store.commit(
            {
                "footprints": Change(footprints, ["file_name"], replaces=new_releases),
                "releases": Change(new_releases, ["file_name"]),
            }
        )

    def footprints(self) -> DataFrame:
        """Return the current features with ``file_name``, ``region_id`` and ``release_no``."""
        return self.store.read("footprints")
