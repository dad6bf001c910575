"""A map snapshot that is kept current by merging the edit feed into it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roofmatch.operators.edits import ELEMENT_KEY, get_effective_edits
from roofmatch.storage.key_ranges import KeyRanges
from roofmatch.storage.store import Change, Store


def snapshot_to_change(elements: DataFrame, keep_copies: bool = False) -> Change:
    """Build the initial load of an elements table: deduplicated, marked visible and sorted by id.

    ``keep_copies`` skips deduplication and all shuffles, for readers that deduplicate rows themselves.
    """
    snapshot = elements if keep_copies else elements.dropDuplicates(ELEMENT_KEY)
    return Change(
        snapshot.withColumn("visible", lit(True)), order=["id"], well_spread=keep_copies
    )


class StoredMap:
    """Manages a store's 'elements' table. Elements are soft-deleted by setting ``visible`` to false."""

    def __init__(self, store: Store):
        self.store = store

    def create(self, elements: DataFrame) -> None:
        """Write the snapshot, unless the table already exists."""
        if not self.store.has("elements"):
            self.store.commit({"elements": snapshot_to_change(elements)})

    def merge(self, edits: DataFrame) -> None:
        """Upsert edits by version. Ordering, duplicates and batching don't affect the result."""
        effective_edits = get_effective_edits(
            self.store.read("elements", KeyRanges.of(edits, "id").pick), edits
        )
        self.store.commit({"elements": Change(effective_edits, ELEMENT_KEY)})

    def elements(self) -> DataFrame:
        """Return the current map with the same columns as the snapshot."""
        return self.store.read("elements").filter("visible").drop("visible")
