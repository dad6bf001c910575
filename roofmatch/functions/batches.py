"""Geometry batches stored as flat NumPy arrays, for use in Arrow UDFs.

Spark has no geometry predicates, and it interprets array lambdas one boxed value at a time, which
is too slow for loops over edge pairs. Arrow stores a geometry column as one array of vertices
and three arrays of sizes, so these loops can be vectorized over a whole batch instead.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

POINT, LINE, AREA = range(3)

# Process pairs in chunks to bound memory usage regardless of geometry size.
_PAIRS_PER_CHUNK = 1 << 15


def apply_arrow_udf(
    function: Callable, return_type: str, *columns: Column | str
) -> Column:
    """Apply ``function`` to the columns as an Arrow UDF.

    The functions are pure, but marking them nondeterministic stops Catalyst from inlining the call
    into every filter on its result, which would evaluate it twice.
    """
    return arrow_udf(function, return_type).asNondeterministic()(*columns)


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def starts(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group."""
    return np.cumsum(sizes) - sizes


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its group."""
    return np.arange(sizes.sum()) - np.repeat(starts(sizes), sizes)


def iter_range_pairs(
    offsets: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of all index pairs ``i, j`` with ``offsets[i] <= j < offsets[i] + sizes[i]``."""
    split_indices = np.flatnonzero(np.diff(np.cumsum(sizes) // _PAIRS_PER_CHUNK)) + 1
    for chunk in np.split(np.arange(len(sizes)), split_indices):
        i = np.repeat(chunk, sizes[chunk])
        yield i, offsets[i] + positions_in_group(sizes[chunk])


def to_list_array(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(fields.values(), names=list(fields))


@dataclass(frozen=True)
class GeometryBatch:
    """Columnar batch of geometries, each nested as polygons, rings and ``x, y`` vertices."""

    dimension: np.ndarray
    shape_sizes: np.ndarray
    polygon_sizes: np.ndarray
    ring_sizes: np.ndarray
    x: np.ndarray
    y: np.ndarray

    @classmethod
    def of(cls, geom: pa.StructArray) -> Self:
        """Build a batch from an Arrow geometry column; nulls become empty geometries."""
        gtype, nested = geom.flatten()
        dimension = pc.index_in(gtype, pa.array(["Point", "LineString"])).fill_null(
            AREA
        )
        sizes = []
        for _ in range(3):
            sizes.append(nested.value_lengths().fill_null(0))
            nested = nested.flatten()
        return cls(
            *(array.to_numpy() for array in (dimension, *sizes, *nested.flatten()))
        )

    def __len__(self) -> int:
        return len(self.dimension)

    def parts(self) -> pa.ListArray:
        """Return the coordinates as a nested Arrow list array."""
        rings = to_list_array(to_struct_array(x=self.x, y=self.y), self.ring_sizes)
        return to_list_array(to_list_array(rings, self.polygon_sizes), self.shape_sizes)

    @cached_property
    def ring_of_point(self) -> np.ndarray:
        """The ring index of each vertex."""
        return group_indices(self.ring_sizes)

    @cached_property
    def shape_of_ring(self) -> np.ndarray:
        """The geometry index of each ring."""
        return np.repeat(group_indices(self.shape_sizes), self.polygon_sizes)

    @cached_property
    def shape_of_point(self) -> np.ndarray:
        """The geometry index of each vertex."""
        return np.repeat(self.shape_of_ring, self.ring_sizes)

    @cached_property
    def is_shell(self) -> np.ndarray:
        """Whether each ring is the exterior (first) ring of its polygon."""
        return positions_in_group(self.polygon_sizes) == 0

    @cached_property
    def ring_areas(self) -> np.ndarray:
        """The signed area of each closed ring: positive if clockwise with y pointing north."""
        ring_starts = np.repeat(starts(self.ring_sizes), self.ring_sizes)
        x, y = (
            np.subtract(axis, axis[ring_starts], dtype=float)
            for axis in (self.x, self.y)
        )
        cross_products = np.roll(x, -1) * y - x * np.roll(y, -1)
        return np.bincount(self.ring_of_point, cross_products, len(self.ring_sizes)) / 2

    @cached_property
    def boxes(self) -> list[np.ndarray]:
        """The bounds ``xmin, ymin, xmax, ymax`` of each geometry. Geometries must be non-empty."""
        offsets = starts(self.totals(self.shape_of_point))
        ufuncs = (np.minimum, np.maximum)
        return [
            ufunc.reduceat(axis, offsets)
            for ufunc in ufuncs
            for axis in (self.x, self.y)
        ]

    def totals(
        self, geom_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum ``values`` by geometry index, or count occurrences if ``values`` is omitted."""
        return np.bincount(geom_indices, values, len(self))

    def reordered(self, order: np.ndarray) -> Self:
        """Return a copy with the vertices reordered and the ring sizes unchanged."""
        return replace(self, x=self.x[order], y=self.y[order])

    def keeping(self, mask: np.ndarray) -> Self:
        """Return a copy with only the vertices selected by ``mask``."""
        sizes = np.bincount(self.ring_of_point[mask], minlength=len(self.ring_sizes))
        return replace(self, ring_sizes=sizes, x=self.x[mask], y=self.y[mask])

    def without_repeats(self) -> Self:
        """Return a copy with consecutive duplicate vertices removed from each ring."""
        differs_from_prev = (self.x != np.roll(self.x, 1)) | (
            self.y != np.roll(self.y, 1)
        )
        return self.keeping(
            differs_from_prev | (positions_in_group(self.ring_sizes) == 0)
        )
