"""Arrays and priority queues that spill to disk when a task's data does not fit in memory.

Like Spark's own sorters, they spill to the executor's local directories. Spill files are anonymous
and last only as long as the task, so a retry on another executor does not depend on them.
"""

import os
import tempfile
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

MEMORY_BYTES = 32 << 20


@dataclass(frozen=True)
class Workspace:
    """Allocator for arrays and queues, each with an in-memory budget of ``memory_bytes``."""

    memory_bytes: int = MEMORY_BYTES

    @property
    def block_items(self) -> int:
        """Number of items to process per block, leaving headroom for temporary values."""
        return max(self.memory_bytes // 256, 1)

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the memory budget."""
        if length * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(length, dtype)
        with _create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class SpillWorkspace:
    """An append-only, disk-backed array whose length is not known in advance."""

    def __init__(self, dtype: DTypeLike):
        self._dtype = dtype
        self._file = _create_spill_file()

    def append(self, values: np.ndarray) -> None:
        """Append values to the spill file."""
        self._file.write(np.ascontiguousarray(values, self._dtype))

    def finish(self) -> np.ndarray:
        """Close the spill file and return its contents as a memory-mapped array."""
        with self._file as file:
            file.flush()
            if not file.tell():
                return np.empty(0, self._dtype)
            return np.asarray(np.memmap(file, self._dtype, "r"))


class ArraySpool:
    """A priority queue of integer pairs that accepts up to ``capacity`` pairs over its lifetime.

    Each push stores one sorted run, in memory if the budget allows and on disk otherwise. A pop
    merges the heads of the runs, so disk I/O is sequential.
    """

    def __init__(self, space: Workspace, capacity: int):
        self._space, self._capacity = space, capacity
        self._runs: list[np.ndarray] = []
        self._room = space.memory_bytes
        self._disk: np.ndarray | None = None
        self._last_priority: int | None = None

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, priorities: np.ndarray, payloads: np.ndarray) -> None:
        """Enqueue ``(priority, payload)`` pairs, which must already be sorted by priority."""
        if len(priorities):
            run = self._allocate(2 * len(priorities)).reshape(2, -1)
            run[0], run[1] = priorities, payloads
            self._runs.append(run)

    def put_back(self, pairs: np.ndarray) -> None:
        """Requeue a suffix of the most recently popped batch."""
        self._runs.append(pairs.copy())

    def pop(self, target_size: int) -> np.ndarray:
        """Pop the smallest pairs as a sorted two-row array, up to a few times ``target_size``.

        A priority with too many pairs for one batch is returned in batches of that priority only.
        """
        cutoff = self._bound(target_size)
        counts = np.array([run[0].searchsorted(cutoff, "right") for run in self._runs])
        if counts.sum() > 3 * target_size:
            n_below = np.array([run[0].searchsorted(cutoff) for run in self._runs])
            counts = (
                n_below
                if n_below.any()
                else np.diff(counts.cumsum().clip(max=target_size), prepend=0)
            )
        run_counts = list(zip(self._runs, counts.tolist()))
        pairs = np.concatenate(
            [run[:, :count] for run, count in run_counts if count], axis=1
        )
        self._runs = [
            run[:, count:] for run, count in run_counts if count < run.shape[1]
        ]
        pairs = pairs.take(pairs[0].argsort(kind="stable"), axis=1)
        self._last_priority = pairs[0, -1]
        return pairs

    def _bound(self, target_size: int) -> int:
        """Return an inclusive priority cutoff covering 1-2x ``target_size`` pairs, ignoring ties."""
        if min(run[0, 0] for run in self._runs) == self._last_priority:
            return self._last_priority
        stride = max(target_size // len(self._runs), 1)
        samples = np.concatenate(
            [run[0, stride - 1 : target_size : stride] for run in self._runs]
        )
        if len(samples) < target_size // stride:
            return np.iinfo(np.int64).max
        return np.partition(samples, target_size // stride - 1)[
            target_size // stride - 1
        ]

    def _allocate(self, length: int) -> np.ndarray:
        if 8 * length <= self._room:
            self._room -= 8 * length
            return np.empty(length, np.int64)
        if self._disk is None:
            self._disk = self._space.zeros(2 * self._capacity, np.int64)
        run, self._disk = self._disk[:length], self._disk[length:]
        return run


def _create_spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)
