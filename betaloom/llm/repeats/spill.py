"""Queues and arrays that spill to disk when they exceed a task's memory budget.

Like Spark's own spill files, these are written to the executor's local directories and belong to a single task
attempt. They are anonymous temporary files, so they are deleted with the task and retries do not depend on them.
"""

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike


def _create_spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


def allocate_array(size: int, dtype: DTypeLike, spill_threshold: int) -> np.ndarray:
    """Allocate a zero-filled array, backed by a memory-mapped file if ``size`` exceeds ``spill_threshold``."""
    if size <= spill_threshold:
        return np.zeros(size, dtype)
    with _create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class ArrayWriter:
    """Appends chunks to a spill file, then memory-maps it as a single array."""

    def __init__(self, dtype: DTypeLike):
        self.dtype = dtype
        self.file = _create_spill_file()
        self.size = 0

    def append(self, values: np.ndarray) -> None:
        self.file.write(np.ascontiguousarray(values, self.dtype).data)
        self.size += len(values)

    def finish(self) -> np.ndarray:
        with self.file as file:
            file.flush()
            return (
                np.asarray(np.memmap(file, self.dtype, "r"))
                if self.size
                else np.empty(0, self.dtype)
            )


class SpillQueue:
    """A priority queue of 64-bit items, FIFO within each priority, that holds at most ``memory`` items in memory.

    Items are pushed and popped in runs. Runs that exceed the limit are spilled to a file and read back when dequeued.
    """

    def __init__(self, memory: int):
        self.room = memory
        self.runs: dict[int, deque] = defaultdict(deque)
        self.file: BinaryIO | None = None
        self.spilled = 0

    def _stored(self, items: np.ndarray) -> np.ndarray | tuple[int, int]:
        if len(items) <= self.room:
            self.room -= len(items)
            return items.copy()
        self.file = self.file or _create_spill_file()
        self.file.write(items.tobytes())
        self.spilled += items.nbytes
        return items.nbytes, self.spilled - items.nbytes

    def _loaded(self, run: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(run, tuple):
            self.file.flush()
            return np.frombuffer(os.pread(self.file.fileno(), *run), np.int64)
        self.room += len(run)
        return run

    def push(self, priority: int, items: np.ndarray) -> None:
        self.runs[priority].append(self._stored(items))

    def push_front(self, priority: int, items: np.ndarray) -> None:
        self.runs[priority].appendleft(self._stored(items))

    def drain(self, priority: int, batch_size: int) -> Iterator[np.ndarray]:
        """Pop all items of a priority in batches of about ``batch_size``, including any pushed during iteration."""
        runs = self.runs[priority]
        while runs:
            chunks, size = [], 0
            while runs and size < batch_size:
                chunks.append(self._loaded(runs.popleft()))
                size += len(chunks[-1])
            yield np.concatenate(chunks)

    def close(self) -> None:
        if self.file:
            self.file.close()
