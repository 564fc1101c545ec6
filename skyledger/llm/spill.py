"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import cached_property
from itertools import count

import numpy as np
from pyarrow import fs

from skyledger.llm.arrays import runs

# Fixed memory overhead of a small array, in 8-byte items.
_ARRAY_OVERHEAD = 16


class SpillDirectory:
    """A task attempt's temporary directory in the shared folder, created on first use and deleted on context exit.

    ``memory_items`` is the maximum number of 8-byte values that an array or a queue page may hold in memory.
    """

    def __init__(self, shared_folder: str, memory_items: int) -> None:
        self.memory_items = memory_items
        # Arrow uses the ``s3`` URI scheme in place of Hadoop's ``s3a``.
        self._address = (
            f"{shared_folder.replace('s3a://', 's3://', 1)}/spill-{uuid.uuid4().hex}"
        )
        self._names = count()

    def __enter__(self) -> SpillDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if "_place" in vars(self):
            filesystem, folder = self._place
            filesystem.delete_dir(folder)

    def array(self, length: int, dtype: np.dtype) -> np.ndarray:
        """Allocate a zero-filled array. Large arrays are memory-mapped only if the shared folder is locally mounted."""
        if length * np.dtype(dtype).itemsize > 8 * self.memory_items and isinstance(
            self._place[0], fs.LocalFileSystem
        ):
            return np.asarray(np.memmap(self._new_path(), dtype, "w+", shape=length))
        return np.zeros(length, dtype)

    def write(self, values: np.ndarray) -> str:
        """Write values to a new spill file and return its path."""
        path = self._new_path()
        with self._place[0].open_output_stream(path) as stream:
            stream.write(np.ascontiguousarray(values))
        return path

    def take(self, path: str, dtype: np.dtype) -> np.ndarray:
        """Read a spill file created by ``write``, then delete it."""
        filesystem = self._place[0]
        with filesystem.open_input_file(path) as stream:
            values = np.frombuffer(stream.read(), dtype)
        filesystem.delete_file(path)
        return values

    @cached_property
    def _place(self) -> tuple[fs.FileSystem, str]:
        filesystem, folder = fs.FileSystem.from_uri(self._address)
        filesystem.create_dir(folder)
        return filesystem, folder

    def _new_path(self) -> str:
        return f"{self._place[1]}/{next(self._names)}"


class RankQueue:
    """A disk-backed priority queue of non-negative integers, keyed by unique ranks in ``[0, size)``.

    Ranks increase monotonically as the queue is drained, so only the current page of ranks is held in memory. Values
    pushed for later pages are buffered and flushed to per-page spill files, each of which is read once, sequentially.
    """

    def __init__(self, size: int, spill: SpillDirectory) -> None:
        self._size, self._spill = size, spill
        self._first_rank = self._place = 0
        self._page = np.full(min(size, spill.memory_items), -1)
        self._slots = memoryview(self._page)
        self._waiting, self._waiting_items = [], 0
        self._files = defaultdict(list)

    def __len__(self) -> int:
        return self._size - self._first_rank - self._place

    def push(self, ranks: np.ndarray, values: np.ndarray) -> None:
        """Insert values at the given ranks, which must not have been popped yet."""
        offsets = ranks - self._first_rank
        if self._first_rank + len(self._page) < self._size:
            in_later_page = offsets >= len(self._page)
            self._waiting.append(
                np.array([ranks[in_later_page], values[in_later_page]])
            )
            self._waiting_items += self._waiting[-1].size + _ARRAY_OVERHEAD
            if self._waiting_items >= self._spill.memory_items:
                self._write_waiting()
            offsets = offsets[~in_later_page]
            values = values[~in_later_page]
        self._page[offsets] = values

    def push_one(self, rank: int, value: int) -> None:
        """Insert a single value at the given rank."""
        if rank - self._first_rank < len(self._slots):
            self._slots[rank - self._first_rank] = value
        else:
            self.push(np.array([rank]), np.array([value]))

    def ready(self, max_items: int) -> int:
        """Count how many of the next ``max_items`` ranks can be popped, stopping at the first one not yet pushed."""
        is_missing = self._ahead(max_items) < 0
        first_missing = is_missing.argmax()
        return int(first_missing) if is_missing[first_missing] else len(is_missing)

    def pop(self, max_items: int) -> np.ndarray:
        """Pop up to ``max_items`` values. The result is a view of the current page, so it reflects later pushes."""
        values = self._ahead(max_items)
        self._place += len(values)
        return values

    def _ahead(self, max_items: int) -> np.ndarray:
        if self._place == len(self._page):
            self._write_waiting()
            self._first_rank, self._place = self._first_rank + len(self._page), 0
            self._page.fill(-1)
            for path in self._files.pop(self._first_rank // len(self._page), []):
                ranks, values = self._spill.take(path, np.int64).reshape(2, -1)
                self._page[ranks - self._first_rank] = values
        return self._page[self._place : self._place + min(max_items, len(self))]

    def _write_waiting(self) -> None:
        if self._waiting:
            items = np.concatenate(self._waiting, axis=1)
            page_ids = items[0] // self._spill.memory_items
            order = np.argsort(
                page_ids.astype(np.min_scalar_type(page_ids.max(initial=0))),
                kind="stable",
            )
            for start, length in zip(*runs(page_ids[order])):
                path = self._spill.write(
                    items.take(order[start : start + length], axis=1)
                )
                self._files[page_ids[order[start]]].append(path)
        self._waiting, self._waiting_items = [], 0
