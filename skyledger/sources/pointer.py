"""Versioned JSON pointer files that track each table's data directories and each job's progress."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from skyledger.sources.folders import Folder

# Serialize commits across threads: unlike HDFS, a local file system lets a rename overwrite an existing file.
_PUBLISH_LOCK = threading.Lock()


@dataclass(frozen=True)
class TableFiles:
    """Manifest of a table's data directories.

    ``folders`` maps each written or truncated partition to its directories. All other partitions are read
    from the external ``adopted`` path, if set. ``latest`` lists the partitions of the most recent write.
    """

    schema: dict
    partition_by: list
    folders: dict[str, list[str]] = field(default_factory=dict)
    adopted: str | None = None
    latest: list[str] = field(default_factory=list)

    def emptied(self, partitions: Collection[str]) -> TableFiles:
        """Return a copy with the given partitions truncated."""
        retained = {
            name: folders
            for name, folders in self.folders.items()
            if name not in partitions
        }
        tombstones = {name: [] for name in partitions if self.adopted}
        return replace(self, folders=retained | tombstones)

    def extended(self, partition_dirs: Mapping[str, str]) -> TableFiles:
        """Return a copy with each newly written directory appended to its partition."""
        updated_dirs = {
            name: [*self.folders.get(name, []), folder]
            for name, folder in partition_dirs.items()
        }
        return replace(
            self, folders=self.folders | updated_dirs, latest=list(partition_dirs)
        )


@dataclass(frozen=True)
class WarehouseState:
    """Snapshot of a warehouse's table manifests and progress markers, keyed by name."""

    tables: dict[str, TableFiles] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def updated(self, updates: Sequence[StateUpdate]) -> WarehouseState:
        """Return the state that results from applying the updates in order."""
        return reduce(lambda state, update: update(state), updates, self)


StateUpdate = Callable[[WarehouseState], WarehouseState]


class StatePointer:
    """Stores state in sequentially numbered files, since not every file system supports atomic overwrites."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._last_read = (0, WarehouseState())

    def read(self) -> tuple[int, WarehouseState]:
        """Return the latest version and its state. The directory is listed only until a version is cached."""
        version = self._last_read[0] or self._folder.count("_pointer")
        while self._folder.exists(_pointer_file_name(version + 1)):
            version += 1
        if version != self._last_read[0]:
            metadata = json.loads(self._folder.read_text(_pointer_file_name(version)))
            tables = {
                name: TableFiles(**manifest)
                for name, manifest in metadata["tables"].items()
            }
            self._last_read = (version, WarehouseState(tables, metadata["marks"]))
        return self._last_read

    def switch(self, updates: Sequence[StateUpdate]) -> None:
        """Commit the updates on top of the latest state, retrying on conflict to preserve concurrent commits."""
        with _PUBLISH_LOCK:
            while True:
                version, state = self.read()
                staged_name = f"_drafts/{uuid.uuid4().hex}.json"
                self._folder.write_text(
                    staged_name, json.dumps(asdict(state.updated(updates)))
                )
                if self._folder.publish(staged_name, _pointer_file_name(version + 1)):
                    return


def _pointer_file_name(version: int) -> str:
    return f"_pointer/{version:08d}.json"
