"""A write-ahead journal that makes changes to an output directory recoverable after a crash."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.parse import quote

from spokeline.sources.files import FileSystem, TempFolder

# Sentinel in ``PendingChange.outdated`` that refers to the entire directory.
ALL_ENTRIES = ""


@dataclass(frozen=True)
class PendingChange:
    """The staging path for new files and the names of the existing entries they replace."""

    staging: str
    outdated: set[str] = field(default_factory=set)


class Journal:
    """Tracks changes to a directory in ``<folder>.journal``.

    New files are staged under ``pending`` and then renamed into place, so a failed write leaves
    the directory unchanged. Replaced files are moved under ``retired`` rather than deleted, where
    they can be restored or expired by a retention policy. ``applied`` holds a marker file for each
    applied change that has an ID.
    """

    def __init__(self, fs: FileSystem, folder: str) -> None:
        self._files = fs
        self._folder = folder
        self._root = f"{folder}.journal"

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change with this ID has already been applied."""
        return self._files.exists(self._receipt(change_id))

    def refuse_foreign(self) -> None:
        """Raise if the directory has content but no journal, e.g. due to a mistyped output path."""
        if self._files.list(self._folder) and not self._files.exists(self._root):
            raise FileExistsError(
                f"{self._folder} holds files that no earlier run has written."
            )

    def recover(self) -> None:
        """Roll forward any committed change that a previous run did not finish applying."""
        for pending_name in self._unfinished():
            self._apply(pending_name)

    def content(self, names: Collection[str] | None = None) -> list[str]:
        """Return the data paths for the directory or its named entries, without moving any files.

        If a committed change is partially applied, the paths reflect the state after that change.
        """
        for pending_name in self._unfinished():
            stale = self._still_in_place(pending_name)
            entries = [] if ALL_ENTRIES in stale else self._files.list(self._folder)
            paths = [
                (self._folder, entry.name)
                for entry in entries
                if entry.name not in stale
            ]
            paths += [
                (self._new(pending_name), entry.name)
                for entry in self._files.list(self._new(pending_name))
            ]
            return [
                f"{parent}/{name}"
                for parent, name in paths
                if names is None or name in names
            ]
        if names is None:
            return [self._folder]
        return list(filter(self._files.exists, map(self._entry, names)))

    @contextmanager
    def change(self, change_id: str | None = None) -> Iterator[PendingChange]:
        """Yield a pending change to populate, then commit and apply it if the block succeeds."""
        self.recover()
        timestamp_prefix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-"
        pending_dir = TempFolder(self._files, f"{self._root}/pending", timestamp_prefix)
        change = PendingChange(self._new(pending_dir.name))
        try:
            yield change
        except BaseException:
            pending_dir.remove()
            raise
        outdated = [
            name for name in change.outdated if self._files.exists(self._entry(name))
        ]
        # The change is committed as soon as this record is written.
        commit_record = json.dumps({"id": change_id, "outdated": outdated})
        self._files.write_text(self._record(pending_dir.name), commit_record)
        self._apply(pending_dir.name)
        pending_dir.remove()

    def _apply(self, pending_name: str) -> None:
        """Apply a committed change to the directory. Every step is safe to retry."""
        for name in self._still_in_place(pending_name):
            self._files.move(self._entry(name), self._retired(pending_name, name))
        self._files.merge(self._new(pending_name), self._folder)
        record_path = self._record(pending_name)
        change_id = json.loads(self._files.read_text(record_path))["id"]
        self._files.move(
            record_path,
            self._receipt(change_id) if change_id else f"{record_path}.done",
        )

    def _unfinished(self) -> list[str]:
        names = (entry.name for entry in self._files.list(f"{self._root}/pending"))
        return [name for name in names if self._files.exists(self._record(name))]

    def _still_in_place(self, pending_name: str) -> list[str]:
        """Return a committed change's outdated entries not yet moved to ``retired``."""
        outdated = json.loads(self._files.read_text(self._record(pending_name)))[
            "outdated"
        ]
        return [
            name
            for name in outdated
            if not self._files.exists(self._retired(pending_name, name))
        ]

    def _new(self, pending_name: str) -> str:
        return f"{self._root}/pending/{pending_name}/new"

    def _retired(self, pending_name: str, name: str) -> str:
        return f"{self._root}/retired/{pending_name}/{name}"

    def _entry(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def _record(self, pending_name: str) -> str:
        return f"{self._root}/pending/{pending_name}/change.json"

    def _receipt(self, change_id: str) -> str:
        return f"{self._root}/applied/{quote(change_id, safe='')}"
