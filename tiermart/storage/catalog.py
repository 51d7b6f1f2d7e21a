"""A layer's current state, built by replaying its ledger events and limited to what runs need."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from tiermart.model import BRONZE

# Run statuses, table load statuses, and outcomes of a completed run.
STARTED, ENDED = "started", "ended"
PENDING = "pending"
LOADED = "loaded"
FAILED = "failed"
REJECTED = "dq_rejected"
SUCCESS = "success"
SUCCESS_WITH_WARNINGS = "success_with_warnings"
# Events outside any run: version resolution for an imported snapshot, and table expiration.
RESOLVED, EXPIRED = "resolved", "expired"


class PublishedLoad(NamedTuple):
    """The load that produced a table's rows. `folder` is relative to the warehouse root."""

    event_id: int
    snapshot_id: str
    run_id: str
    loaded_at: str
    folder: str
    rows_inserted: int
    file_hash: str | None


LoadsBySnapshot = dict[str, dict[str, PublishedLoad]]


@dataclass
class Catalog:
    """The state of one layer after applying its first `commits` ledger files.

    `published` maps each snapshot and table to its load. In bronze, where a snapshot contains only
    changed files, `reads` maps each snapshot, in delivery order, to the loads it resolves to.
    `runs` maps every run, in start order, to its snapshot if it built the entire snapshot without
    a failure. `attempted` lists snapshots that had a run, and `expired` lists those with tables or
    inputs removed by retention. `audited` holds each table's latest event that has a `basis`.
    """

    commits: int = 0
    published: LoadsBySnapshot = field(default_factory=dict)
    reads: LoadsBySnapshot = field(default_factory=dict)
    runs: dict[str, str | None] = field(default_factory=dict)
    attempted: list[str] = field(default_factory=list)
    expired: list[str] = field(default_factory=list)
    audited: dict[str, dict] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Catalog":
        catalog = cls(**json.loads(text))
        for tables in (*catalog.published.values(), *catalog.reads.values()):
            tables.update({name: PublishedLoad(*load) for name, load in tables.items()})
        return catalog

    def to_json(self) -> str:
        return json.dumps(vars(self))

    @property
    def newest_snapshot(self) -> str | None:
        return next(reversed(self.reads), None)

    @property
    def good_snapshots(self) -> list[str]:
        """The snapshot IDs of successful runs, ordered by run start."""
        return [
            snapshot_id for snapshot_id in self.runs.values() if snapshot_id is not None
        ]

    def folders_in_use(self) -> set[str]:
        snapshots = (*self.published.values(), *self.reads.values())
        return {load.folder for tables in snapshots for load in tables.values()}

    def apply(self, event: Mapping) -> None:
        status = event["status"]
        snapshot_id = event["snapshot_id"]
        if event.get("basis"):
            self.audited[event["table_name"]] = dict(event)
        if status == STARTED:
            self._start(event)
        elif (
            status == ENDED
            and event["outcome"] != FAILED
            and not event["is_correction"]
        ):
            self.runs[event["run_id"]] = snapshot_id
        elif status == LOADED and event["folder"]:
            self._publish(event)
        elif status == RESOLVED:
            versions = event["sources"].items()
            self.reads[snapshot_id] = {
                name: self.published[version][name] for name, version in versions
            }
        elif status == EXPIRED:
            self._expire(snapshot_id, event["tables"], event["inputs"])

    def _start(self, event: Mapping) -> None:
        snapshot_id = event["snapshot_id"]
        self.runs[event["run_id"]] = None
        if snapshot_id not in self.attempted:
            self.attempted.append(snapshot_id)
        if not event["is_correction"] and snapshot_id in self.expired:
            self.expired.remove(snapshot_id)
        # A delivery becomes the latest snapshot even if seen before. A correction keeps its position.
        if event["layer"] == BRONZE and not (
            event["is_correction"] and snapshot_id in self.reads
        ):
            inherited_loads = dict(self.reads.get(self.newest_snapshot, {}))
            self.reads.pop(snapshot_id, None)
            self.reads[snapshot_id] = inherited_loads

    def _publish(self, event: Mapping) -> None:
        snapshot_id = event["snapshot_id"]
        name = event["table_name"]
        old_load = self.reads.get(snapshot_id, {}).get(name)
        # A correction keeps the original file hash, so redelivering that file does not revert it.
        file_hash = (
            event["file"]["file_hash"]
            if event["file"]
            else old_load and old_load.file_hash
        )
        new_load = PublishedLoad(
            *(event[key] for key in PublishedLoad._fields[:-1]), file_hash
        )
        self.published.setdefault(snapshot_id, {})[name] = new_load
        corrects_version = (
            not event["file"] and old_load and old_load.snapshot_id == snapshot_id
        )
        at_or_after_snapshot = False
        for reader_snapshot_id, tables in self.reads.items():
            at_or_after_snapshot |= reader_snapshot_id == snapshot_id
            if tables.get(name) == old_load and (
                at_or_after_snapshot or corrects_version
            ):
                tables[name] = new_load

    def _expire(self, snapshot_id: str, tables: list[str], inputs: list[str]) -> None:
        for name in tables:
            del self.published[snapshot_id][name]
        for name in inputs:
            del self.reads[snapshot_id][name]
        if snapshot_id not in self.expired:
            self.expired.append(snapshot_id)
