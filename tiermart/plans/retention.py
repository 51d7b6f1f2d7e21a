"""Expire old snapshots while preserving the inputs needed to rebuild retained ones."""

from dataclasses import dataclass
from typing import NamedTuple

from tiermart.model import BRONZE, LAYER_TABLES, SILVER
from tiermart.storage.catalog import EXPIRED
from tiermart.storage.warehouse import Warehouse

KEPT, PINNED = "kept", "pinned"


class RetentionDecision(NamedTuple):
    """Whether a table snapshot is kept, expired, or pinned as an input of a retained snapshot."""

    layer: str
    table_name: str
    snapshot_id: str
    action: str


@dataclass(frozen=True)
class ExpirationResult:
    """Retention decisions, deleted folders (`freed`) and remaining unused folders (`left`)."""

    decisions: list[RetentionDecision]
    freed: list[str]
    left: list[str]


def retained_snapshots(warehouse: Warehouse, retain_last: int = 1) -> set[str]:
    """Return the IDs of the snapshots to retain.

    These are the latest `retain_last` snapshots, the latest whose silver build did not fail, and
    the snapshot that gold falls back to.
    """
    if retain_last < 1:
        raise ValueError("the newest snapshot must be kept")
    ids = list(warehouse.ledger.catalog(BRONZE).reads)
    silver_catalog = warehouse.ledger.catalog(SILVER)
    ids, good_ids = ids or silver_catalog.attempted, silver_catalog.good_snapshots
    return {
        *ids[-retain_last:],
        *[sid for sid in ids if sid in good_ids][-1:],
        *good_ids[-1:],
    }


def expire_snapshots(warehouse: Warehouse, retain_last: int = 1) -> ExpirationResult:
    """Unpublish everything except the `retained_snapshots` and the bronze versions they read.

    The date dimension, ledger and log are preserved. A snapshot whose inputs have expired can no
    longer be built. Rows are unpublished before any folder is deleted, so an interruption does not
    affect readers. Only folders written by this `warehouse` instance are deleted; those from
    earlier processes are returned for storage-level cleanup. Call only while no run is active.
    """
    retained_ids = retained_snapshots(warehouse, retain_last)
    decisions = []
    for layer in LAYER_TABLES:
        catalog = warehouse.ledger.catalog(layer)
        pinned = {
            load for sid in retained_ids for load in catalog.reads.get(sid, {}).values()
        }
        for snapshot_id in list(catalog.attempted):
            published, inputs = catalog.published.get(
                snapshot_id, {}
            ), catalog.reads.get(snapshot_id, {})
            if snapshot_id in retained_ids:
                decisions += [
                    RetentionDecision(layer, name, snapshot_id, KEPT)
                    for name in published
                ]
                continue
            expired_tables = [
                name for name, load in published.items() if load not in pinned
            ]
            expired_inputs = [
                name for name, load in inputs.items() if load not in pinned
            ]
            for name in published:
                action = EXPIRED if name in expired_tables else PINNED
                decisions.append(RetentionDecision(layer, name, snapshot_id, action))
            if expired_tables or expired_inputs:
                event = {
                    "status": EXPIRED,
                    "tables": expired_tables,
                    "inputs": expired_inputs,
                }
                warehouse.ledger.record(layer, snapshot_id, None, [event])
    return ExpirationResult(
        decisions, warehouse.free_unused_folders(), warehouse.unused_folders()
    )
