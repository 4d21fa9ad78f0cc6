"""Helpers for applying small batches of changes to a test warehouse."""

import shutil
from pathlib import Path

from matchvault.operators.validation import validate_responses
from matchvault.storage.warehouse import Warehouse
from tests.builders import timestamp_at, make_df, make_match, make_medic


def make_single_medic_match(
    player: str, drops: int = 1, name: str = "doc", **kwargs
) -> str:
    """Build a match document whose only player is a medic."""
    return make_match({player: make_medic(drops)}, names={player: name}, **kwargs)


def append(warehouse: Warehouse, bodies: dict[int, str]) -> None:
    """Append matches that are known to be valid, bypassing validation."""
    rows = [(log_id, body, timestamp_at(0)) for log_id, body in bodies.items()]
    warehouse.archive.append(make_df(warehouse.spark, rows, "logs_raw"))
    warehouse.catch_up()


def ingest(warehouse: Warehouse, bodies: dict[int, str]) -> None:
    rows = [(log_id, timestamp_at(0), 200, body) for log_id, body in bodies.items()]
    warehouse.ingest(
        validate_responses(make_df(warehouse.spark, rows, "log_responses"))
    )


def revise(
    warehouse: Warehouse, bodies: dict[int, str | None], revision_id: int = 1
) -> None:
    rows = [
        (revision_id, log_id, timestamp_at(0), body) for log_id, body in bodies.items()
    ]
    warehouse.revise(make_df(warehouse.spark, rows, "log_revisions"))


def compact_and_expire(warehouse: Warehouse) -> None:
    """Compact a test warehouse and delete its superseded folders, as a retention job would."""
    warehouse.compact()
    for folder in warehouse.superseded_folders():
        shutil.rmtree(folder)


def list_all_paths(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*"))
