"""Rename-based commit protocol that replaces a table's files with staged ones.

New files are written under `_staging`, and replaced files are archived under `_superseded`. The table's folder
is absent during the swap, so readers see the old rows, the new rows or an error, but never a mix. A marker file
under `_pending` lets the next run complete an interrupted swap. Requires cheap directory renames, as on a local
disk, HDFS or an object store with a hierarchical namespace.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from martkit.sources.files import Folder

STAGING = "_staging"
SUPERSEDED = "_superseded"
PENDING = "_pending"
METADATA_FILE = "_notes.json"


@dataclass(frozen=True)
class Swap:
    """A replacement of `files` in `table` (the whole table if None) with the staged folder `draft`."""

    table: str
    draft: str
    files: Sequence[str] | None


def swap(home: Folder, swaps: Sequence[Swap]) -> None:
    """Commit all `swaps`. If interrupted, the next `resume` on any of their tables completes them."""
    first_swap, *other_swaps = swaps
    if not other_swaps and not home.contains(first_swap.table):
        home.move(f"{STAGING}/{first_swap.draft}", first_swap.table)
        return
    for change in swaps:
        home.create_text(_pending(change.table), json.dumps(list(map(asdict, swaps))))
    resume(home, first_swap.table)


def resume(home: Folder, table: str) -> None:
    """Complete any pending swaps involving `table`. Every step is idempotent."""
    if not home.contains(_pending(table)):
        return
    swaps = [Swap(**fields) for fields in json.loads(home.read_text(_pending(table)))]
    for change in swaps:
        _complete_swap(home, change)
    for change in swaps:
        home.move(_pending(change.table), f"{SUPERSEDED}/{change.draft}.json")


def _complete_swap(home: Folder, change: Swap) -> None:
    staged = f"{STAGING}/{change.draft}"
    archive = f"{SUPERSEDED}/{change.draft}"
    temp_table = f"{staged}-table"
    if home.contains(f"{staged}/{METADATA_FILE}"):
        if change.files is None:
            home.move(change.table, archive)
            home.move(staged, change.table)
            return
        home.move(change.table, temp_table)
        for name in (*change.files, METADATA_FILE):
            home.move(f"{temp_table}/{name}", f"{archive}/{name}")
        for path in (
            *home.names(f"{staged}/part-*"),
            *home.names(f"{staged}/*/part-*"),
            f"{staged}/{METADATA_FILE}",
        ):
            home.move(path, temp_table + path.removeprefix(staged))
    home.move(temp_table, change.table)


def _pending(table: str) -> str:
    return f"{PENDING}/{table}.json"
