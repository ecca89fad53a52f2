"""Customer history from full exports, in which a missing customer is one who was deleted at the source."""

from __future__ import annotations

from collections.abc import Iterable

from starloom.operators.scd import latest_per_key, open_versions, scd2_merge
from starloom.sources.versioned import HistoryTable


def apply_exports(history: HistoryTable, exports: Iterable[tuple]) -> int:
    """Merge exports into ``history``, one stored version each, and return how many there were.

    ``exports`` gives pairs of the time an export was taken and its cleaned rows, oldest first. Customers missing from an export are
    closed at its time; those who return get a new version, also with unchanged values. An export without rows closes everyone.
    Applying the last export again changes nothing.
    """
    applied = 0
    for at, export in exports:
        last, rows = history.latest(), latest_per_key(export)
        history.write(open_versions(rows, at) if last is None else scd2_merge(history.current(last), rows, at, complete=True))
        applied += 1
    return applied
