"""Work that is dealt to tasks in blocks of rows."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def whole_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches where ``task`` changes; one task's rows may span batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for task, rows in batch.groupby("task", sort=False):
            if held and held[0]["task"].iloc[0] != task:
                yield pd.concat(held)
                held = []
            held.append(rows)
    if held:
        yield pd.concat(held)
