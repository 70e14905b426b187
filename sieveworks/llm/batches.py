"""Arrow batches in smaller parts, so that a task holds the working data of few texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

# Rows whose results are held together.
ROWS = 500


def slices(batches: Iterator[pd.DataFrame], rows: int = ROWS) -> Iterator[pd.DataFrame]:
    """The rows of all batches in order, at most ``rows`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]
