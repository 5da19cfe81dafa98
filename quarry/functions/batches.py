"""Small pieces of the batches that Spark hands to Python, so that what is made from a batch stays small as well."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def pieces(batches: Iterator[pd.DataFrame], rows: int = 200) -> Iterator[pd.DataFrame]:
    """The rows of all batches in order, at most ``rows`` at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows]


def column_pieces(batches: Iterator[tuple[pd.Series, ...]], rows: int = 200) -> Iterator[tuple[pd.Series, ...]]:
    """The same for batches that come as one Series per column."""
    for batch in batches:
        for at in range(0, len(batch[0]), rows):
            yield tuple(column.iloc[at:at + rows] for column in batch)
