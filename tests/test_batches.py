"""Batches cut into small pieces, and queries that work on them."""

import numpy as np
import pandas as pd

from quarry.functions.batches import column_pieces, pieces


def test_pieces_hold_every_row_once_in_order():
    batches = [pd.DataFrame({"a": range(n), "b": n}) for n in (7, 0, 3)]
    found = [*pieces(iter(batches), 3)]
    assert [len(p) for p in found] == [3, 3, 1, 3] and pd.concat(found).equals(pd.concat(batches).astype(found[0].dtypes))
    columns = [*column_pieces(((b["a"], b["b"]) for b in batches), 3)]
    assert [[*a] for a, _ in columns] == [[0, 1, 2], [3, 4, 5], [6], [0, 1, 2]]
