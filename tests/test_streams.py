"""Streams: results equal the batch rule, restarts neither lose nor repeat rows, re-runs change nothing."""

import os
import tempfile

import pyarrow.parquet as pq
from quarry.sources.tables import read_table
from quarry.streaming.dialogue import track_slots


def _split_files(path: str, parts: int, folder: str, prefix: str) -> list[str]:
    table = pq.read_table(path)
    n = table.num_rows
    files = []
    for i in range(parts):
        f = os.path.join(folder, f"{prefix}-{i}.parquet")
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), f)
        files.append(f)
    return files


def _staged(path: str, parts: int):
    """Write a table as ``parts`` files into a hidden staging folder, to be moved in one by one."""
    stage, src = tempfile.mkdtemp(prefix="stage-"), tempfile.mkdtemp(prefix="src-")
    return _split_files(path, parts, stage, "part"), src


def _publish(files, src, upto):
    for f in files[:upto]:
        target = os.path.join(src, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


def test_slot_tracking_in_any_order(spark):
    """A late turn changes the slots of those after it, and a completed dialogue starts anew."""
    # Made-up conversation turns.
    early = [(1, 0, "user", "hi, my name is Ana"), (1, 1, "assistant", "hello"),
             (1, 3, "user", "mail ana@example.org on 2025-03-01"), (2, 0, "user", "nothing useful")]
    late = [(1, 2, "user", "order 3 items"), (1, 3, "user", "mail ana@example.org on 2025-03-01"),
            (1, 4, "user", "another 5, please"), (2, 1, None, None)]
    src, work = tempfile.mkdtemp(prefix="conv-src-"), tempfile.mkdtemp(prefix="conv-work-")
    for rows in (early, late):
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1).write.mode(
            "append").parquet(os.path.join(src, "conversations"))
        table = track_slots(spark, os.path.join(src, "conversations"), *(
            os.path.join(work, x) for x in ("turns", "tracked", "checkpoint")))
    got = {(r["conv_id"], r["turn"]): (dict(r["slots"]), r["next_slot"]) for r in table.latest().collect()}
    assert got == {
        (1, 0): ({"name": "Ana"}, "email"), (1, 2): ({"name": "Ana", "quantity": "3"}, "email"),
        (1, 3): ({"name": "Ana", "quantity": "3", "email": "ana@example.org", "date": "2025-03-01"}, "complete"),
        (1, 4): ({"quantity": "5"}, "name"), (2, 0): ({}, "name")}
