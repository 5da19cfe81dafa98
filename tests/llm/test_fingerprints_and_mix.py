"""Winnowing, successors, source mixes and packing against brute force on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm.fingerprints import fingerprint_hashes, likeness, winnow, with_edited_fingerprint, with_next
from quarry.llm.mixing import mix_sources, mixed_documents
from quarry.llm.packing import pack_documents, pack_pieces, pattern_slots, shortest_pack_first


def brute_winnow(text, hashes, gram, window):
    """Positions of the rightmost smallest hash of every window."""
    n = len(hashes)
    spans = [range(i, min(i + window, n)) for i in range(max(n - window + 1, 1))] if n else []
    return sorted({min(s, key=lambda j: (hashes[j], -j)) for s in spans})


@pytest.mark.parametrize("gram,window", [(8, 16), (3, 5), (4, 1), (2, 7)])
def test_winnowing_keeps_rightmost_window_minima(spark, gram, window):
    rng = random.Random(1)
    texts = ["", None, "a", "é" * 40, "ab" * 60, "line\nfeed \U0001f600 and more\n" * 5,
             *("".join(rng.choice("abc d\n") for _ in range(rng.randint(1, 300))) for _ in range(20))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r["id"]: r["f"] for r in df.select("id", winnow(F.col("text"), gram, window).alias("f")).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        grams = [text[j:j + gram] for j in range(max(len(text) - gram + 1, 1))] if text else []
        hashes = [r[0] for r in spark.createDataFrame([(k, g) for k, g in enumerate(grams)], "k int, g string").orderBy(
            "k").select(F.hash("g")).collect()] if grams and i < 12 else None
        if hashes is None:
            assert bool(got[i]) == bool(grams)
            continue
        want = brute_winnow(text, hashes, gram, window)
        assert [(1 << 32) - 1 - (x & ((1 << 32) - 1)) for x in got[i]] == want
        assert [x >> 32 for x in got[i]] == [hashes[j] for j in want]


@pytest.mark.parametrize("gram,window", [(8, 16), (3, 5), (4, 1)])
def test_edited_copies_are_hashed_from_the_change_on(spark, gram, window):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        text = "".join(rng.choice("ab\U0001f600" if i % 3 else "a") for _ in range(rng.randint(0, 90)))
        same = rng.randint(0, len(text))
        rows.append((text, text[:same] + "".join(rng.choice("abc") for _ in range(rng.choice([0, 3, 40]))), same))
    df = spark.createDataFrame(rows, "text string, copy string, same int").withColumn("own", winnow(F.col("text"), gram, window))
    both = with_edited_fingerprint(df, "got", "copy", "same", "own", gram, window).withColumn("want", winnow(F.col("copy"), gram, window))
    assert both.filter("got is null or got != want").isEmpty() and both.count() == 300
    # what lies before the last unchanged window is taken from the known fingerprint, not hashed
    known = spark.createDataFrame([("x" * 50 + "abcdefgh" * 9, 122)], "copy string, same int").withColumn(
        "own", F.concat(F.array(F.lit(-1).cast("bigint")), winnow(F.col("copy"), gram, window)))
    assert with_edited_fingerprint(known, "got", "copy", "same", "own", gram, window).first()["got"][0] == -1


def test_likeness_and_successors(spark):
    df = spark.createDataFrame([(30, "c" * 50), (10, "a"), (20, None), (25, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["next_text"] for r in with_next(df, ["text"], parts=3).collect()}
    assert got == {10: None, 20: "", 25: "c" * 50, 30: "a"}
    assert with_next(df.filter("false"), ["text"]).count() == 0
    one = with_next(df.filter("doc_id = 10"), ["text"]).first()
    assert one["next_text"] == "a"
    both = df.select(likeness(fingerprint_hashes(winnow(F.col("text"))), fingerprint_hashes(winnow(F.col("text")))))
    assert {r[0] for r in both.collect()} == {1.0}


def level_targets(sizes, weights, share, most):
    """Share out step by step: whoever is above its cap gets the cap, the rest goes on by weight."""
    total, targets, free = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        by = total / sum(weights[i] for i in free)
        over = {i for i in free if by * weights[i] > most * sizes[i]}
        if not over:
            for i in free:
                targets[i] = by * weights[i]
            break
        for i in over:
            targets[i] = most * sizes[i]
            total -= targets[i]
        free -= over
    return targets


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["wörd"] * rng.randint(0, 90)) or None, rng.choice(["b", "a", "Z", "é", None, "hot", "hot", "hot"]))
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in mix_sources(docs).collect()}
    names = sorted({s for *_, s in rows if s is not None}) + [None]
    sizes = [sum(len((t or "").split()) for _, t, s in rows if s == name) for name in names]
    targets = level_targets(sizes, [(3, 1, 2)[i % 3] for i in range(len(names))], 1.5, 2.0)
    for name, size, target in zip(names, sizes, targets):
        mine = [got[i] for i, _, s in rows if s == name]
        assert {r["source_size"] for r in mine} == {size} and mine[0]["target"] == pytest.approx(target)
        assert abs(sum(r["taken"] for r in mine) - target) <= 2
        assert all(0 <= r["taken"] <= 2 * r["size"] for r in mine)
    again = {r["doc_id"]: r["taken"] for r in mix_sources(docs.repartition(7)).collect()}
    assert again == {i: r["taken"] for i, r in got.items()}
    texts = mixed_documents(docs.withColumn("size", F.lit("clash")))
    words = texts.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    assert words == sum(r["taken"] for r in got.values()) and texts.columns == ["doc_id", "text", "source", "size"]
    assert mix_sources(docs.filter("false")).count() == 0
    assert mix_sources(docs.filter("text is null")).agg(F.sum("taken")).first()[0] in (0, None)


def test_patterns_place_every_piece_once():
    for seed in range(60):
        rng = random.Random(seed)
        length = rng.choice([8, 64, 2048])
        histogram = {rng.randint(1, length - 1): rng.randint(1, 500) for _ in range(rng.randint(1, 80))}
        patterns = shortest_pack_first(histogram, length)
        placed = {}
        for count, items in patterns:
            assert count > 0 and sum(size * each for size, each in items) <= length
            for size, each in items:
                placed[size] = placed.get(size, 0) + count * each
        assert placed == histogram
        assert sum(b - a for _, a, b, *_ in pattern_slots(patterns)) == sum(histogram.values())


def test_packed_sequences_have_no_gaps(spark):
    rng = random.Random(2)
    pieces = spark.createDataFrame([(rng.randint(0, 50), i, rng.choice([16, 7, rng.randint(1, 16)])) for i in range(700)],
                                   "doc_id long, start long, length long")
    rows = pack_pieces(pieces, 16).orderBy("sequence_id", "offset").collect()
    ends = {}
    for r in rows:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert len(rows) == 700 and max(ends.values()) == 16
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words " * 50), (3, "some words " * 50)], "doc_id long, text string")
    got = pack_documents(docs, 32).collect()
    assert sum(r["length"] for r in got) == sum(r["doc_tokens"] for r in got if r["start"] == 0)
    assert pack_documents(docs.filter("false"), 32).count() == 0


