"""Pairs of recordings against a plain search, and how well voices are told apart."""

import random

from pyspark.sql import functions as F

from quarry.plans.voices import best_threshold, recording_speaker_check, speaker_pairs


def test_pairs_match_a_plain_search(spark):
    rng = random.Random(4)
    rows = [(i * 3, rng.choice("xxxy"), rng.choice("aaab")) for i in range(60)] + [(500, "z", "a"), (501, "z", "a"), (502, "w", "a")]
    rng.shuffle(rows)
    want = set()
    for i, label, speaker in rows:
        ring = sorted((j <= i, j, s) for j, other, s in rows if other == label and j != i)
        for same in (True, False):
            want |= {(i, j, same) for _, j, s in [r for r in ring if (r[2] == speaker) == same][:1]}
    df = spark.createDataFrame(rows, "recording_id long, label string, speaker string")
    got = [tuple(r) for r in speaker_pairs(df).collect()]
    assert set(got) == want and len(got) == len(want)


def test_threshold_has_the_fewest_errors(spark):
    rows = [(0.1, False), (0.2, False), (0.3, True), (0.4, False), (0.5, True), (0.6, True)]
    assert abs(best_threshold(spark.createDataFrame(rows, "score double, same boolean")) - 0.25) < 1e-9
    assert best_threshold(spark.createDataFrame([], "score double, same boolean")) == 0


def test_voices_are_told_apart(spark, data_root, tmp_path):
    got = recording_speaker_check(spark, f"{data_root}/sf0.1", str(tmp_path / "v"))
    right, n = got.filter("split = 'test'").agg(F.avg((F.col("same") == F.col("predicted")).cast("double")), F.count("*")).first()
    assert right >= 0.85 and n >= 40
