"""Picture and sound jobs over the given tables against NumPy."""

import hashlib

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.functions.sound import sound_features
from quarry.plans import images, recordings
from quarry.plans.profiles import column_profile


def bucket(i):
    return int(hashlib.md5(str(i).encode()).hexdigest()[:15], 16) % 5


@pytest.fixture(scope="module")
def pictures(spark, data_root):
    """Usable pictures as arrays with three channels: {id: (label, is test, values)}."""
    found = {}
    for r in spark.read.parquet(f"{data_root}/sf0.01/images.parquet").collect():
        shape = (r["height"], r["width"], r["channels"])
        if (r["label"] or "").strip() and shape[2] in (1, 3) and len(r["pixels"]) == np.prod(shape) > 0:
            values = np.reshape(r["pixels"], shape) / 255.0
            found[r["picture_id"]] = (r["label"].strip().lower(), bucket(r["picture_id"]) == 0, np.repeat(values, 3 // shape[2], axis=2))
    return found


def test_training_set(spark, data_root, tmp_path, pictures):
    out = str(tmp_path / "pictures")
    got = images.image_training_set(spark, f"{data_root}/sf0.01", out).toPandas()
    train = np.concatenate([v.reshape(-1, 3) for _, test, v in pictures.values() if not test])
    want = {}
    for i, (label, test, v) in pictures.items():
        v = (v - train.mean(axis=0)) / train.std(axis=0)
        want[i, False] = (label, test, v)
        if not test:
            want[i, True] = (label, test, v[:, ::-1])
    assert len(got) == len(want)
    for r in got.itertuples():
        label, test, v = want[r.picture_id, r.mirrored]
        assert (r.label, r.split == "test") == (label, test) and np.allclose(r.values, v.ravel(), atol=1e-9)
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.count() + len(pictures) == spark.read.parquet(f"{data_root}/sf0.01/images.parquet").count()
    bad = spark.createDataFrame([(1, "a", 1, 1, 1, [256]), (2, "a", 1, 1, 1, [None]), (3, " ", 1, 1, 1, [5]), (4, "a", 1, 1, 2, [5, 5]),
                                 (5, "a", 0, 1, 1, []), (6, "a", 1, 1, 1, None), (7, "a", None, 1, 1, [5]), (8, "a", 1, 1, 1, [5])],
                                "picture_id long, label string, height int, width int, channels int, pixels array<int>")
    assert [r[0] is None for r in bad.orderBy("picture_id").select(images.fault()).collect()] == [False] * 7 + [True]


def test_class_axes(spark, data_root, pictures):
    def quarters(v):
        h, w = v.shape[0] // 2, v.shape[1] // 2
        return np.concatenate([q.reshape(-1, 3).mean(axis=0) for q in (v[:h, :w], v[:h, w:], v[h:, :w], v[h:, w:])])

    x = {i: quarters(v) for i, (*_, v) in pictures.items()}
    train = [i for i, (_, test, _) in pictures.items() if not test]
    labels = np.array([pictures[i][0] for i in train])
    z = np.stack([x[i] for i in train])
    mean, names = z.mean(axis=0), sorted(set(labels))
    centres = np.stack([z[labels == n].mean(axis=0) for n in names])
    own = centres[np.searchsorted(names, labels)]
    within, between = (z - own).T @ (z - own), (own - mean).T @ (own - mean)
    values, vectors = np.linalg.eig(np.linalg.solve(within, between))  # another way than the library's
    got = {r["picture_id"]: (r["axis1"], r["axis2"]) for r in images.image_class_axes(spark, f"{data_root}/sf0.01").collect()}
    assert set(got) == set(x)
    for k, at in enumerate(np.argsort(-values.real)[:2]):
        u = vectors[:, at].real
        u *= np.sqrt((len(z) - len(names)) / (u @ within @ u)) * np.sign(u[np.abs(u).argmax()])
        assert np.allclose([got[i][k] for i in x], [(x[i] - mean) @ u for i in x], atol=1e-6)


def test_stored_network_sees_the_labels(spark, data_root, pictures):
    got = {r["picture_id"]: r["predicted"] for r in images.model_batch_score(spark, f"{data_root}/sf0.01").collect()}
    assert np.mean([got[i] == label for i, (label, *_) in pictures.items()]) > 0.5  # six classes


def test_sound_features_do_not_depend_on_the_rate():
    def tone(rate, seconds=0.5):
        t = np.arange(int(rate * seconds)) / rate
        return 8000 * np.sin(2 * np.pi * (400 + 900 * t) * t)

    low, high, other = sound_features(tone(8000), 8000), sound_features(tone(16000), 16000), sound_features(tone(8000)[::-1], 8000)
    assert np.abs(low - high).mean() < 0.3 * np.abs(low - other).mean()
    assert not sound_features(None, 8000).any() and not sound_features(np.ones(5), 0).any() and np.isfinite(sound_features(np.ones(1), 8000)).all()


def test_commands_are_recognised(spark, data_root, tmp_path):
    out, base = str(tmp_path / "commands"), f"{data_root}/sf0.1"
    got = recordings.recording_command_model(spark, base, out)
    test = got.filter("split = 'test'").agg(F.avg((F.col("label") == F.col("predicted")).cast("double")), F.count("*")).first()
    assert test[0] >= 0.8 and test[1] >= 20
    assert got.count() == recordings.recordings(spark, base).count() and got.filter("predicted is null").isEmpty()
    assert PipelineModel.load(f"{out}/model").stages


def test_profile_counts_missing_and_different_values(spark):
    df = spark.createDataFrame([(float("nan"), "a", 1), (-0.0, "A", None), (0.0, None, 3), (None, "a", 3)], "x double, `odd name` string, n int")
    got = {r["column"]: tuple(r)[2:] for r in column_profile(df, "t").collect()}
    assert got == {"x": (4, 2, 1, 0.0), "odd name": (4, 1, 2, None), "n": (4, 1, 2, 3.0)}
    assert column_profile(df.filter("false"), "t").filter("rows = 0 and max is null").count() == 3
