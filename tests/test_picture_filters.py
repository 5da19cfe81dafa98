"""Line features against plain loops, noise removal and the taught network on given and made-up pictures."""

import numpy as np

from quarry.operators.picture_filters import denoise_report, fit_denoiser
from quarry.plans import images


def test_line_features(spark, data_root):
    base = f"{data_root}/sf0.001"
    want = {}
    for r in spark.read.parquet(f"{base}/images.parquet").filter(images.complete()).collect():
        v = np.reshape(r["pixels"], (r["height"], r["width"], r["channels"])).sum(axis=2) / 255
        for name in ("vertical", "horizontal"):
            full = np.array([[sum(v[i + d, j] if name == "vertical" else v[i, j + d] for d in range(-3, 4)
                                  if (0 <= i + d < v.shape[0] if name == "vertical" else 0 <= j + d < v.shape[1]))
                              for j in range(v.shape[1])] for i in range(v.shape[0])])
            want[r["picture_id"], name] = [[full[i:i + 2, j:j + 2].max() for j in range(0, v.shape[1] - 1, 2)] for i in range(0, v.shape[0] - 1, 2)]
    got = images.image_line_features(spark, base).collect()
    assert len(got) == len(want)
    for r in got:
        w = np.array(want[r["picture_id"], r["filter"]])
        assert w.shape == (r["height"], r["width"]) and np.allclose(w.ravel(), r["responses"], atol=1e-9)
    thin = spark.createDataFrame([(1, 1, 5, 1, [9] * 5)], "picture_id long, height int, width int, channels int, pixels array<int>")
    assert [tuple(r)[2:] for r in images.filter_features(thin, images.LINES).collect()] == [(0, 2, [])] * 2


def test_noise_is_removed(spark, tmp_path):
    rng, rows = np.random.default_rng(2), []
    for i in range(40):  # made-up pictures with soft slopes
        h, w, c = 9 + i % 5, 20, 1 + 2 * (i % 2)
        clean = (np.linspace(0, 1, h)[:, None, None] * rng.random(c) + np.linspace(0, 1, w)[None, :, None] * rng.random(c)) / 2
        rows.append((i, h, w, c, "test" if i % 4 == 0 else "train", clean.ravel().tolist(), (clean + rng.normal(0, 0.3, clean.shape)).ravel().tolist()))
    df = spark.createDataFrame(rows, "picture_id long, height int, width int, channels int, split string, clean array<double>, noisy array<double>")
    got = denoise_report(df, str(tmp_path / "n")).toPandas()
    assert len(got) == 10 and got["denoised_mse"].mean() < got["noisy_mse"].mean() / 10
    first = got.set_index("picture_id").loc[4]
    assert np.isclose(first["noisy_mse"], np.mean((np.array(rows[4][5]) - rows[4][6]) ** 2))
    assert np.array_equal(np.flatnonzero(fit_denoiser(df.limit(0))), [40])  # nothing learnt: pictures stay as they are
