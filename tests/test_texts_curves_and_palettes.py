"""Slot values, typed dates, token sequences, seasonal curves and palettes against plain Python."""

import datetime as dt
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.dates import MONTHS, typed_date
from quarry.operators.curves import gaussian_basis, lasso_weights
from quarry.operators.joins import range_lookup
from quarry.operators.palette import palette
from quarry.operators.phrases import fill_slots, phrase_table
from quarry.plans import chat, images


def brute_slots(text, values):
    """values: lower-case words -> (slot, value)."""
    if text is None:
        return {}, None
    words, out, slots, i = [w for w in text.split(" ") if w], [], {}, 0
    while i < len(words):
        for n in range(len(words) - i, 0, -1):
            if (hit := values.get(" ".join(words[i:i + n]).lower())):
                slots[hit[0]] = hit[1]
                out.append("$" + hit[0])
                i += n
                break
        else:
            out.append(words[i])
            i += 1
    return slots, " ".join(out)


def test_slot_values(spark, data_root):
    # made up: values that begin with others, differ in case only, or belong to two slots
    pairs = [("place", "new york"), ("place", "new"), ("time", "new york late open"), ("kind", "Open"), ("time", "open"), ("kind", "OPEN"),
             ("kind", " "), (None, "x"), ("x", None), ("place", "york")]
    phrases = phrase_table(spark.createDataFrame(pairs, "slot string, value string"), "slot", "value")
    values = {"new york": ("place", "new york"), "new": ("place", "new"), "new york late open": ("time", "new york late open"),
              "open": ("kind", "OPEN"), "york": ("place", "york")}
    texts = [None, "", "  ", "New  York late", "new york LATE open open new", "new new york york.", "open\topen open", "a b"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r["id"]: (r["slots"], r["template"]) for r in fill_slots(df, ["id"], "text", phrases).collect()}
    assert got == {i: brute_slots(t, values) for i, t in enumerate(texts)}
    none = fill_slots(df, ["id"], "text", phrases.filter("false")).collect()
    assert all(r["slots"] == {} for r in none) and len(none) == len(texts)
    base = f"{data_root}/sf0.001"
    options = chat.chat_options(spark, base).filter("slot is not null and value is not null").collect()
    values = {}
    for slot, value, *_ in options:
        key = value.lower()
        old = values.get(key, (slot, value))
        values[key] = (min(old[0], slot), min(old[1], value))
    said = {(r["chat_id"], r["turn_no"]): r["text"] for r in chat.turns(spark, base).filter("role = 'user'").collect()}
    got = {(r["chat_id"], r["turn_no"]): (r["slots"], r["template"]) for r in chat.chat_slot_values(spark, base).collect()}
    assert got == {k: brute_slots(t, values) for k, t in said.items()} and any(s for s, _ in got.values())


def test_typed_dates(spark):
    typed = {"3 May 1979": (1979, 5, 3), "the 21st of August, 2016": (2016, 8, 21), " TUE 10 Jul 2007 ": (2007, 7, 10), "1 mayor 1990": None,
             "March 3rd 2001": (2001, 3, 3), "03/30/1968": (1968, 3, 30), "1980-12-15": (1980, 12, 15), "31 Jun 1951": None, "unknown": None,
             "29 February 2000": (2000, 2, 29), "29 Feb 1999": None, "": None, None: None, "3 May 79": None, "13/01/2000": None,
             "sunday, sept 3 2000": None, "0 May 1979": None, "3 May 1979 x": None, "Monday": None, "2000-1-1": None}
    df = spark.createDataFrame([(t,) for t in typed], "t string")
    assert {r["t"]: r["d"] for r in df.select("t", typed_date(F.col("t")).alias("d")).collect()} == {
        t: dt.date(*d) if d else None for t, d in typed.items()}
    ranges = spark.createDataFrame([(11, 2, "winter"), (2, 4, "b"), (4, 6, "a")], "s int, e int, v string")
    got = range_lookup(spark.createDataFrame([(i,) for i in [*range(1, 13), None]], "k int"), "k", ranges, "s", "e", "v", 1, 12)
    assert {r["k"]: r["v"] for r in got.collect()} == {**dict.fromkeys([None, 7, 8, 9, 10]), 1: "winter", 2: "b", 3: "b", 4: "a",
                                                      5: "a", 6: "a", 11: "winter", 12: "winter"}


def test_birth_periods(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = chat.chat_birth_periods(spark, base).collect()
    periods = [r for r in chat.chat_options(spark, base).collect() if r["start_day"]]

    def day(text):
        a, b = text.split()
        month, number = (a, b) if b.isdigit() else (b, a)
        return MONTHS.index(month.lower()) + 1, int(number)

    for r in got:
        if r["born_on"] is None:
            assert r["period"] is None
            continue
        d = (r["born_on"].month, r["born_on"].day)
        fits = [p["value"] for p in periods if (day(p["start_day"]) <= d <= day(p["end_day"]) if day(p["start_day"]) <= day(p["end_day"])
                                                else d >= day(p["start_day"]) or d <= day(p["end_day"]))]
        assert r["period"] == min(fits, default=None)
    assert sum(r["period"] is not None for r in got) > len(got) / 2


def test_lasso_is_quick_for_bumps_that_are_much_alike():
    rng, begun = np.random.default_rng(4), time.process_time()
    for days in (2, 5, 40, 1500, *[365] * 60):
        x = gaussian_basis(np.sort(rng.choice(2 * days, days, replace=False)).astype(float), 30)
        y = 10 * np.sin(np.arange(days) / 58) + rng.normal(size=days)
        x, y = x - x.mean(axis=0), y - y.mean()
        slope = x.T @ (y - x @ (w := lasso_weights(x, y, 0.001, 1e-6))) / days
        assert np.abs(slope).max() < 0.00105 and (np.abs(slope[w != 0]) > 0.00095).all()
    assert time.process_time() - begun < 5


def test_palettes(spark, data_root):
    rng = np.random.default_rng(1)
    for n, colours in ((400, 256), (50, 3), (900, 20), (1, 5)):
        pixels = rng.integers(0, colours, (n, 3))
        centres, codes, mse = palette(pixels)
        check_palette(pixels, centres, codes, mse)
    got = images.image_palette_compress(spark, f"{data_root}/sf0.01").toPandas().set_index("picture_id")
    table = spark.read.parquet(f"{data_root}/sf0.01/images.parquet").toPandas()
    whole = table[table["pixels"].map(len) == table.height * table.width * table.channels]
    assert set(whole.picture_id) == set(got.index)
    for row in whole.itertuples():
        r = got.loc[row.picture_id]
        check_palette(np.reshape(row.pixels, (-1, row.channels)), np.stack(r["palette"]), r["codes"], r["mse"])


def check_palette(pixels, centres, codes, mse):
    far = ((pixels[:, None] - centres) ** 2).sum(axis=2)
    own = far[np.arange(len(pixels)), codes]
    assert (own <= far.min(axis=1) + 1e-6).all() and np.isclose(own.mean(), mse)
    assert len(centres) == min(16, len(np.unique(pixels, axis=0))) and (len(np.unique(pixels, axis=0)) > 16 or mse < 1e-12)
    assert all(np.allclose(pixels[codes == i].mean(axis=0), c) for i, c in enumerate(centres))
