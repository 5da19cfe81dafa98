"""Near-duplicates, repeated lines, token files, pages, URLs, languages and neighbours on small made-up tables."""

import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import tokens
from quarry.llm.curve_neighbours import hilbert_keys, nearest_neighbours
from quarry.llm.html_text import extract_text, html_text
from quarry.llm.language_id import fit_languages, predict_languages
from quarry.llm.line_dedup import drop_repeated_lines, line_fingerprints
from quarry.llm.minhash import near_duplicates, parity_bitmap
from quarry.llm.token_files import TokenFileReader, TokenFileWriter, read_token_files, write_token_files
from quarry.llm.tokens import batch_encoder, encoder, tokenizer_file
from quarry.llm.url_filter import block_rates, judge_urls
from quarry.session import scratch_path

RNG = random.Random(3)


def words(n):
    return [f"w{RNG.randint(0, 10 ** 6)}" for _ in range(n)]


def test_classes_match_all_pairs(spark):
    texts = [None, None, "", "", "one two", "One  two"]
    for _ in range(6):
        base = words(120)
        for _ in range(12):  # edits of edits: chains reach pairs that are not alike themselves
            texts.append(" ".join(base))
            base[RNG.randrange(120)] = "new"
            base[RNG.randrange(120)] = "newer"
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            alike = sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
            if alike or texts[i] == texts[j] == "":
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("class_id", F.lit(-1))
    assert dict(near_duplicates(docs).collect()) == dict(enumerate(root))
    assert near_duplicates(docs.filter("false")).count() == 0


def test_a_passage_repeated_within_one_text_hides_no_link(spark):
    rows = []
    for i in range(0, 40, 2):  # 200 shingles, and 44 more that occur up to 100 times: similarity 0.82
        base = [f"b{i}-{k}" for k in range(204)]
        rows += [(i, " ".join(base)), (i + 1, " ".join(base + [f"p{i}-{k}" for k in range(40)] * 100))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert dict(near_duplicates(docs).collect()) == {i: i - i % 2 for i in range(40)}


def test_near_copies_of_texts_that_share_an_id_are_linked(spark):
    first, second, third = ([f"{name}{i}" for i in range(80)] for name in "abc")
    rows = [(5, first), (5, second), (3, [*second, "end"]), (None, [*first, "end"]), (None, third), (7, [*third, "end"]), (5, first)]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in rows] + [(9, None), (None, "alone")], "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 5), (5, 5), (None, 5), (5, 3), (3, 3), (None, 7), (7, 7), (9, 9), (None, None)], key=str)


def test_later_copies_of_lines_go(spark):
    long, short = [" ".join(words(12)) for _ in range(8)], [" ".join(words(3)) for _ in range(9)]
    docs = {1: [long[0], short[0], long[1]], 2: [long[2], " " + long[0] + " ", short[0]], 3: short, 4: [long[3], *short, long[3]],
            5: [long[0], short[0], long[1]], 6: [short[1], long[4]]}
    df = spark.createDataFrame([*((k, "\n".join(v)) for k, v in docs.items()), (7, None), (8, "")], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in drop_repeated_lines(df).collect()}
    assert got[1] == ("\n".join(docs[1]), 0) and got[3] == ("\n".join(short), 0)
    assert got[2] == (long[2], 2) and got[4] == (long[3], 10) and got[5] == ("", 3)
    assert got[6] == ("\n".join(docs[6]), 0) and got[7] == (None, 0) and got[8] == ("", 0)


def test_later_copies_of_passages_within_lines_go(spark):
    def said(n):
        return " ".join(words(n)) + "."

    passage, own = " ".join(said(9) for _ in range(7)), [said(8) for _ in range(4)]
    texts = [f"{own[0]} {passage} {own[1]}", f"first\n{own[2]} {passage} {own[3]}\nlast", " ".join(own[:1] * 2)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in drop_repeated_lines(df).collect()}
    assert got == {0: (texts[0], 0), 1: (f"first\n{own[2]} {own[3]}\nlast", 1), 2: (texts[2], 0)}
    two = f"{said(6)} {said(6)}"  # a whole line is found by itself, whatever follows its sentences
    pairs = [(i, f"{said(3)}\n{two}\n{said(30)}") for i in range(12)]
    cut = drop_repeated_lines(spark.createDataFrame(pairs, "doc_id long, text string"))
    assert {r["removed_lines"] for r in cut.filter("doc_id > 0").collect()} == {1}


def test_fingerprints_are_the_window_minima_of_every_text():
    sizes = [0, 1, 40, 7, 0, 60, 3]
    hashes = np.array([RNG.choice([RNG.getrandbits(62), 5, -7]) for _ in range(sum(sizes))], np.int64)
    count = np.array([RNG.choice([0, 1, 3, 12]) for _ in hashes])
    grams, at = line_fingerprints(hashes, count, 10, 14, np.array(sizes))
    got, begin = set(zip(at.tolist(), grams.tolist())), 0
    for size in sizes:
        span, runs = range(begin, begin + size), {}
        for i in span:
            end = next((j for j in span if count[i:j + 1].sum() >= 10), None)
            if count[i] and end is not None and end >= i:  # the hash of a gram is the same wherever it stands
                own, places = line_fingerprints(hashes[i:end + 1], count[i:end + 1], 10, 1)
                runs[i] = own[places == 0][0].astype(np.uint64)
        want = set()
        for i in runs:
            end = next((j + 1 for j in span if j >= i and count[i:j + 1].sum() >= 14), begin + size)
            want.add(min((j for j in runs if i <= j < end), key=lambda j: (runs[j], -j)))
        assert want == {i for i, _ in got if i in span} and all(runs[i].astype(np.int64) == h for i, h in got if i in span)
        begin += size


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    one, two, three = (" ".join(words(14)) for _ in range(3))
    rows = [(1, one, 5), (1, f"{two}\n{one}\n{three}", 5), (1, one, 5), (2, three, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, removed_lines int")
    got = drop_repeated_lines(df)
    texts = sorted(r["text"] for r in got.collect())
    assert got.columns == ["doc_id", "text", "removed_lines"] and len(texts) == 4
    assert sum(t.count(two) for t in texts) == 1 and all(any(x in t for t in texts) for x in (one, three))
    assert drop_repeated_lines(df.filter("false")).count() == 0


def test_token_files_round_trip(spark):
    out = io.BytesIO()
    writer, want = TokenFileWriter(out, frame_ids=50), {}
    for doc in range(40):
        want[doc] = np.arange(doc * 7 % 31, dtype="<u4") + doc
        writer.add(doc, want[doc])
    writer.close()
    reader = TokenFileReader(io.BytesIO(out.getvalue()))
    assert {d: x.tolist() for d, x in reader} == {d: x.tolist() for d, x in want.items()}
    assert [x.tolist() for x in reader.read(17)] == [want[17].tolist()] and reader.read(99) == []
    damaged = bytearray(out.getvalue())
    damaged[12] ^= 1
    with pytest.raises(Exception):
        list(TokenFileReader(io.BytesIO(bytes(damaged))))
    texts = {5: "a  b\t c\n\n  d é <|endoftext|>!", 9: None, 2: "", 7: "same words " * 300}
    folder = scratch_path(spark, "test-tokens")
    write_token_files(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), folder)
    rows = read_token_files(spark, folder).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == [2, 5, 7, 9]
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()


def test_cached_words_give_the_tokenizers_ids():
    from tokenizers import Tokenizer

    plain, encode = Tokenizer.from_file(tokenizer_file()), encoder(tokenizer_file())
    plain.encode_special_tokens = True
    for _ in range(300):
        text = "".join(RNG.choice([" ", " ", "\n", "\t", "it's", "é", "x1", "...", "\xa0", "word", "😀", "<|endoftext|>"]) for _ in range(30))
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_batches_of_texts_give_each_texts_ids(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "_BATCH_BYTES", 500)
    plain = Tokenizer.from_file(tokenizer_file())
    plain.encode_special_tokens = True
    parts = [" ", "\n", "\t", "it's", "it'", "word", "word,", "(word)", "x1.", "é!", "a-b", "_", "...", "'s", "<|endoftext|>", "\u3000"]
    draw = random.Random(5)
    texts = [None, "", *("".join(draw.choice(parts) for _ in range(draw.randrange(60))) for _ in range(300)), "", None]
    found = [ids.tolist() for ids in batch_encoder(tokenizer_file())(texts)]
    assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert list(batch_encoder(tokenizer_file())([])) == []


def test_page_layout(spark):
    page = """<title>no</title><p>one<p>two <b>bold</b><div style="display: none">no</div><ul><li>a<li>b<ol><li>c</ol></ul>
        <table><tr><th>k<th>value<tr><td>long key<td>1</table><script>no</script><pre>x\n  y</pre>&amp; tail<br>end"""
    assert html_text(page) == ("one\n\ntwo bold\n\n- a\n- b\n  1. c\n\nk         value\nlong key  1\n\nx\n  y\n\n& tail\nend")
    assert html_text("<i>" * 3000 + "deep") == "deep" and html_text("") == ""
    df = spark.createDataFrame([(1, None, "t"), (2, "<p>x", "t")], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(df).collect())) == [(1, None), (2, "x")]


def test_nothing_visible_is_lost_and_nothing_hidden_shown():
    deep = "<span>" * 5000 + "a<script>no</script><style>no</style><b hidden>no</b><table><tr><td>k<td>v</table>"
    assert html_text(deep) == "a\n\nk  v"
    assert html_text("<ul><li>x" * 3000).count("x") == 3000 and html_text("<table><tr><td>x" * 3000).count("x") == 3000
    assert html_text("E is <math><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup><annotation>no</annotation></math>.") == "E is mc2."
    assert html_text("<svg><title>no</title><defs/><text>north</text><text>south</text><path d='M0'/></svg> end") == "north south end"
    assert html_text("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>") == "yes"


def test_cells_over_several_columns_and_rows():
    page = """<table><tr><th colspan=2>name<th>age<tr><td>Ada<td>Byron<td>36<tr><td rowspan=2>two<td>b<td>1<tr><td>c<td>2
        <tr><td colspan=1000>a long heading over all columns<tr><td colspan=x>p<td>q</table>"""
    assert html_text(page).split("\n") == ["name        age", "Ada  Byron  36", "two  b      1", "     c      2", "a long heading over all columns", "p    q"]


def test_rules_win_and_trees_judge_the_rest(spark):
    urls = [f"http://{h}.ads.bad/{i}?a=1&b=2&c={i * 97}" for i in range(60) for h in ("x", "y")] + \
           [f"https://site{i}.good/about" for i in range(60)] + ["https://new.org/about", "http://z.org/77?a=1&b=2&c=9999", None, "plain"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("ads.bad", "/", "block"), ("good", "/", "allow"), ("y.ads.bad", "/1", "allow")]
    got = {r["url"]: r for r in judge_urls(df, rules).collect()}
    assert got["http://y.ads.bad/1?a=1&b=2&c=97"]["rule"] == "y.ads.bad/1" and got["http://x.ads.bad/1?a=1&b=2&c=97"]["verdict"] == "block"
    assert got["https://new.org/about"]["verdict"] == "allow" and got["http://z.org/77?a=1&b=2&c=9999"]["rule"] is None
    assert (got[None]["host"], got[None]["path"], got["plain"]["host"]) == ("", "", "")
    assert {r["verdict"] for r in judge_urls(df, []).collect()} == {"allow"}
    assert judge_urls(df.selectExpr("url", "'x' as host", "1 as verdict"), rules).columns == ["url", "host", "path", "rule", "verdict", "block_score"]
    assert judge_urls(df.limit(0), rules).isEmpty()


def test_every_folder_has_its_own_block_rate(spark):
    df = spark.createDataFrame([(f"f{i}", float(i % 2)) for i in range(3000)] + [(None, 1.0)], "folder string, __y double")
    got = {r[0]: r[1] for r in block_rates(df, "folder", 0.5).collect()}
    assert len(got) == 3001 and got["f1"] == 0.75 and got["f2998"] == 0.25


def test_languages_of_held_out_texts(spark):
    parts = {"aa": ["ba", "lo", "mi"], "bb": ["kut", "sch", "erz"]}
    made = [("".join(RNG.choices(parts[lang], k=3)) + " " + "".join(RNG.choices(parts[lang], k=4)), lang)
            for lang in parts for _ in range(80)]
    df = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(made)] + [(900, None, "aa"), (901, "12 !", None)],
                               "doc_id long, text string, lang string")
    model = fit_languages(df.filter("doc_id % 2 = 0"))
    got = {r["doc_id"]: r["p"] for r in df.withColumn("p", predict_languages(df, model)).collect()}
    assert all(got[i]["lang"] == lang for i, (_, lang) in enumerate(made))
    assert (got[900]["lang"], got[901]["lang"], got[901]["score"]) == ("und", "und", 0.0)
    empty = fit_languages(df.filter("false"))
    assert df.select(predict_languages(df, empty).alias("p")).select("p.lang").distinct().first()[0] == "und"


def test_rare_languages_are_learnt(spark):
    parts = {"aa": ["ba", "lo", "mi", "ta"], "bb": ["kut", "sch", "erz"]}
    made = [(" ".join("".join(RNG.choices(parts[lang], k=3)) for _ in range(9)), lang)
            for lang in ["aa"] * 1500 + ["bb"] * 4]
    df = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(made)], "doc_id long, text string, lang string")
    model = fit_languages(df, sample_docs=20, max_words=10, max_grams=10)
    assert model.languages == ["aa", "bb"]
    assert all(model.predict(text)[0] == lang for text, lang in made)


def test_neighbours_and_their_ties(spark):
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 2), -1).reshape(-1, 2)
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert sorted(hilbert_keys(cells, 3).tolist()) == list(range(64)) and np.abs(np.diff(path, axis=0)).sum(1).max() == 1
    rng = np.random.default_rng(8)
    data = rng.normal(size=(900, 6)).round(1)
    data[100:160] = data[100]  # many copies: the smallest ids win
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(2000, None), (2001, [0.0] * 6), (2002, [float("nan")] * 6), (2003, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df.filter("vec_id % 50 = 0 or vec_id > 1999"), k=5).orderBy("query_id", "rank").collect()
    hits = total = 0
    for q in range(0, 900, 50):
        far = np.sqrt(((data - data[q]) ** 2).sum(1))
        far[q] = np.inf
        want = np.lexsort((np.arange(900), far))[:5].tolist()
        hits, total = hits + len(set(want) & {r["vec_id"] for r in got if r["query_id"] == q}), total + 5
    assert hits >= 0.9 * total and {r["query_id"] for r in got} == set(range(0, 900, 50))
    assert [r["vec_id"] for r in got if r["query_id"] == 100] == [101, 102, 103, 104, 105]
    assert nearest_neighbours(df.filter("false"), df).count() == 0


def test_repeated_rows_take_no_places_of_other_neighbours(spark):
    rng = np.random.default_rng(9)
    data = rng.normal(size=(60, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] * 2 + [(70, (data[0] + 0.001 * j).tolist()) for j in range(1, 30)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df.filter("vec_id = 0"), k=10).orderBy("rank").collect()
    want = np.argsort(((data - data[0]) ** 2).sum(1))[1:10].tolist()
    assert [r["vec_id"] for r in got] == [70, *want]


def test_bitmaps_differ_in_no_more_bits_than_sets_in_items():
    rng = np.random.default_rng(5)
    for size in (0, 1, 40, 150, 5000):
        a = np.unique(rng.integers(0, 1 << 32, size, dtype=np.uint32))
        b = np.unique(np.concatenate([a[size // 10:], rng.integers(0, 1 << 32, size // 10, dtype=np.uint32)]))
        differing = np.bitwise_count((parity_bitmap(a) ^ parity_bitmap(b)).view(np.uint64)).sum()
        assert differing <= len(np.setxor1d(a, b))
        assert not (parity_bitmap(a) ^ parity_bitmap(a)).any()
