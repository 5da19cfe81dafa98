"""Exact copies, tokenizer alignment and fill-in-the-middle against plain Python on small made-up tables."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm.alignment import align_tokenizers, aligner, piece_file
from quarry.llm.exact_dedup import ContentTable, drop_equal_texts, group_equal_texts
from quarry.llm.fill_in_middle import PieceTable, choose, fill_in_middle, original_text, parse
from quarry.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, kept string, n string, chunk string"
ODD = [None, "", "A", "a", "É", "é", "Hot text " * 40, "hot TEXT " * 40, "<P>", "x <S> y", "\n\n a  b\t", " ", "  ", "no▁space", "a\x00b",
       "ﬁ é 日本語 \U0001f600", "word\n\nword \n word  ", "<|endoftext|></s>", "y" * 3000, "r\r\n;\r x y　"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = ODD + [rng.choice(ODD[4:8]) for _ in range(60)] + [
        "".join(rng.choice(["the ", "Word", "ß", " ", "\n", "12", "-", "ing "]) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in rows], SCHEMA).repartition(5)


def test_content_table_numbers_contents_until_it_is_full():
    table = ContentTable(100_000)
    texts = [str(i % 700).encode() for i in range(3000)]
    assert [table.number(t) for t in texts] == [i % 700 for i in range(3000)]
    assert table.number(b"x" * 100_000) is None and table.number(b"5") == 5
    assert ContentTable(10).number(b"x" * 100) == 0  # one content always finds room


@pytest.mark.parametrize("table_bytes", [1 << 20, 4_000])  # the second makes buckets overflow
def test_copies(docs, rows, table_bytes):
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate(small), []).append(i)
    want = {i: (max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"])
           for r in group_equal_texts(docs, table_bytes).collect()}
    assert got == want
    kept = drop_equal_texts(docs, table_bytes=table_bytes)
    assert kept.count() == len(groups) and kept.columns == docs.columns


def test_copies_with_shared_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "A"), (5, "b"), (5, "b"), (None, "b"), (-2, "c"), (None, "c")],
                                 "doc_id long, text string").repartition(3)
    got = group_equal_texts(docs).collect()
    assert len(got) == 7 and sum(r["kept"] for r in got) == 3
    assert {(r["keep_id"], r["group_size"]) for r in got} == {(None, 2), (5, 3), (-2, 2)}
    assert group_equal_texts(docs.filter("false")).count() == 0


def test_texts_aligned_together_or_alone_are_equal():
    tool = aligner(tokenizer_file(), piece_file())
    texts = [None, "", "one two", "two\tone", "one <|endoftext|>\n two", "  ", "one two one two"]

    def plain(found):
        return found and [x.tolist() for x in found[:2]] + [found[2]]

    together = [plain(x) for x in tool.align(texts)]
    assert together == [plain(next(tool.align([t]))) for t in texts] and together[:2] == [None, None]
    assert together[6][0] == [2 * n for n in together[2][0]]


def test_alignment(docs, rows):
    tool = aligner(tokenizer_file(), piece_file())
    want, df = {}, Counter()
    for i, text in rows:
        want[i] = (0, 0, 0, [], "")
        if not text:
            continue
        a, b = tool.a.encode(" " + text, add_special_tokens=False).ids, tool.b.encode(text)
        whole = (" " + text).encode()
        if {b"".join(tool.a_bytes[x] for x in a), b"".join(tool.b_bytes[x] for x in b)} != {whole}:
            continue
        ends_a, ends_b = np.cumsum([len(tool.a_bytes[x]) for x in a]), np.cumsum([len(tool.b_bytes[x]) for x in b])
        links = [(x, y) for j, x in enumerate(a) for k, y in enumerate(b)
                 if max(ends_a[j] - len(tool.a_bytes[x]), ends_b[k] - len(tool.b_bytes[y])) < min(ends_a[j], ends_b[k])] \
            if len(a) < 500 else [(a[np.searchsorted(ends_a, e)], b[np.searchsorted(ends_b, e)]) for e in np.union1d(ends_a, ends_b)]
        both = np.intersect1d(ends_a, ends_b)
        groups = ";".join("|".join(",".join(str(x) for x, e in zip(ids, ends) if low < e <= high)
                                   for ids, ends in ((a, ends_a), (b, ends_b))) for low, high in zip([0, *both], both))
        want[i] = (len(a), len(b), len(both), links, sha(groups))
        df.update(set(links))
    best = Counter()
    for (a, _), n in df.items():
        best[a] = max(best[a], n)
    documents, pairs = align_tokenizers(docs)
    got = {r["doc_id"]: tuple(r)[1:] for r in documents.collect()}
    assert got == {i: (a, b, g, len(links), sum(df[x] == best[x[0]] for x in links), sum(df[x] for x in links), h)
                   for i, (a, b, g, links, h) in want.items()}
    assert {(r["a"], r["b"]): r["docs"] for r in pairs.collect()} == df
    assert want[rows[13][0]][0] == 0 < want[rows[17][0]][0]  # a changed character; special tokens as plain text
    none = align_tokenizers(docs.filter("false"))
    assert none[0].count() == 0 and none[1].count() == 0


def test_pieces_are_cut_arranged_and_restored():
    table = PieceTable.of(b"abcdef").cut(2, 2, 6)
    assert [bytes(s) for s in table.spans()] == [b"ab", b"", b"cdef", b""]
    assert [bytes(s) for s in PieceTable.of(b"abcdef").cut(1, 3).cut(2, 4).spans()] == [b"a", b"b", b"c", b"d", b"ef"]
    moved = PieceTable.of(b"abcdef").cut(2, 4).arrange((2, 0, 1))
    assert moved.text() == b"<S>ef<P>ab<M>cd" and moved.sha256() == sha("<S>ef<P>ab<M>cd")
    assert moved.restore((2, 0, 1)).text() == b"abcdef" == parse(moved.text(), "spm").text()


def test_fill_in_middle(docs, rows):
    from pyspark.sql import functions as F

    done = fill_in_middle(docs)
    got = {r["doc_id"]: r for r in done.withColumn("back", original_text(F.col("output"), F.col("form"))).collect()}
    assert len(got) == len(rows) and {r["form"] for r in got.values()} == {"plain", "psm", "spm"}
    for i, text in rows:
        text, r = text or "", got[i]
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        h = [int(sha(f"1:{i}")[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}")
        else:
            want = ("psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")
        assert (r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == want
        assert r["n"] == len(units) and r["back"] == text and r["output_sha256"] == sha(want[3])
    assert fill_in_middle(docs.filter("false")).count() == 0
    long = ("word, " * 400_000).encode()
    n, form, table = choose(None, long, plain_percent=0)
    assert n == 1_200_000 and parse(table.text(), form).text() == long


def test_tokenizer_files_come_from_the_environment():
    assert os.path.dirname(piece_file()) == os.environ["TOKENIZER_DIR"] and piece_file("x") == "x"
