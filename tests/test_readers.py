"""Readers and writers over small files written by the test (contents made up for the test)."""

import os
import tempfile

from pyspark.sql import types as T

from quarry.sources.readers import (read_delimited, read_json_docs, read_labeled_files, read_lines, read_vectors,
                                    read_vocab, read_with_defaults, read_xml, write_delimited, write_xml)


def _write(folder, name, text, mode="w"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, encoding=None if "b" in mode else "latin-1") as fh:
        fh.write(text)
    return path


def test_delimited_and_defaults(spark):
    d = tempfile.mkdtemp()
    _write(d, "a.tsv", "id\tname\n1\tcafé\n2\tno \"quote\n")
    df = read_delimited(spark, os.path.join(d, "a.tsv"), "id int, name string", sep="\t", encoding="latin-1",
                        quote=None)
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, "café"), (2, 'no "quote')]
    _write(d, "shards/p0.csv", "1,,3.5\n")
    _write(d, "shards/p1.csv", "2,x,\n")
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("v", T.DoubleType())])
    got = read_with_defaults(spark, os.path.join(d, "shards"), schema, {"s": "none", "v": 0.0}).orderBy("k")
    assert [tuple(r) for r in got.collect()] == [(1, "none", 3.5), (2, "x", 0.0)]


def test_lines_json_xml_vectors(spark):
    d = tempfile.mkdtemp()
    _write(d, "lines/spam.txt", "buy now\nfree\n")
    _write(d, "lines/ham.txt", "hello\n")
    lines = read_lines(spark, os.path.join(d, "lines"), label_from_name=True)
    assert sorted((r["label"], r["line"]) for r in lines.collect()) == [("ham", "hello"), ("spam", "buy now"),
                                                                         ("spam", "free")]
    _write(d, "docs/w1.json", '{"name": "a", "tasks": [{"args": ["x"]}]}')
    _write(d, "docs/w2.json", '{"name": ')
    schema = T.StructType([T.StructField("name", T.StringType())])
    docs = {os.path.basename(r["path"]): r["doc"] for r in read_json_docs(spark, os.path.join(d, "docs"),
                                                                          schema).collect()}
    assert docs["w1.json"]["name"] == "a" and docs["w2.json"] is None
    _write(d, "lib.xml", '<items><item type="book"><title>T</title><year>1999</year></item>'
                         '<item type="film"><title>F</title><year>2001</year><director>D</director></item></items>')
    x = read_xml(spark, os.path.join(d, "lib.xml"), "item")
    assert sorted(r["title"] for r in x.collect()) == ["F", "T"] and "_type" in x.columns
    write_xml(x, os.path.join(d, "out_xml"), "item")
    assert read_xml(spark, os.path.join(d, "out_xml"), "item").count() == 2
    _write(d, "vec.txt", "the 0.1 0.2\ncat -1 2\n")
    v = {r["word"]: r["vector"] for r in read_vectors(spark, os.path.join(d, "vec.txt")).collect()}
    assert v == {"the": [0.1, 0.2], "cat": [-1.0, 2.0]}
    _write(d, "vocab.txt", "1\taa\n2\tab\n")
    assert [tuple(r) for r in read_vocab(spark, os.path.join(d, "vocab.txt")).orderBy("id").collect()] == \
        [(1, "aa"), (2, "ab")]


def test_labeled_files_and_ordered_export(spark):
    d = tempfile.mkdtemp()
    _write(d, "imgs/cat/1.bin", b"\x00\x01", "wb")
    _write(d, "imgs/dog/2.bin", b"\x02", "wb")
    f = read_labeled_files(spark, os.path.join(d, "imgs"), "*.bin")
    assert sorted((r["label"], r["length"]) for r in f.collect()) == [("cat", 2), ("dog", 1)]
    df = spark.createDataFrame([(1, "a", "train"), (2, "b", "valid")], "x int, y string, split string")
    write_delimited(df, os.path.join(d, "export"), ["y", "x"], partition_by=["split"])
    text = spark.read.text(os.path.join(d, "export", "split=train")).collect()
    assert [r["value"] for r in text] == ["a,1"]
