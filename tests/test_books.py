"""Stories of a made-up book, and authors with different short words."""

import random

from pyspark.sql import functions as F

from quarry.functions.books import stories
from quarry.plans.books import book_stories, story_authors

BOOK = """Front matter
*** START OF THIS BOOK ***
A word before

Contents

The Well ........ 3
A  Long Night     12
Never Printed  90


THE WELL

It was deep.
- 4 -
So deep. The Well was dry.

A Long Night

Dark.



Still dark.
*** END OF THIS BOOK ***
Advertisements"""


def test_stories_of_a_book():
    assert stories(BOOK) == [("The Well", "It was deep.\nSo deep. The Well was dry."), ("A  Long Night", "Dark.\n\n\n\nStill dark.")]
    assert stories("one\n\ntwo\n\n\n\nthree") == [(None, "one\n\ntwo"), (None, "three")]
    assert stories("CONTENTS\nLost 1\n\n\nonly text") == [(None, "only text")]
    assert stories(None) == stories(" \n ") == stories("*** START\n*** END") == []


def test_authors_are_told_by_short_words(spark, tmp_path):
    rng = random.Random(1)
    style = {"a": ["the", "of", "and", "so"], "b": ["the", "to", "but", "or"]}
    rows = [(str(i), "ab"[i % 2] if i else None, "\n\n\n\n".join(
        " ".join(rng.choice(style["ab"[i % 2]] + [f"subject{i}"]) for _ in range(60)) for _ in range(2))) for i in range(60)]
    books = spark.createDataFrame(rows, "book_id string, author string, text string")
    texts = book_stories(books).join(books.select("book_id", "author"), "book_id")
    got = story_authors(texts, str(tmp_path / "m"))
    assert got.count() == 120 and got.filter("split = 'test' and author != predicted").isEmpty()
    assert {tuple(r) for r in got.filter("split = 'unknown'").select("book_id", "predicted").collect()} == {("0", "a")}
    assert story_authors(texts.withColumn("author", F.lit(None).cast("string")), str(tmp_path / "n")).filter("predicted is not null").isEmpty()
