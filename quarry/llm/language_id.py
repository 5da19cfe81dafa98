"""Language identification by known words first, then by ever shorter character n-grams.

A word seen in training adds, for each language, the logarithm of its share of
that language's words. An unseen word falls back to its character n-grams of
the greatest length of which any is known, down to single letters. So frequent
function words decide at once, and new words still tell by their letters.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: A letter by Unicode; the pattern above also takes signs for numbers, such as fractions.
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)] if n > 1 else list(word)


@dataclass
class LanguageModel:
    """How much more likely each language makes an item than a language that never showed it, as logarithms.

    ``items`` has the first number and the sorted items of each length: words have
    length 0, character n-grams theirs. Workers turn them into look-up tables
    (``rows``); the driver never needs these. Item ``i`` was seen in the languages ``langs[starts[i]:starts[i + 1]]``
    and adds the ``gains`` at the same places; to all other languages it adds nothing.
    """

    languages: list[str]
    items: dict[int, tuple[int, pa.Array]]
    starts: np.ndarray
    langs: np.ndarray
    gains: np.ndarray
    _seen: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    @functools.cached_property
    def rows(self) -> dict[int, dict[str, int]]:
        return {0: {}} | {n: dict(zip(items.to_pylist(), range(first, first + len(items)))) for n, (first, items) in self.items.items()}

    def total(self, found: list[int], times: list[int]) -> np.ndarray:
        """What items add to each language, each as often as ``times`` says."""
        first, end = self.starts[found], self.starts[np.add(found, 1)]
        n = end - first
        at = np.repeat(end - np.cumsum(n), n) + np.arange(n.sum())
        return np.bincount(self.langs[at], self.gains[at] * np.repeat(times, n), len(self.languages))

    def unseen_score(self, word: str) -> np.ndarray:
        """The mean over the longest known n-grams; zeros for a word of unknown letters only."""
        if (known := self._seen.get(word)) is not None:
            return known
        score = np.zeros(len(self.languages))
        for n in sorted(self.rows, reverse=True)[:-1]:
            found = [row for g in grams(word, n) if (row := self.rows[n].get(g)) is not None]
            if found:
                score = self.total(found, [1] * len(found)) / len(found)
                break
        if len(self._seen) < 50_000:
            self._seen[word] = score
        return score

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability against the others, each word being evidence of its own.

        ``("und", 0.0)`` for a text that is null or has no letters.
        """
        counts = Counter(WORD.findall(text.lower())) if text and self.languages and LETTER.search(text) else None
        if not counts:
            return UNKNOWN, 0.0
        total, found, times = np.zeros(len(self.languages)), [], []
        for word, n in counts.items():
            if (row := self.rows[0].get(word)) is None:
                total += n * self.unseen_score(word)
            else:
                found.append(row)
                times.append(n)
        if found:
            total += self.total(found, times)
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(np.minimum(total - total[best], 0)).sum())


def fit_languages(labelled: DataFrame, sample_docs: int = 5_000, max_words: int = 50_000,
                  max_grams: int = 50_000, longest: int = 4) -> LanguageModel:
    """Learn from rows ``(doc_id, text, lang)``; rows without text or language are left out.

    Every language is learnt from a sample of about ``sample_docs`` of its own
    documents, chosen by a hash, or from all if it has fewer. The model keeps
    each language's ``max_words`` most frequent words and ``max_grams`` most
    frequent n-grams of each length from 1 to ``longest``. So its size depends
    on the number of languages only, and a rare language is known as well as
    its documents allow, however large the others are.
    """
    rows = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    buckets = 1 << 20
    shares = rows.groupBy("lang").agg(F.ceil(F.lit(sample_docs * buckets) / F.count(F.lit(1))).alias("kept"))
    sample = rows.join(F.broadcast(shares), "lang").filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)) < F.col("kept")).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[str, int, str], int] = Counter()
            for lang, texts in batch.groupby("lang")["text"]:
                words: dict[str, int] = Counter()
                for text in texts:
                    words.update(WORD.findall(text.lower()))
                for word, times in words.items():
                    found[lang, 0, word] = times
                    for n in range(1, longest + 1):
                        for gram in grams(word, n):
                            found[lang, n, gram] += times
            yield pd.DataFrame([(*key, times) for key, times in found.items()], columns=["lang", "n", "item", "times"])

    counts = sample.mapInPandas(count, "lang string, n int, item string, times bigint").groupBy("n", "item", "lang").agg(
        F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("n", "lang").orderBy(F.desc("times"), "item"))
    best = F.min("place").over(Window.partitionBy("n", "item"))
    kept = counts.withColumn("place", place).withColumn("best", best).filter(
        F.col("best") <= F.when(F.col("n") == 0, max_words).otherwise(max_grams)).select("n", "item", "lang", "times").toArrow()
    return _model(kept)


def _model(kept: pa.Table) -> LanguageModel:
    """The model of a table ``(n, item, lang, times)``."""
    kept = kept.combine_chunks().sort_by([("n", "ascending"), ("item", "ascending"), ("lang", "ascending")])
    languages = sorted(pc.unique(kept["lang"]).to_pylist())
    langs = pc.index_in(kept["lang"], pa.array(languages, pa.string())).to_numpy().astype(np.int16)
    n, times = kept["n"].to_numpy(), kept["times"].to_numpy()
    new = np.ones(len(n), bool)
    if len(n):
        items = kept["item"].combine_chunks()
        new[1:] = (n[1:] != n[:-1]) | pc.not_equal(items[1:], items[:-1]).to_numpy(zero_copy_only=False)
    starts = np.append(np.flatnonzero(new), len(n))
    found: dict[int, tuple[int, pa.Array]] = {}
    gains = np.empty(len(n))
    for length in np.unique(n).tolist():
        own = n == length
        totals = np.bincount(langs[own], times[own], len(languages))
        floor = 0.5 / totals.max()  # one for all languages, so that none gains by being rare
        gains[own] = np.log1p(times[own] / totals[langs[own]] / floor)
        first = np.flatnonzero(own & new)
        found[length] = int(np.searchsorted(starts, first[0])), items.take(pa.array(first))
    return LanguageModel(languages, found, starts, langs, gains)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column ``struct<lang, score>`` for the texts of ``docs``; the model travels to each executor once."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang: string, score: double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict.asNondeterministic()(F.col(text))  # so that a filter on the result doesn't predict again
