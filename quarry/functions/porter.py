"""The Porter (1980) suffix-stripping stemmer, as published, and a vectorised Spark wrapper.

This is the algorithm of the original paper (steps 1a to 5b, measure-based
conditions, longest listed suffix wins within a step), without later
departures such as leaving words of one or two letters alone. Words are
expected in lower case. The Spark wrapper maps whole token arrays through an
Arrow-batched pandas UDF with a per-worker cache, so each distinct word is
stemmed once per executor.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VOWELS = set("aeiou")


def _is_consonant(word: str, i: int) -> bool:
    ch = word[i]
    if ch in _VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _is_consonant(word, i - 1)
    return True


def measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    m, prev_vowel = 0, False
    for i in range(len(stem)):
        cons = _is_consonant(stem, i)
        if cons and prev_vowel:
            m += 1
        prev_vowel = not cons
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _is_consonant(word, len(word) - 1)


def _cvc(word: str) -> bool:
    n = len(word)
    return (n >= 3 and _is_consonant(word, n - 3) and not _is_consonant(word, n - 2)
            and _is_consonant(word, n - 1) and word[-1] not in "wxy")


def _apply(word: str, rules, cond) -> str:
    """First listed suffix that matches decides; its condition gates the replacement."""
    for suffix, repl in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            return stem + repl if cond(stem, suffix) else word
    return word


# Step 2 and 3 suffix replacements, and step 4 suffixes removed, as listed in the paper.
STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
         ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
         ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
         ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")]
STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
         ("ness", "")]
STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
         "ism", "ate", "iti", "ous", "ive", "ize"]


def _longest_first(rules):
    return sorted(rules, key=lambda r: -len(r[0]))


_STEP2 = _longest_first(STEP2)
_STEP3 = _longest_first(STEP3)
_STEP4 = _longest_first([(s, "") for s in STEP4])


@lru_cache(maxsize=200_000)
def stem(word: str) -> str:
    w = word
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    follow_up = False
    if w.endswith("eed"):
        if measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w, follow_up = w[:-2], True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w, follow_up = w[:-3], True
    if follow_up:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif measure(w) == 1 and _cvc(w):
            w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Steps 2 to 4
    w = _apply(w, _STEP2, lambda s, _: measure(s) > 0)
    w = _apply(w, _STEP3, lambda s, _: measure(s) > 0)
    w = _apply(w, _STEP4, lambda s, suf: measure(s) > 1 and (suf != "ion" or s.endswith(("s", "t"))))
    # Step 5a
    if w.endswith("e"):
        s = w[:-1]
        if measure(s) > 1 or (measure(s) == 1 and not _cvc(s)):
            w = s
    # Step 5b
    if measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


@F.pandas_udf(T.ArrayType(T.StringType()))
def stem_tokens(tokens: pd.Series) -> pd.Series:
    """Stem every token of every array (nulls stay null)."""
    return tokens.map(lambda arr: None if arr is None else [stem(t) for t in arr])


def stemmed(tokens: Column) -> Column:
    return stem_tokens(tokens)
