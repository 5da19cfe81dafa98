"""Token ids of whole texts, encoded inside Arrow batches.

The byte-level tokenizers used here never merge across the border between a
word and the white space that follows it, so a text's ids are those of its
words one after another. A batch of texts is cut into words at once, and every
different word is looked up only once. Each Python worker keeps the ids of words
it has seen and hands only new ones to the tokenizer, which saves most of its time.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

#: A space or line feed begins a new piece. Other white space next to them can change the split.
PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: A worker keeps the ids of the first pieces it sees, up to this length and number: about 120 MB.
_KEEP_CHARS, _KEEP = 40, 600_000
#: Texts are cut into words this many bytes at a time, and this many new words go to the tokenizer together.
_BATCH_BYTES, _BATCH_WORDS = 1 << 23, 10_000
#: Signs that end a word of plain letters for good. An apostrophe doesn't: it may belong to an ending like ``'s``.
_SIGNS, _LETTERS = np.zeros(256, bool), np.zeros(256, bool)
_SIGNS[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = True
_LETTERS[[*range(65, 91), *range(97, 123)]] = True


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def cut_texts(texts: Sequence[str | None], signs: bool = False, words: bool = True,
              size: int | None = None) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Texts cut into the pieces of :data:`PIECE`, in batches of about ``size`` bytes (8 MB).

    Gives the different pieces of a batch, the number of each piece in order, and
    where each text's pieces begin, with the end of the last. Texts with other
    white space, or all without ``words``, stay whole; null counts as empty. ``signs`` also cuts between a
    letter from A to Z and a sign.
    """
    column = pa.array(texts, pa.large_string(), from_pandas=True).fill_null("")
    whole = np.array([isinstance(t, str) and not (words and OTHER_SPACE.search(t) is None) for t in texts], bool)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    batch = (offsets[:-1] - offsets[0]) // (size or _BATCH_BYTES)
    borders = [*np.flatnonzero(np.diff(batch, prepend=-1)), len(column)]
    for first, last in zip(borders, borders[1:]):
        ends = offsets[first:last + 1] - offsets[first]
        if not ends[-1]:
            yield [], np.empty(0, np.int64), np.zeros(len(ends), np.int64)
            continue
        data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[first]:offsets[last]]
        space = (data == 32) | (data == 10)
        begins = np.empty(len(data) + 1, bool)
        begins[1:-1] = space[1:] & ~space[:-1]
        if signs:
            begins[1:-1] |= _SIGNS[data[1:]] & _LETTERS[data[:-1]]
        for i in np.flatnonzero(whole[first:last]):
            begins[ends[i]:ends[i + 1]] = False
        begins[ends] = True
        at = np.flatnonzero(begins)
        pieces = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data)).dictionary_encode()
        yield pieces.dictionary.to_pylist(), pieces.indices.to_numpy(), np.searchsorted(at, ends)


def gather(parts: np.ndarray, sizes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts with these ``numbers`` one after another, and where each begins, with the end of the last.

    ``parts`` holds all parts in a row, and ``sizes`` says how long they are.
    """
    taken = sizes[numbers]
    begins = np.concatenate([[0], np.cumsum(taken)])
    shift = (np.cumsum(sizes) - sizes)[numbers] - begins[:-1]
    return parts[np.repeat(shift, taken) + np.arange(begins[-1])], begins


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.lru_cache(maxsize=2)
def batch_encoder(path: str) -> Callable[[Sequence[str | None]], Iterator[np.ndarray]]:
    """A function from texts to the ids of each (unsigned 32 bits, little-endian); null counts as empty.

    ``path`` is a tokenizer file with byte-level BPE and the usual split into
    words. Strings of special tokens in a text are ordinary text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one task, one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    known: dict[str, bytes] = {}

    def ids(pieces: list[str]) -> list[bytes]:
        found = [known.get(p) for p in pieces]
        new = [i for i, x in enumerate(found) if x is None]
        for at in range(0, len(new), _BATCH_WORDS):
            some = new[at:at + _BATCH_WORDS]
            for i, x in zip(some, tokenizer.encode_batch_fast([pieces[i] for i in some], add_special_tokens=False)):
                found[i] = array("I", x.ids).tobytes()
                if len(known) < _KEEP and len(pieces[i]) <= _KEEP_CHARS:
                    known[pieces[i]] = found[i]
        return found

    def encode(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        for pieces, numbers, begins in cut_texts(texts, signs=True):
            found = ids(pieces)
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            joined, at = gather(np.frombuffer(b"".join(found), "<u4"), sizes, numbers)
            ends = at[begins].tolist()
            yield from (joined[a:b] for a, b in zip(ends, ends[1:]))

    return encode


def encoder(path: str) -> Callable[[str | None], np.ndarray]:
    """As :func:`batch_encoder`, for one text at a time."""
    encode = batch_encoder(path)
    return lambda text: next(encode([text]))
