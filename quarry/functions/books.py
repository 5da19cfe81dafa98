"""Cut the text of a scanned book into its stories."""

from __future__ import annotations

import re

#: A line that begins or ends the book proper, such as ``*** START OF THIS BOOK ***``.
START, END = re.compile(r"^\s*\*{3}\s*START\b.*$", re.I | re.M), re.compile(r"^\s*\*{3}\s*END\b.*$", re.I | re.M)
CONTENTS = re.compile(r"^\s*(?:table of )?contents\W*$", re.I)
#: Dots or spaces and the page number after a title in the contents.
LEADER = re.compile(r"(?:\s*\.{2,}\s*|\s{2,})\d+\s*$")
#: A page number on a line of its own.
FOLIO = re.compile(r"^\s*[-\[(]\s*\d+\s*[-\])]\s*$")


def body(text: str) -> str:
    """What lies between the first start mark and the last end mark after it; without a mark, from the beginning or to the end."""
    if start := START.search(text):
        text = text[start.end():]
    ends = [m.start() for m in END.finditer(text)]
    return text[:ends[-1]] if ends else text


def _plain(line: str) -> str:
    return " ".join(line.split()).casefold()


def stories(text: str | None) -> list[tuple[str | None, str]]:
    """Title and text of every story of a book, in order.

    Titles come from the contents list, which ends at two empty lines, and are
    found again in order as lines of their own; titles that aren't found are
    passed over, and what stands before the first one is left out. A book without
    contents, or with none of its titles, is cut at three or more empty lines and
    its stories have no title. Page numbers are removed. Null and blank texts
    have no stories.
    """
    lines = [line.rstrip() for line in body(text or "").split("\n") if not FOLIO.match(line)]
    top = next((i for i, line in enumerate(lines) if CONTENTS.match(line)), None)
    if top is not None:
        titles, at, empty = [], top + 1, 0
        while at < len(lines) and (empty < 2 or not titles):
            empty = 0 if lines[at] else empty + 1
            if lines[at]:
                titles.append(LEADER.sub("", lines[at]).strip())
            at += 1
        places: dict[str, list[int]] = {_plain(t): [] for t in titles}
        for i in range(len(lines) - 1, at - 1, -1):
            if (line := _plain(lines[i])) in places:
                places[line].append(i)
        found, last = [], at - 1
        for title in titles:
            ahead = places[_plain(title)]
            while ahead and ahead[-1] <= last:
                ahead.pop()
            if ahead:
                last = ahead.pop()
                found.append((title, last))
        if found:
            ends = [i for _, i in found[1:]] + [len(lines)]
            return [(title, "\n".join(lines[i + 1:end]).strip("\n")) for (title, i), end in zip(found, ends)]
        lines = lines[at:]
    return [(None, part.strip("\n")) for part in re.split(r"\n{4,}", "\n".join(lines)) if part.strip()]
