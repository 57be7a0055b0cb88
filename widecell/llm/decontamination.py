"""Benchmark decontamination: find test questions and answers inside documents.

All word windows of the benchmark go into one Aho-Corasick automaton, so a
document is scanned once however many windows there are.  A benchmark too
large for that is reduced to the windows whose hashes occur in the documents
at hand, and these fill as many automata as they need, one after another.  Text is compared
after lower-casing A-Z and turning every other ASCII character that is not a
letter or digit into a space; hits are mapped back to places in the original.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.llm.common import texts
from widecell.llm.rolling import prefix_sums, stretch_hashes

#: Characters of windows that one automaton may hold, at about 35 bytes of memory each.
MAX_WINDOW_CHARS = 5_000_000
#: Characters of documents that are scanned together when the benchmark needs more than one automaton.
CHARS_TOGETHER = 32_000_000

HITS = (
    "n_words long, n_hit long, items array<string>, "
    "spans array<struct<start: long, end: long>>"
)

_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def _folded(text: str) -> bytes:
    """The text's UTF-8 bytes with A-Z lower-cased and separators as spaces; length unchanged."""
    return text.encode("utf-8", "replace").translate(_FOLD)


def _window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """A hash of every ``window`` consecutive words."""
    if len(words) < window:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(joined))
    return stretch_hashes(prefix_sums(joined), starts[: len(words) - window + 1], ends[window - 1 :])


def _built(owners: dict[tuple[bytes, ...], set[str]]) -> ahocorasick.Automaton:
    """An automaton of windows; each maps to its word count and items.

    One byte stands for one character, which keeps the scan narrow.  Every
    word has a space on either side, so windows match whole words only.
    """
    automaton = ahocorasick.Automaton()
    for words, of in owners.items():
        automaton.add_word(f" {b' '.join(words).decode('latin-1')} ", (len(words), of))
    if owners:
        automaton.make_automaton()
    return automaton


@lru_cache(maxsize=2)
def _whole(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton:
    """One automaton of every item's windows."""
    owners: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        words = _folded(text).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(tuple(words[i : i + window]), set()).add(item)
    return _built(owners)


@lru_cache(maxsize=1)
def _hashed(items: tuple[tuple[str, str], ...], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The window hashes of all items in a row, and where each item's begin."""
    found = [_window_hashes(_folded(text).split(), window) for _, text in items]
    return np.concatenate(found), np.cumsum([0, *map(len, found)])


def _in_parts(
    items: tuple[tuple[str, str], ...], window: int, most: int, together: list[str]
) -> Iterator[ahocorasick.Automaton]:
    """Automata of at most ``most`` characters (or one window) for all windows that the texts may hold."""
    hashes, begin = _hashed(items, window)
    present = np.unique(np.concatenate([hashes[:0], *(_window_hashes(_folded(text).split(), window) for text in together)]))
    places = np.flatnonzero(np.isin(hashes, present))
    first = np.searchsorted(places, begin)
    owners: dict[tuple[bytes, ...], set[str]] = {}
    held = 0
    for number in np.flatnonzero((np.diff(first) > 0) | (np.diff(begin) == 0)).tolist():
        item, text = items[number]
        words = _folded(text).split()
        short = [0] if 0 < len(words) < window else []
        for i in short or (places[first[number] : first[number + 1]] - begin[number]).tolist():
            key = tuple(words[i : i + window])
            size = 0 if key in owners else sum(map(len, key)) + len(key) + 1
            if owners and held + size > most:
                yield _built(owners)
                owners, held = {}, 0
                size = sum(map(len, key)) + len(key) + 1
            owners.setdefault(key, set()).add(item)
            held += size
    if owners:
        yield _built(owners)


class _Hits:
    """What automata found in one text so far."""

    def __init__(self) -> None:
        self.words: np.ndarray | None = None  # whether each word is inside a window
        self.items: set[str] = set()

    def scan(self, text: str, automaton: ahocorasick.Automaton) -> None:
        words = _folded(text).split()
        if not words or not len(automaton):
            return
        joined = f" {b' '.join(words).decode('latin-1')} "
        found = list(automaton.iter(joined))
        if not found:
            return
        spaces = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
        after = np.searchsorted(spaces, [end for end, _ in found])  # words before each hit's end
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, after - [n for _, (n, _) in found], 1)
        np.add.at(edges, after, -1)
        hit = np.cumsum(edges)[:-1] > 0
        self.words = hit if self.words is None else self.words | hit
        self.items.update(*(of for _, (_, of) in found))

    def row(self, text: str) -> dict:
        folded = _folded(text)
        if self.words is None:
            return {"n_words": len(folded.split()), "n_hit": 0, "items": [], "spans": []}
        # Words of the original text: where a run of kept bytes begins and ends.
        kept = np.concatenate(([False], np.frombuffer(folded, np.uint8) != 32, [False]))
        turns = np.flatnonzero(kept[1:] != kept[:-1])
        starts, ends = turns[::2], turns[1::2]
        runs = np.flatnonzero(np.diff(np.concatenate(([False], self.words, [False])).astype(np.int8)))
        characters = np.concatenate(([0], np.cumsum((np.frombuffer(text.encode("utf-8", "replace"), np.uint8) & 0xC0) != 0x80)))
        spans = [
            {"start": int(characters[starts[a]]), "end": int(characters[ends[b - 1]])}
            for a, b in zip(runs[::2], runs[1::2])
        ]
        return {"n_words": len(self.words), "n_hit": int(self.words.sum()), "items": sorted(self.items), "spans": spans}


def _together(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[pa.RecordBatch]:
    """The batches' rows in batches of about ``chars`` bytes or more."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= chars:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, most: int = MAX_WINDOW_CHARS
) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and whose they are.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  A window is ``window`` consecutive
    words of an item, or all of a shorter item's.  Returns ``doc_id,
    n_words, n_hit, items`` (item ids as strings, sorted) and ``spans`` (code
    points of the original text, end exclusive).

    A null or empty text has no words and no hits; an item without words or
    without an id never matches; items repeated under one id count once; an
    empty benchmark hits nothing.

    The benchmark's text is sent to every task.  ``most`` bounds the
    characters of windows in one automaton, not the benchmark: the results
    are the same for any value.
    """
    known = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    items = tuple(sorted((str(r[0]), r[1]) for r in known.select("item_id", "text").collect()))
    fits = window * sum(len(text) for _, text in items) <= most
    ids = docs.select("doc_id").schema
    schema = f"doc_id {ids[0].dataType.simpleString()}, {HITS}"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if fits else _together(batches, CHARS_TOGETHER):
            own = list(texts(batch))
            hits = [_Hits() for _ in own]
            for automaton in [_whole(items, window)] if fits else _in_parts(items, window, most, own):
                for text, found in zip(own, hits):
                    found.scan(text, automaton)
            rows = [found.row(text) for text, found in zip(own, hits)]
            found = pa.array(rows, _HIT_TYPE)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *found.flatten()], ["doc_id", *(f.name for f in _HIT_TYPE)]
            )

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


_HIT_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("n_hit", pa.int64()),
    ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def contaminated():
    """Whether benchmark windows cover a twentieth or more of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
