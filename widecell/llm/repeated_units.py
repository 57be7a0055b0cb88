"""Removal of repeated lines, sentences and passages by hashing.

Texts are split into lines, and lines into sentences.  Passages that start
and end inside sentences are found by stretches between cuts that the words
around them decide, so copies are cut alike wherever they stand.  Units are
compared after lower-casing and collapsing white space, by a 128-bit digest
over the whole corpus.  The document with the smallest ``doc_id`` keeps a
unit; every other occurrence goes, and its place in the original text is
reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.llm.common import stored, texts
from widecell.llm.rolling import prefix_sums, stretch_hashes

#: Whether a character is white space; none above these is.
_SPACE = np.array([chr(c).isspace() for c in range(0x3002)])

#: Neighbouring words whose hash decides on a cut, places of which the one with the least hash is
#: cut, and words that a stretch has at least.  A copied run of 48 words always holds a whole stretch.
_NEAR, _PLACES, _STRETCH = 3, 16, 15

#: Characters of short texts that are split together.
_TOGETHER = 1 << 16

#: ``(start, end, digest)`` of parts of a text.
Parts = list[tuple[int, int, bytes]]


def split_texts(batch: Iterator[str], min_words: int) -> Iterator[tuple[str, Parts, Parts]]:
    """Each text with its units and its stretches; short texts are split together, which is much faster."""
    block, size = [], 0
    for text in batch:
        block.append(text)
        size += len(text) + 1
        if size >= _TOGETHER:
            yield from _split_block(block, min_words)
            block, size = [], 0
    if block:
        yield from _split_block(block, min_words)


def _split_block(block: list[str], min_words: int) -> Iterator[tuple[str, Parts, Parts]]:
    """The texts of ``block`` with their parts, found in one pass over all their words."""
    whole = "\n".join(block)
    chars = np.frombuffer(whole.encode("utf-32-le"), "<u4")
    spaces = np.concatenate([[True], _SPACE[np.minimum(chars, len(_SPACE) - 1)], [True]])
    edges = np.flatnonzero(spaces[1:] != spaces[:-1])
    first, last = edges[::2], edges[1::2]  # where each word starts and ends
    breaks = np.concatenate([[-1], np.flatnonzero(chars == 10), [len(chars)]])
    line = np.searchsorted(breaks, first) - 1  # each word's line, counted over the block

    joined = " ".join(whole.lower().split()).encode()
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1)[: len(first)], np.append(gaps, len(joined))[: len(first)]

    offsets = np.cumsum([0, *(len(text) + 1 for text in block)])
    heads, tails = _units(joined, ends, line, min_words)
    opens, closes = np.append(True, line[1:] != line[:-1]), np.append(line[1:] != line[:-1], True)
    unit_from = np.where(opens[heads], breaks[line[heads]] + 1, first[heads])
    unit_to = np.where(closes[tails - 1], breaks[line[tails - 1] + 1], np.append(first, 0)[tails])
    unit_digests = [
        xxhash.xxh3_128_digest(joined[a:b]) for a, b in zip(starts[heads].tolist(), ends[tails - 1].tolist())
    ]
    units = _by_text(offsets, unit_from, unit_to, unit_digests)

    heads, tails = _stretches(joined, starts, ends, np.searchsorted(offsets, first, "right"))
    # Seeded, so that a stretch never equals the line or sentence in the same place.
    digests = [
        xxhash.xxh3_128_digest(joined[a:b], seed=1) for a, b in zip(starts[heads].tolist(), ends[tails - 1].tolist())
    ]
    # The space after a stretch belongs to it, but not the end of a line; a cut always has a word after it.
    until = np.where(closes[tails - 1], last[tails - 1], first[tails])
    return zip(block, units, _by_text(offsets, first[heads], until, digests))


def _by_text(offsets: np.ndarray, start: np.ndarray, end: np.ndarray, digests: list[bytes]) -> Iterator[Parts]:
    """Parts of a block dealt to its texts, which start at ``offsets``, with places counted in each text."""
    bounds = np.searchsorted(start, offsets)
    own = np.repeat(offsets[:-1], np.diff(bounds))
    parts = list(zip((start - own).tolist(), (end - own).tolist(), digests))
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        yield parts[a:b]


def _units(joined: bytes, ends: np.ndarray, line: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and word after the last of each line, then of its sentences if it has several.

    Lines count whatever their length, unless blank.  Sentences of fewer than
    ``min_words`` words are left out: inside a line, short phrases repeat by
    chance.
    """
    if not len(line):
        return line, line
    new_line = line[1:] != line[:-1]
    stops = np.isin(np.frombuffer(joined, np.uint8)[ends[:-1] - 1], np.frombuffer(b".!?", np.uint8))
    lines = np.append(0, np.flatnonzero(new_line) + 1)
    sentences = np.append(0, np.flatnonzero(new_line | stops) + 1)
    line_tails, tails = np.append(lines[1:], len(line)), np.append(sentences[1:], len(line))
    of_line = np.searchsorted(lines, sentences, "right") - 1
    kept = (np.bincount(of_line)[of_line] > 1) & (tails - sentences >= min_words)
    order = np.argsort(np.concatenate([2 * lines, 2 * sentences[kept] + 1]))
    return np.concatenate([lines, sentences[kept]])[order], np.concatenate([line_tails, tails[kept]])[order]


def _stretches(joined: bytes, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and word after the last of stretches between cuts, in order; ``text`` numbers each word's text.

    Of any ``_PLACES`` neighbouring places the one with the least hash is a
    cut, so cuts inside a copied run are the same in every copy.  From each
    cut a stretch goes to the first cut at least ``_STRETCH`` words on;
    stretches overlap and cover a copied run but for its ends.
    """
    reach = _NEAR + _PLACES - 2
    if len(starts) <= reach:
        return starts[:0], starts[:0]
    least = stretch_hashes(prefix_sums(joined), starts[: 1 - _NEAR], ends[_NEAR - 1 :])
    place, width = np.arange(len(least)), 1
    while width < _PLACES:  # the least of twice as many places each time, the first of equals
        step = min(width, _PLACES - width)
        place = np.where(least[:-step] <= least[step:], place[:-step], place[step:])
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = place[text[:-reach] == text[reach:]]  # no text's cuts depend on its neighbour
    cuts = place[np.append(True, place[1:] != place[:-1])] if len(place) else place
    until = np.searchsorted(cuts, cuts + _STRETCH)
    found = until < len(cuts)
    heads, tails = cuts[found], cuts[until[found]]
    inside = text[heads] == text[tails]
    return heads[inside], tails[inside]


def _unit_rows(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id`` and digest (as two numbers) of each document's distinct units."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{d for *_, d in units + stretches} for _, units, stretches in split_texts(texts(batch), min_words)]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            digests = np.frombuffer(b"".join(d for f in found for d in f), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(digests[:, 0]), pa.array(digests[:, 1])],
                ["doc_id", "hi", "lo"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(split, f"doc_id {kind}, hi long, lo long")


def remove_repeated_units(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """Keep the first occurrence of every line, sentence and longer passage, remove the rest.

    Lines are compared whatever their length, sentences inside a line from
    ``min_words`` words on.  Any other passage of 48 words or more loses its
    later copies too, except for some words at either end.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, the remaining ``text`` and ``removed``: spans of the original
    text (code points, end exclusive), in order.

    A null text is an empty one.  Rows repeated under one ``doc_id`` are one
    document and keep the same units.  A document without an id loses only
    what repeats within itself.

    Counting combines inside each task before the shuffle, so a line that
    most documents share costs a row for each task; its occurrences then meet
    the keeper in a join whose large partitions Spark splits.
    """
    rows = _unit_rows(docs.where(F.col("doc_id").isNotNull()), min_words)
    first = rows.groupBy("hi", "lo").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
    repeated = stored(first.where("_first < _last").drop("_last"), "repeated-units")
    later = (
        rows.join(repeated, ["hi", "lo"])
        .where("doc_id > _first")
        .groupBy("doc_id")
        .agg(F.collect_list("hi").alias("_later"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            split = split_texts(texts(batch), min_words)
            for (text, units, stretches), later in zip(split, batch.column("_later").to_pylist()):
                out.append(_without(text, units, stretches, set(later or ())))
            kept, removed = zip(*out) if out else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(removed, _SPANS)],
                ["doc_id", "text", "removed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text")
        .join(later, "doc_id", "left")
        .mapInArrow(cut, f"doc_id {kind}, text string, removed array<struct<start: long, end: long>>")
    )


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _without(text: str, units: Parts, stretches: Parts, later: set[int]) -> tuple[str, list[dict]]:
    """The text without units kept elsewhere or seen above, and the spans taken out."""
    seen: set[bytes] = set()

    def repeats(digest: bytes) -> bool:
        known = digest in seen or int.from_bytes(digest[:8], "little", signed=True) in later
        seen.add(digest)
        return known

    gone: list[tuple[int, int]] = []
    gone_to = -1
    for start, end, digest in units:
        if end <= gone_to:
            continue  # its whole line went
        if repeats(digest):
            gone_to = end
            gone.append((start, end))
    gone += [(start, end) for start, end, digest in stretches if repeats(digest)]
    removed: list[list[int]] = []
    for start, end in sorted(gone):
        if removed and not text[removed[-1][1] : start].strip():
            removed[-1][1] = max(end, removed[-1][1])
        else:
            removed.append([start, end])
    kept, at = [], 0
    for start, end in removed:
        kept.append(text[at:start])
        at = end
    kept.append(text[at:])
    return "".join(kept), [{"start": a, "end": b} for a, b in removed]
