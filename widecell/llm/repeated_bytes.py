"""Removal of long repeated strings by prefix-free parsing.

A rolling hash cuts every text into overlapping phrases such that each
string of the wanted length lies in exactly one phrase, and equal strings lie at
equal places around equal triggers.  Spark counts the distinct phrases: the
dictionary.  All strings of a phrase that occurs twice repeat.  Those of other
phrases can only repeat in phrases with the same trigger and at the same distance
from it.  Each such phrase is compared once however often its text is copied.
Where blocks of neighbouring strings share what they have in common, the
dictionary's suffixes are put in order, as in a suffix array spread over range
partitions, and a string repeats if a neighbour in that order begins with the same
bytes.  The parse (the phrases of each document) carries the results back to the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.llm.common import stored, texts
from widecell.llm.rolling import mixed, prefix_sums, stretch_hashes

TRIGGER_BYTES = 32
#: Neighbouring strings of a phrase that are compared as one before they are compared singly.
BLOCK = 13


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    room = -len(values) % width
    blocks = np.concatenate([values, np.full(room, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_end[:n], from_start[width - 1 : width - 1 + n])


def phrases(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Trigger, hash, trigger's place, and first and last string starts of each phrase of ``data``.

    A string of ``length`` bytes belongs to the leftmost smallest hash of
    ``TRIGGER_BYTES`` bytes inside it; neighbouring strings that share it make one phrase.
    """
    if len(data) < length:
        return (np.empty(0, np.int64),) * 5
    sums = prefix_sums(data)
    places = np.arange(len(data) - TRIGGER_BYTES + 1)
    hashes = stretch_hashes(sums, places, places + TRIGGER_BYTES)
    ranked = hashes >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64)
    trigger = (least_ahead(ranked, length - TRIGGER_BYTES + 1) & np.uint64(0xFFFF_FFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
    last = np.concatenate([first[1:], [len(trigger)]]) - 1
    at = trigger[first]
    own = mixed(stretch_hashes(sums, first, last + length) + (at - first).astype(np.uint64))
    return hashes[at].view(np.int64), own.view(np.int64), at, first, last


def _parse(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, trigger, phrase`` of every phrase."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [phrases(text.encode("utf-8", "replace"), length)[:2] for text in texts(batch)]
            rows = np.repeat(np.arange(len(found)), [len(t) for t, _ in found])
            trigger, phrase = (np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*found)) if found else ([], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(trigger, pa.int64()), pa.array(phrase, pa.int64())],
                ["doc_id", "trigger", "phrase"],
            )

    return docs.mapInArrow(parse, "doc_id long, trigger long, phrase long")


def _contents(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``trigger, phrase, reach, content`` of the ``wanted`` phrases, each from the document that owns it.

    ``reach`` is the trigger's place in the content.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own in zip(texts(batch), batch.column("own").to_pylist()):
                data, left = text.encode("utf-8", "replace"), set(own)
                for trigger, phrase, at, first, last in zip(*(x.tolist() for x in phrases(data, length))):
                    if phrase in left:
                        left.remove(phrase)
                        rows.append((trigger, phrase, at - first, data[first : last + length]))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], ["trigger", "phrase", "reach", "content"]
            )

    own = wanted.groupBy("doc_id").agg(F.collect_list("phrase").alias("own"))
    return docs.join(own, "doc_id").select("text", "own").mapInArrow(
        cut, "trigger long, phrase long, reach long, content binary"
    )


def shared_parts(contents: list[bytes], reach: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each block of ``BLOCK`` neighbouring strings: its content's number, its own number and a hash.

    A string's block is its trigger's distance from its start, divided by
    ``BLOCK``.  The hash covers the bytes that all strings of the block have,
    so equal strings lie in blocks of equal number and hash.
    """
    sizes = np.array([len(c) for c in contents], np.int64)
    nearest = (reach - (sizes - length)) // BLOCK
    counts = reach // BLOCK - nearest + 1
    row = np.repeat(np.arange(len(counts)), counts)
    block = nearest[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = (np.cumsum(sizes) - sizes + reach)[row] - block * BLOCK
    hashes = stretch_hashes(prefix_sums(b"".join(contents)), begins, begins + length - BLOCK + 1)
    return row, block, mixed(hashes + block.astype(np.uint64))


def _shared_blocks(contents: DataFrame, length: int) -> DataFrame:
    """``trigger, phrase, blocks``: the blocks of each content that another one may share."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, block, hashes = shared_parts(batch["content"].to_pylist(), batch["reach"].to_numpy(), length)
            owner = batch.select(["trigger", "phrase"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*owner.columns, pa.array(block), pa.array(hashes.view(np.int64))], names)

    names = ["trigger", "phrase", "block", "hash"]
    blocks = contents.mapInArrow(split, "trigger long, phrase long, block long, hash long")
    again = stored(blocks.groupBy("hash").count().where("count > 1").select("hash"), "repeated-blocks")
    return blocks.join(again, "hash", "left_semi").groupBy("trigger", "phrase").agg(F.collect_list("block").alias("blocks"))


def _suffixes(contents: DataFrame, length: int) -> DataFrame:
    """``number, at, suffix``: the first ``length`` bytes of each suffix that begins in the listed ``blocks``.

    There are far more suffixes than contents, so each names its content by a
    short ``number``, not by its two hashes.
    """
    nearest = F.col("reach") - F.col("block") * BLOCK  # where the block's last string starts
    starts = F.sequence(F.greatest(nearest - (BLOCK - 1), F.lit(0)), F.least(nearest, F.length("content") - length))
    each = contents.withColumn("block", F.explode("blocks")).withColumn("at", F.explode(starts))
    return each.select("number", "at", F.substring("content", F.col("at").cast("int") + 1, F.lit(length)).alias("suffix"))


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes of one sorted partition that equal a neighbour, and its first and last one with their bytes as ``edge``."""

    def rows(of: pa.Table, edge: bool) -> Iterator[pa.RecordBatch]:
        bytes_ = of["suffix"] if edge else pa.nulls(len(of), pa.binary())
        yield from of.drop_columns(["suffix"]).append_column("edge", bytes_).to_batches()

    last, known = None, False
    for batch in batches:
        if not len(batch):
            continue
        own = pa.Table.from_batches([batch])
        if last is None:
            yield from rows(own.slice(0, 1), edge=True)
        else:
            own = pa.concat_tables([last, own]).combine_chunks()
        same = pc.equal(own["suffix"].slice(1), own["suffix"].slice(0, len(own) - 1)).to_numpy()
        again = np.append(known, same) | np.append(same, False)
        yield from rows(own.slice(0, len(own) - 1).filter(pa.array(again[:-1])), edge=False)
        last, known = own.slice(len(own) - 1), bool(again[-1])
    if last is not None:
        yield from rows(last, edge=True)
        yield from rows(last.slice(0, int(known)), edge=False)


def _repeated_strings(suffixes: DataFrame) -> DataFrame:
    """``number, at`` of every suffix whose bytes another one has as well.

    Equal suffixes are neighbours once sorted.  However many there are, they
    may fill several range partitions, so the partitions' ends are compared too.
    """
    ordered = suffixes.repartitionByRange("suffix", "number").sortWithinPartitions("suffix")
    found = stored(ordered.mapInArrow(_agreeing, "number long, at long, edge binary"), "suffix-order")
    ends = found.where("edge is not null").distinct()
    meeting = ends.join(ends.groupBy("edge").count().where("count > 1"), "edge", "left_semi")
    return found.where("edge is null").union(meeting.select(found.columns)).drop("edge")


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that occurs more than once.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    All occurrences go, in one document or several; strings never cross
    documents and are judged on the input.  Returns ``doc_id, n_bytes,
    removed`` (maximal spans of UTF-8 bytes, end exclusive) and ``kept``, the
    remaining bytes.  A null text is an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    parse = _parse(docs, length)
    dictionary = stored(
        parse.groupBy("trigger", "phrase").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")), "phrases"
    )
    shared = dictionary.groupBy("trigger").agg(F.count(F.lit(1)).alias("m")).where("m > 1")
    rivals = dictionary.join(stored(shared, "triggers"), "trigger")
    contents = stored(_contents(docs, rivals, length), "contents")
    key = ["trigger", "phrase"]
    matching = contents.join(_shared_blocks(contents, length), key).withColumn("number", F.monotonically_increasing_id())
    matching = stored(matching, "matching")
    places = _repeated_strings(_suffixes(matching, length)).groupBy("number").agg(F.collect_set("at").alias("at"))
    partly = places.join(matching.select("number", *key), "number").select(*key, "at")
    whole = dictionary.where("n > 1").select(*key, F.lit(None).cast("array<long>").alias("at"))
    results = stored(whole.union(partly.join(whole.select(key), key, "left_anti")), "repeated-phrases")
    marks = parse.join(results, key).groupBy("doc_id").agg(F.collect_set(F.struct("phrase", "at")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, marks in zip(texts(batch), batch.column("marks").to_pylist()):
                data = text.encode("utf-8", "replace")
                rows.append((len(data), *_without(data, {m["phrase"]: m["at"] for m in marks or ()}, length)))
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), _SPANS, pa.binary())))],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return docs.join(marks, "doc_id", "left").mapInArrow(cut, schema)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _without(data: bytes, marks: dict[int, list[int] | None], length: int) -> tuple[list[dict], bytes]:
    """The spans that marked phrases take out of ``data``, and the rest."""
    if not marks:
        return [], data
    edges = np.zeros(len(data) + 1, np.int64)
    for phrase, _, first, last in zip(*(x.tolist() for x in phrases(data, length)[1:])):
        if phrase in marks:
            starts = np.arange(first, last + 1) if marks[phrase] is None else first + np.array(marks[phrase])
            edges[starts] += 1
            edges[starts + length] -= 1
    gone = np.cumsum(edges)[:-1] > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
    spans = [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])]
    return spans, np.frombuffer(data, np.uint8)[~gone].tobytes()
