"""Near-duplicate documents: a Jaccard join on word shingles with a count-vector R-tree.

A document is the set of its five-word shingles.  Documents with equal sets
are one *text* and are compared once.  Texts that may link meet in blocks:
each has 40 keys made of two minimum hashes, and two texts at the threshold
miss all common keys with a chance under 1e-14.  Inside a block, shingles are hashed into
groups, the counts for each group are a point, and an R-tree over the points
finds pairs whose summed coordinate minima, an upper bound of the overlap,
reach the threshold.  Surviving pairs are compared exactly.

Only components are wanted, so each text is first compared with the first and
last text it shares a block with, if their points allow a link.  Blocks that this leaves in one component need
no further work, which keeps large groups of near copies linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.llm.common import stored, texts
from widecell.llm.components import components
from widecell.llm.rolling import mixed, prefix_sums, stretch_hashes

SHINGLE_WORDS = 5
#: Two documents link when THRESHOLD percent of their joint shingles are in both.
THRESHOLD = 75
KEYS, GROUPS = 40, 256
#: Texts that one task compares at once; larger blocks are split into pairs of parts.
PART = 2000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SEEDS = np.random.default_rng(5).integers(0, 1 << 64, (2 * KEYS, 1), dtype=np.uint64) | np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, one without words has none."""
    data = b" ".join(text.encode("utf-8", "replace").translate(_LOWER).split())
    if not data:
        return np.empty(0, np.uint64)
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.concatenate([spaces, [len(data)]])
    reach = min(SHINGLE_WORDS, len(starts)) - 1
    return np.unique(stretch_hashes(prefix_sums(data), starts[: len(starts) - reach], ends[reach:]))


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two shingle sets reach the threshold."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= THRESHOLD * (len(a) + len(b) - both)


def may_link(overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets can link that share at most ``overlap`` shingles and have ``sizes`` together."""
    return (100 + THRESHOLD) * overlap >= THRESHOLD * sizes


def _points(counts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of group counts for each text."""
    return np.frombuffer(b"".join(counts.to_pylist()), "<u4").astype(np.int32).reshape(-1, GROUPS)


def _described(docs: DataFrame) -> DataFrame:
    """Each document's set size, set digest, block keys and group counts."""
    kind = pa.schema([
        ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("hi", pa.int64()), ("lo", pa.int64()),
        ("keys", pa.list_(pa.int64())), ("counts", pa.binary()),
    ])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in texts(batch):
                found = shingles(text)
                hi, lo = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64).tolist()
                keys = np.empty(0, np.int64)
                if len(found):
                    parts = [(found[i : i + 4096] * _SEEDS).min(axis=1) for i in range(0, len(found), 4096)]
                    least = np.min(parts, axis=0)
                    keys = mixed(least[:KEYS] * np.uint64(3) + mixed(least[KEYS:]) + np.arange(KEYS, dtype=np.uint64)).view(np.int64)
                counts = np.bincount((found >> np.uint64(32)).astype(np.int64) % GROUPS, minlength=GROUPS)
                rows.append((len(found), hi, lo, keys, counts.astype("<u4").tobytes()))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, list(kind)[1:]))], schema=kind
            )

    schema = "doc_id long, n_shingles long, hi long, lo long, keys array<long>, counts binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


@dataclass
class Node:
    """A part of the R-tree: its points' rows, or two parts, and the corners around them."""

    rows: np.ndarray
    high: np.ndarray
    least_size: int
    parts: tuple[Node, Node] | None = None


def r_tree(points: np.ndarray, sizes: np.ndarray, rows: np.ndarray, leaf: int = 32) -> Node:
    """Split points at the median of their widest coordinate until ``leaf`` are left."""
    own = points[rows]
    node = Node(rows, own.max(axis=0), int(sizes[rows].min()))
    if len(rows) > leaf:
        spread = own.max(axis=0) - own.min(axis=0)
        by = sizes[rows] if np.ptp(sizes[rows]) > len(spread) else own[:, spread.argmax()]
        order = rows[np.argsort(by, kind="stable")]
        half = len(order) // 2
        node.parts = r_tree(points, sizes, order[:half], leaf), r_tree(points, sizes, order[half:], leaf)
    return node


def close_pairs(points: np.ndarray, sizes: np.ndarray, a: Node, b: Node) -> Iterator[np.ndarray]:
    """Pairs of rows from ``a`` and ``b`` whose summed minima allow a link."""
    if not may_link(np.minimum(a.high, b.high).sum(), a.least_size + b.least_size):
        return
    if a.parts is None and b.parts is None:
        overlap = np.minimum(points[a.rows][:, None], points[b.rows][None]).sum(axis=2)
        i, j = np.nonzero(may_link(overlap, sizes[a.rows][:, None] + sizes[b.rows][None]))
        yield np.stack([a.rows[i], b.rows[j]], axis=1)
    elif a is b:
        left, right = a.parts
        yield from close_pairs(points, sizes, left, left)
        yield from close_pairs(points, sizes, left, right)
        yield from close_pairs(points, sizes, right, right)
    else:
        split, other = (a, b) if b.parts is None or a.parts and len(a.rows) >= len(b.rows) else (b, a)
        for part in split.parts:
            yield from close_pairs(points, sizes, part, other)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of different components in each block of sorted rows."""
    waiting: pa.Table | None = None
    for batch in chain(batches, [None]):
        tables = [waiting] if waiting else []
        rows = pa.concat_tables(tables if batch is None else [*tables, pa.Table.from_batches([batch])]) if tables or batch else None
        if not rows:
            continue
        key = np.stack([rows[c].to_numpy() for c in ("key", "i", "j")])
        cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        edges = [0, *cuts.tolist(), *([len(rows)] if batch is None else [])]
        waiting = rows.slice(edges[-1]) if batch is not None else None
        ids, groups = rows["node"].to_numpy(), rows["component"].to_numpy()
        points = _points(rows["counts"])
        sizes = points.sum(axis=1)
        found = [np.empty((0, 2), np.int64)]
        for start, end in zip(edges, edges[1:]):
            if end - start > 1 and (groups[start:end] != groups[start]).any():
                tree = r_tree(points, sizes, np.arange(start, end))
                found += close_pairs(points, sizes, tree, tree)
        pairs = np.concatenate(found)
        pairs = pairs[groups[pairs[:, 0]] != groups[pairs[:, 1]]]
        a, b = np.sort(ids[pairs], axis=1).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _within_bound(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose summed coordinate minima allow a link."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = _points(batch.column("first")), _points(batch.column("second"))
            keep = may_link(np.minimum(first, second).sum(axis=1), first.sum(axis=1) + second.sum(axis=1))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    points = described.select("doc_id", "counts")
    joined = pairs.join(points.toDF("b", "second"), "b").join(points.toDF("a", "first"), "a")
    return joined.select("a", "b", "first", "second").mapInArrow(bound, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose whole texts link."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            keep = []
            for a, first, second in zip(batch.column("a").to_pylist(), texts(batch, "first"), texts(batch, "second")):
                if a != last:
                    last, known = a, shingles(first)
                keep.append(linked(known, shingles(second)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    whole = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    joined = pairs.join(whole.toDF("b", "second"), "b").join(whole.toDF("a", "first"), "a")
    return joined.select("a", "b", "first", "second").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The component of every document under links of near-equal shingle sets.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Words are stretches without ASCII white space, with A-Z lower-cased.
    Returns ``doc_id, n_shingles, component_id``, the smallest ``doc_id``
    reachable by links.  A text that is null or has no words links with nothing.
    """
    described = stored(_described(docs), "shingles")
    filled = described.where("n_shingles > 0")
    same = stored(filled.groupBy("hi", "lo").agg(F.min("doc_id").alias("node")), "texts")
    nodes = described.join(same.select(F.col("node").alias("doc_id")), "doc_id").withColumnRenamed("doc_id", "node")

    keyed = nodes.select("node", F.explode("keys").alias("key"))
    ends = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    met = stored(keyed.join(stored(ends, "blocks"), "key"), "met")
    outer = met.groupBy("node").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    ordered = F.array(F.struct(F.col("low").alias("a"), F.col("node").alias("b")), F.struct(F.col("node").alias("a"), F.col("high").alias("b")))
    pairs = stored(outer.select(F.inline(ordered)).where("a < b").distinct(), "first-pairs")
    links = stored(_verified(stored(_within_bound(pairs, described), "close-pairs"), docs), "links")

    known = components(links).toDF("node", "component")
    met = stored(met.select("key", "node").join(known, "node", "left").withColumn("component", F.coalesce("component", "node")), "met")
    split = met.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("n"))
    split = stored(split.where("least < most").select("key", F.ceil(F.col("n") / PART).cast("int").alias("parts")), "blocks")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    parts = met.join(split, "key").withColumn("own", part).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    parts = parts.select("key", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"), "node", "component")
    blocks = parts.join(nodes.select("node", "counts"), "node").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    close = blocks.mapInArrow(_search, "a long, b long").distinct().join(pairs, ["a", "b"], "left_anti")
    more = stored(_verified(stored(close, "close-pairs"), docs), "links")

    final = components(links.union(more)).toDF("node", "component_id")
    texts_of = same.join(final, "node", "left").select("hi", "lo", F.coalesce("component_id", "node").alias("component_id"))
    return described.join(stored(texts_of, "texts"), ["hi", "lo"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
