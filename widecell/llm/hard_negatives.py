"""Hard negatives for contrastive training, found with an inverted multi-index.

Vectors are cut into two halves, and a codebook for each half gives a vector
two codes, which name its cell.  No score in a cell exceeds the sum of two
bounds, one for each half: the centroid's score, and the cell's radius there
times the query's length.  A heap visits cells by that sum, and a search ends
when its windows are certain: what is unseen can't enter them any more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widecell.llm.common import answered_by_block, matrix, stored

#: Centroids of each half, so a block has up to this many squared cells.
CENTROIDS = 8
#: Vectors that the codebooks are learned from; every vector is indexed.
SAMPLE = 4_096
#: Vector components in one block of the index (8 MB).
BLOCK = 1 << 20
#: Cells visited between two looks at whether the windows are certain.
CELLS_A_LOOK = 4


def labelled_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``x``, each component as floor(scale * component).

    Rows are left out when their id, label or vector is null, or their vector
    is empty or holds a null or non-finite component.
    """
    x = F.col(vector_column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    named = F.col(id_column).isNotNull() & F.col(label_column).isNotNull()
    return vectors.where(named & x.isNotNull() & (F.size(x) > 0) & finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(F.lit(scale) * v.cast("double")).cast("long")).alias("x"),
    )


def _centroids(x: np.ndarray, n: int, rounds: int = 10) -> np.ndarray:
    """Up to ``n`` centroids of the rows by k-means, starting from spread-out rows."""
    centres = x[np.linspace(0, len(x) - 1, min(n, len(x))).astype(int)]
    for _ in range(rounds):
        code = _nearest(x, centres)
        centres = np.stack([x[code == c].mean(axis=0) if (code == c).any() else centres[c] for c in range(len(centres))])
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * x @ centres.T, axis=1)


def fit_codebooks(vectors: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Centroids of both halves for every vector length, from the ``SAMPLE`` vectors of least id hash."""
    sample = vectors.select("id", "x").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    by_length: dict[int, list] = {}
    for row in sample:
        by_length.setdefault(len(row["x"]), []).append(row["x"])
    return {
        d: tuple(_centroids(half, CENTROIDS) for half in np.split(np.array(x, float), [d // 2], axis=1)) for d, x in by_length.items()
    }


class MultiIndex:
    """The cells of one block of vectors (``x``: one row each)."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, books: tuple[np.ndarray, np.ndarray] | None):
        d = x.shape[1]
        self.halves = slice(0, d // 2), slice(d // 2, d)
        self.books = books or tuple(np.zeros((1, h.stop - h.start)) for h in self.halves)
        codes = [_nearest(x[:, h].astype(float), book) for h, book in zip(self.halves, self.books)]
        self.radii = [np.zeros(len(book)) for book in self.books]
        for half, book, code, radius in zip(self.halves, self.books, codes, self.radii):
            np.maximum.at(radius, code, np.linalg.norm(x[:, half] - book[code], axis=1))
        cell = codes[0] * len(self.books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.x = ids[order], labels[order], x[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.books[0]) * len(self.books[1]) + 1))
        self.floats, self.largest = self.x.astype(float), int(np.abs(x).max(initial=0))

    def cells(self, query: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Cells that hold vectors, with a bound on their scores, by falling bound."""
        bounds = [
            book @ query[half] + radius * np.linalg.norm(query[half]) for half, book, radius in zip(self.halves, self.books, self.radii)
        ]
        first, second = (np.argsort(-b) for b in bounds)
        heap = [(-bounds[0][first[0]] - bounds[1][second[0]], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = first[i] * len(second) + second[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield int(np.floor(0.5 - bound)), slice(self.starts[cell], self.starts[cell + 1])  # half a point covers rounding
            after = [(i, j + 1)] if j else [(i, j + 1), (i + 1, j)]
            for i, j in after:
                if i < len(first) and j < len(second):
                    heapq.heappush(heap, (-bounds[0][first[i]] - bounds[1][second[j]], i, j))

    def search(self, query_id: int, label: int, query: np.ndarray, windows: np.ndarray, k: int, same_label: bool):
        """``(window, id, score)`` of the ``k`` highest scores inside each window, ties to smaller ids.

        ``windows`` has a row of lowest and highest score for each.  Only
        vectors of the query's label count, or only those of others.
        """
        exact = self.largest * int(np.abs(query).sum()) < 2**53
        x, weights = (self.floats, query.astype(float)) if exact else (self.x, query)
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        best = [np.empty(0, np.int64)] * len(windows)

        for visited, (bound, rows) in enumerate(self.cells(query.astype(float))):
            if visited % CELLS_A_LOOK == 0:
                best = self._best(ids, scores, windows, k)
                if all(bound < low or (scores[b] > bound).sum() == k for b, (low, _) in zip(best, windows)):
                    break
                kept = np.unique(np.concatenate(best))
                ids, scores = ids[kept], scores[kept]
            found = (x[rows] @ weights).astype(np.int64)
            wanted = ((self.labels[rows] == label) == same_label) & (self.ids[rows] != query_id)
            wanted &= (found >= windows[:, 0].min()) & (found <= windows[:, 1].max())
            ids, scores = np.concatenate([ids, self.ids[rows][wanted]]), np.concatenate([scores, found[wanted]])
        best = self._best(ids, scores, windows, k)
        return np.repeat(np.arange(len(windows)), [len(b) for b in best]), ids[np.concatenate(best)], scores[np.concatenate(best)]

    @staticmethod
    def _best(ids: np.ndarray, scores: np.ndarray, windows: np.ndarray, k: int) -> list[np.ndarray]:
        order = np.lexsort((ids, -scores))
        falling = -scores[order]
        return [order[a : min(b, a + k)] for a, b in zip(np.searchsorted(falling, -windows[:, 1]), np.searchsorted(falling, -windows[:, 0], "right"))]


def best_in_windows(vectors: DataFrame, queries: DataFrame, k: int, same_label: bool, codebooks: dict) -> DataFrame:
    """For every query and score window, the ``k`` vectors of highest score inside it.

    ``vectors`` has ``id, label, x``; ``queries`` also has ``windows``, an
    array of ``(low, high)``.  Returns ``query_id, window, rank, id, score``,
    windows numbered from 0.  Rows repeated under one id count once, the
    least of them.  Vectors of other lengths than the query's score nothing.

    Every vector moves once, to its block; queries stream past each block.
    """
    blocks = max(1, -(-(vectors.agg(F.sum(F.size("x"))).first()[0] or 0) // BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    shared = ["block", F.size("x").alias("d"), "asked", "id", "label", "x", "windows"]
    held = vectors.withColumns({"block": block, "asked": F.lit(False), "windows": F.lit(None).cast("array<struct<low:long,high:long>>")})
    asked = queries.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "asked": F.lit(True)})
    dealt = held.select(shared).unionByName(asked.select(shared))

    def index(rows: pa.Table, d: int) -> MultiIndex:
        ids, first = np.unique(rows["id"].to_numpy(), return_index=True)
        return MultiIndex(ids, rows["label"].to_numpy()[first], matrix(rows)[first], codebooks.get(d))

    def answers(asked: pa.RecordBatch, cells: MultiIndex) -> pa.RecordBatch:
        out = [(np.empty(0, np.int64),) * 4]
        for query_id, label, query, windows in zip(*(asked.column(c).to_pylist() for c in ("id", "label")), matrix(asked), asked.column("windows").to_pylist()):
            edges = np.array([(w["low"], w["high"]) for w in windows], np.int64)
            window, ids, scores = cells.search(query_id, label, query, edges, k, same_label)
            out.append((np.full(len(ids), query_id), window, ids, scores))
        return pa.RecordBatch.from_pydict(dict(zip(("query_id", "window", "id", "score"), map(np.concatenate, zip(*out)))))

    ordered = dealt.repartitionById(blocks, "block").sortWithinPartitions("block", "d", "asked", "id", "label", "x")
    found = ordered.mapInArrow(
        lambda batches: answered_by_block(batches, index, answers), "query_id long, window long, id long, score long"
    )
    order = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90
) -> DataFrame:
    """For every anchor and positive, the closest vectors of other labels that aren't too close.

    ``vectors`` and ``anchors`` have ``id``, ``label`` and ``x``, as
    :func:`labelled_vectors` gives them.  An anchor's positives are the
    others of its label with the highest inner products.  Negatives score
    between ``lowest`` and ``highest`` percent of the positive, which leaves
    out likely false negatives; a positive that scores below 0 has none.
    Fewer are returned where there are fewer; ties go to smaller ids.
    """
    codebooks = fit_codebooks(vectors)
    once = anchors.groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.*")
    anything = F.expr("array(struct(-9223372036854775807L AS low, 9223372036854775807L AS high))")
    close = best_in_windows(vectors, once.withColumn("windows", anything), positives, True, codebooks)
    pairs = stored(
        close.select("query_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place")),
        "positives",
    )

    # Whole-number division, rounded up for the lowest score and down for the highest.
    windows = F.expr(f"""transform(found, p -> struct(
        -((-{lowest} * p.positive_score - pmod(-{lowest} * p.positive_score, 100)) div 100) AS low,
        ({highest} * p.positive_score - pmod({highest} * p.positive_score, 100)) div 100 AS high))""")
    ranked = pairs.where("positive_score >= 0").groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("found")
    )
    asked = once.join(ranked.select(F.col("query_id").alias("id"), windows.alias("windows")), "id")
    far = best_in_windows(vectors, asked, negatives, False, codebooks)
    return far.join(pairs.withColumn("window", F.col("place") - 1), ["query_id", "window"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
