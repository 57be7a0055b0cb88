"""Exact top-k inner-product search over a bit-sliced index.

Vectors are kept in blocks.  For every attribute, a block holds one bitmap
for each of its leading bits, with one bit for each vector.  A query's scores
for a whole block come from adding those bitmaps with carries, 64 vectors to a machine
word.  The best vectors are then picked from the sum's most significant bitmap
downwards; those that the kept bits can't tell apart are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widecell.llm.common import answered_by_block, matrix

#: Leading bits of each attribute that the bitmaps keep; further ones count in the exact step.
SLICES = 8
#: Vector components in a block: a table gives about ``BLOCKS`` blocks between these bounds (2 and 32 MB).
BLOCKS, LEAST_BLOCK, MOST_BLOCK = 512, 1 << 18, 1 << 22
_ALL = np.uint64(0xFFFF_FFFF_FFFF_FFFF)


def quantised(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and ``x``, each component as floor(scale * component).

    Vectors that are null, empty, or hold a null or non-finite component are
    left out.
    """
    x = F.col(vector_column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(x.isNotNull() & (F.size(x) > 0) & finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(F.lit(scale) * v.cast("double")).cast("long")).alias("x"),
    )


class SlicedBlock:
    """The bit-sliced index of a block of vectors (``x``: one row each)."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        self.ids, self.x, self.words = ids, x, -(-len(ids) // 64)
        above = x - x.min(axis=0)
        self.dropped = max(0, int(above.max()).bit_length() - SLICES)
        leading = (above >> self.dropped).astype(np.uint64)
        self.slices = np.stack([self.bitmap(leading.T >> np.uint64(b) & np.uint64(1)) for b in range(SLICES)], axis=1)
        self.rows = self.bitmap(np.ones(len(ids), np.uint8))

    def bitmap(self, bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits.astype(bool), axis=-1, bitorder="little")
        room = [(0, 0)] * (packed.ndim - 1) + [(0, 8 * self.words - packed.shape[-1])]
        return np.ascontiguousarray(np.pad(packed, room)).view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of every vector's score, least significant first, up to a shift and a constant.

        An attribute with a negative weight counts by its complement.
        """
        weight = np.abs(query)
        slices = np.where(query[:, None, None] < 0, ~self.slices, self.slices)
        total, carried = [], np.empty((0, self.words), np.uint64)
        place = 0
        while place < int(weight.max(initial=0)).bit_length() + SLICES or len(carried):
            bits = range(max(0, place - 62), min(SLICES, place + 1))
            level = np.concatenate([carried, *(slices[(weight >> (place - b)) & 1 == 1, b] for b in bits)])
            carries = []
            while len(level) > 1:  # full adders: three bitmaps become a sum and a carry
                if len(level) == 2:
                    level = np.concatenate([level, np.zeros((1, self.words), np.uint64)])
                n = len(level) // 3
                a, b, c = level[:n], level[n : 2 * n], level[2 * n : 3 * n]
                half = a ^ b
                carries.append(a & b | half & c)
                level = np.concatenate([half ^ c, level[3 * n :]])
            total.append(level[0] if len(level) else np.zeros(self.words, np.uint64))
            carried = np.concatenate(carries) if carries else np.empty((0, self.words), np.uint64)
            place += 1
        return total

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the block's ``k`` best vectors but the query's own, ties to smaller ids."""
        allowed = self.rows & ~self.bitmap(self.ids == query_id)
        total = self.sums(query)
        # From the top bit down: `sure` are among the k best, `tied` equal the k-th best so far.
        sure, tied, bound = np.zeros_like(allowed), allowed, 0
        for place in range(len(total) - 1, -1, -1):
            higher = tied & total[place]
            if np.bitwise_count(sure | higher).sum() >= k:
                tied, bound = higher, bound | 1 << place
            else:
                sure, tied = sure | higher, tied & ~total[place]
        picked = sure | tied
        if self.dropped:  # the dropped bits can lift a vector by this much at most
            bound -= -(-((1 << self.dropped) - 1) * int(np.abs(query).sum()) >> self.dropped)
            picked = allowed & _at_least(total, max(0, bound))
        rows = np.flatnonzero(np.unpackbits(picked.view(np.uint8), bitorder="little"))
        scores = self.x[rows] @ query
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][best], scores[best]


def _at_least(total: list[np.ndarray], bound: int) -> np.ndarray:
    """The bitmap of sums that reach ``bound``."""
    above, equal = np.zeros_like(total[0]), np.full_like(total[0], _ALL)
    for place in range(len(total) - 1, -1, -1):
        if bound >> place & 1:
            equal = equal & total[place]
        else:
            above, equal = above | equal & total[place], equal & ~total[place]
    return above | equal


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, block: int | None = None) -> DataFrame:
    """Each query's ``k`` vectors of highest inner product, itself left out.

    Both inputs have ``id`` (long, unique) and ``x`` (longs).  Returns
    ``query_id, rank, id, score``; ties go to smaller ids, and a query with
    fewer other vectors returns all.  Vectors of another length than the
    query's score nothing.

    Every query meets every vector.  Each vector moves once, to its block, which is
    indexed once; queries are copied once for each block and stream past it.
    ``block`` is the number of vector components in a block; by default it
    grows with the table between two bounds, so that there are fewer copies.
    """
    total = vectors.agg(F.sum(F.size("x"))).first()[0] or 0
    blocks = max(1, -(-total // (block or min(max(total // BLOCKS, LEAST_BLOCK), MOST_BLOCK))))
    shared = ["block", F.size("x").alias("d"), "asked", "id", "x"]
    held = vectors.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), "asked": F.lit(False)})
    asked = queries.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "asked": F.lit(True)})
    dealt = held.select(shared).unionByName(asked.select(shared)).repartitionById(blocks, "block")

    def index(rows: pa.Table, d: int) -> SlicedBlock:
        return SlicedBlock(rows["id"].to_numpy(), matrix(rows))

    def answers(asked: pa.RecordBatch, held: SlicedBlock) -> pa.RecordBatch:
        out = [(np.empty(0, np.int64),) * 3]
        for query_id, query in zip(asked.column("id").to_pylist(), matrix(asked)):
            ids, scores = held.top(query_id, query, k)
            out.append((np.full(len(ids), query_id), ids, scores))
        return pa.RecordBatch.from_pydict(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))

    found = dealt.sortWithinPartitions("block", "d", "asked").mapInArrow(
        lambda batches: answered_by_block(batches, index, answers), "query_id long, id long, score long"
    )
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
