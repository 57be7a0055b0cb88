"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents are tokenised once, on the executors.  How well pieces pack
depends only on how many there are of each length, so best-fit decreasing
runs over those counts (one for each possible length, at most the sequence
length) and gives an exact plan for all pieces at any corpus size; each piece
then looks up its own place by its rank among pieces of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.llm.common import stored, texts, widened
from widecell.operators.layout import number_within

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A marker that the vocabulary gives an id of its own wherever it stands in a text.
MARKER, MARKER_ID = "<|endoftext|>", 50256
#: Words whose ids one Python worker remembers.
WORDS_KEPT = 500_000

_PIECE = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
    ("length", pa.int64()), ("ids_crc32", pa.int64()),
])
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_WORD = re.compile(f"{_SPACE}*{_OTHER}+|{_SPACE}+")
_LONG_SPACE = re.compile(r"\s[ \n]|\A[ \n]|\s\Z")


class Vocabulary(dict):
    """Token ids (little-endian 32-bit) of words, worked out once for each word.

    The vocabulary never joins the end of a word to the white space after it,
    so a text's ids are its words' ids one after another.  Words are keyed
    without the single space before them; those after a line break keep it.
    """

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def exact(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        ids = self[word] = self.exact(word if word[:1] == "\n" else " " + word)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as bytes."""
        if MARKER in text:
            return np.array([MARKER_ID], "<u4").tobytes().join(self.encode(part) if part else b"" for part in text.split(MARKER))
        if _LONG_SPACE.search(text):
            return b"".join(self[w[1:]] if w[0] == " " and w[1:2] != "\n" else self.exact(w) for w in _WORD.findall(text))
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.exact(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def _vocabulary(ranks_file: str) -> Vocabulary:
    return Vocabulary(ranks_file)


def token_pieces(docs: DataFrame, length: int, end_id: int, ranks_file: str | None = None) -> DataFrame:
    """Tokenise whole documents, end each with ``end_id`` and cut those over ``length``.

    All pieces of a cut document are full but the first.  Returns ``doc_id,
    piece, start, length, ids_crc32``; the checksum is that of the piece's ids
    as little-endian unsigned 32-bit numbers.  A null text is an empty one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                ids = vocabulary.encode(text) + end
                total = len(ids) // 4
                edges = [0, *range((total - 1) % length + 1, total + 1, length)]
                rows += [
                    (doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))
                ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, f.type) for x, f in zip(zip(*rows) if rows else [[]] * len(_PIECE), _PIECE)], schema=_PIECE
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


class OpenSpace:
    """A segment tree over remaining capacities: which of them some open sequence has."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)

    def set(self, space: int, is_open: bool) -> None:
        node = space + self.leaves
        self.open[node] = int(is_open)
        while node := node // 2:
            self.open[node] = self.open[2 * node] | self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest capacity of at least ``length`` that is open."""
        node = length + self.leaves
        if self.open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing for ``counts`` pieces of each length.

    Runs of equal pieces go to runs of equal sequences in one step.  Returns
    ``(length, rank, sequence, per_sequence, offset)``: from that rank on,
    pieces of the length fill sequences from that number on, that many in
    each, the first at that offset.
    """
    space = OpenSpace(capacity)
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # remaining capacity -> (first sequence, how many)
    plan, used = [], 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            runs[room].append((first, n))
            space.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = space.tightest(length)
            if room is None:
                room, first, n = capacity, used, -(-left // (capacity // length))
                used += n
            else:
                first, n = runs[room].pop()
                space.set(room, bool(runs[room]))
            each = min(room // length, left)
            full = min(n, left // each)
            plan.append((length, rank, first, each, capacity - room))
            leave(room - each * length, first, full)
            leave(room, first + full, n - full)
            rank, left = rank + full * each, left - full * each
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence of ``capacity`` tokens and its offset there.

    Adds ``sequence_id`` and ``offset``.  Pieces of equal length are ranked by
    document and piece over range partitions, so no length gathers in one
    task; the driver sees one count for each length and sends back the plan,
    whose size depends on ``capacity`` alone.
    """
    ranked = number_within(pieces, ["length"], [F.col("doc_id"), F.col("piece")]).withColumnRenamed("index", "_rank")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if counts and max(counts) > capacity:
        raise ValueError(f"a piece of {max(counts)} tokens is longer than a sequence of {capacity}")
    plan = np.array(best_fit_plan(counts, capacity), np.int64).reshape(-1, 5)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    schema = widened(ranked.drop("_rank"), "sequence_id long, offset long")
    per_length = max(counts.values(), default=0) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            step = np.searchsorted(plan[:, 0] * per_length + plan[:, 1], length * per_length + rank, "right") - 1
            _, first_rank, sequence, each, offset = plan[step].T
            added = {
                "sequence_id": sequence + (rank - first_rank) // each,
                "offset": offset + (rank - first_rank) % each * length,
            }
            columns = {n: batch.column(n) for n in batch.schema.names if n != "_rank"} | added
            yield pa.RecordBatch.from_pydict({n: pa.array(v) if n in added else v for n, v in columns.items()})

    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, length: int = 2048, end_id: int = 0, ranks_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text is a document of one token, its end; rows repeated under one
    id are packed each.  Returns one row for each piece.
    """
    return pack(stored(token_pieces(docs, length, end_id, ranks_file), "token-pieces"), length)
