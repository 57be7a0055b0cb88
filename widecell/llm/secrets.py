"""Secret scanning: fixed patterns plus a linear-chain conditional random field.

The patterns find secrets with a known form.  The random field tags the tokens
of each line as outside, beginning or inside a secret from their shape, the
words around them and whether the file holds assignments at all; it learns from
what the patterns find and so also marks look-alikes that they miss.  What a
word adds to the scores is worked out once for each word, and only tokens that
their scores prove to be outside are left out of the decoding.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.llm.common import sampled, texts, widened

#: Known forms, in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "tagged")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

OUTSIDE, BEGIN, INSIDE = range(3)
_TOKEN = re.compile(r"\S+|\n")
_RUNS = ((re.compile(r"[a-z]+"), "a"), (re.compile(r"[A-Z]+"), "A"), (re.compile(r"[0-9]+"), "0"))

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of the known forms, by start and then kind."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return _ordered(found)


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def file_feature(text: str) -> str:
    return "file=assigns" if " = " in text or '="' in text else "file=prose"


def word_features(word: str) -> list[str]:
    """The features that a token has by itself."""
    shape = word[:200]
    if word.isascii() and word.isalpha() and word.islower():
        shape = "a"
    else:
        for run, sign in _RUNS:
            shape = run.sub(sign, shape)
    return ["bias", f"shape={shape[:8]}", f"length={min(len(word), 64).bit_length()}", f"mixed={min(9, len(shape))}"]


def features(words: list[str], file: str) -> list[list[str]]:
    """The features of each token of a line: its own, those of the words beside it, and the file's."""
    near = ["", "", *(w[:20].lower() for w in words), ""]
    return [
        [*word_features(word), file, f"before={near[i + 1]}", f"before2={near[i]}", f"after={near[i + 3]}"] for i, word in enumerate(words)
    ]


class WordScores(dict):
    """Row numbers of words in ``table``: their scores by themselves, and what they add to those of their neighbours."""

    def __init__(self, weights: dict[str, tuple[float, float, float]], kept: int = 500_000):
        super().__init__()
        self.weights, self.kept, self.table, self.used = weights, kept, np.zeros((1024, 4, 3)), 0
        self.beside = {f.partition("=")[2] for f in weights if f.startswith(("before", "after"))}
        self.alike: dict[tuple, int] = {}  # rows that words share which add nothing to their neighbours
        self[""] = self["\n"] = self._row("")
        self.table[0, 0] = 0

    def _row(self, word: str) -> int:
        near, get, none = word[:20].lower(), self.weights.get, (0.0, 0.0, 0.0)
        own = tuple(map(sum, zip(*(get(f, none) for f in word_features(word)))))
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[self.used] = [own, get(f"before={near}", none), get(f"before2={near}", none), get(f"after={near}", none)]
        self.used += 1
        return self.used - 1

    def __missing__(self, word: str) -> int:
        if len(word) > 200:  # what lies beyond counts for nothing
            return self[word[:200]]
        if word[:20].lower() in self.beside:
            row = self._row(word)
        else:
            kind = tuple(word_features(word))
            row = self.alike.get(kind)
            if row is None:
                row = self.alike[kind] = self._row(word)
        self[word] = row
        return row

    def of(self, words: list[str], file: str) -> np.ndarray:
        """Each token's score as each tag; a line break stands for an empty word and parts the lines."""
        if len(self) > self.kept:
            self.clear()
            self.__init__(self.weights, self.kept)
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        own, before, before2, after = self.table[np.r_[0, 0, rows, 0]].transpose(1, 0, 2)
        second = before2[:-3]
        second[1:][rows[:-1] == 0] = self.table[0, 2]  # no word before the first of a line, nor before that
        return own[2:-1] + before[1:-2] + second + after[3:] + np.array(self.weights.get(file, (0.0, 0.0, 0.0)))


@dataclass(frozen=True)
class SecretTagger:
    """Weights of a fitted field: for each feature its score as each tag, and for each pair of tags."""

    weights: dict[str, tuple[float, float, float]]
    follows: tuple[tuple[float, float, float], ...]

    def tags(self, scores: list[list[float]]) -> list[int]:
        """The likeliest tags of a line's tokens (Viterbi); what is around them is outside."""
        best, back = [0.0, -np.inf, -np.inf], []
        for own in scores:
            come = [max(range(3), key=lambda a, b=b: best[a] + self.follows[a][b]) for b in range(3)]
            best = [best[come[b]] + self.follows[come[b]][b] + own[b] for b in range(3)]
            back.append(come)
        tag = max(range(3), key=lambda a: best[a] + self.follows[a][OUTSIDE])
        path = [tag]
        for come in reversed(back[1:]):
            tag = come[tag]
            path.append(tag)
        return path[::-1]

    def most_gain(self, scores: np.ndarray) -> np.ndarray:
        """The most that each token can add to a line's score by not being outside.

        A secret adds at most the sum over its tokens, so a line where no
        token can add anything is outside as a whole.
        """
        follows = np.array(self.follows) - self.follows[OUTSIDE][OUTSIDE]
        begin = scores[:, BEGIN] + follows[:, BEGIN].max() + max(0, follows[1:, OUTSIDE].max())
        return np.maximum(begin, scores[:, INSIDE] + follows[1:, INSIDE].max()) - scores[:, OUTSIDE]

    def windows(self, scores: np.ndarray, breaks: np.ndarray) -> list[tuple[int, int]]:
        """Runs of tokens that hold every secret; all tokens between them are outside.

        A secret reaches beyond the tokens that can add something only while
        what the others take away is less than what ending it there, or
        starting it anew, could cost.
        """
        gains = self.most_gain(scores)
        gains[breaks] = -np.inf
        seeds = np.flatnonzero(gains > 0)
        if not len(seeds):
            return []
        follows = np.array(self.follows)
        slack = np.abs(scores[:, BEGIN] - scores[:, INSIDE]).max() + 2 * np.ptp(np.delete(follows.ravel(), INSIDE))

        def edge(at: int, step: int) -> int:
            room = slack
            while 0 <= at + step < len(gains) and (room := max(room + gains[at + step], slack * (gains[at + step] > 0))) > 0:
                at += step
            return at

        out: list[tuple[int, int]] = []
        for seed in seeds.tolist():
            if out and seed < out[-1][1]:
                continue
            first, last = edge(seed, -1), edge(seed, 1) + 1
            if out and first <= out[-1][1]:
                first = out.pop()[0]
            out.append((first, last))
        return out

    def tagged(self, text: str, words: WordScores) -> list[Span]:
        """Spans that the field tags as secret."""
        tokens = _TOKEN.findall(text)
        if not tokens:
            return []
        scores = words.of(tokens, file_feature(text))
        windows = self.windows(scores, np.fromiter(map("\n".__eq__, tokens), bool, len(tokens)))
        places = [m.span() for m in _TOKEN.finditer(text)] if windows else []
        found: list[Span] = []
        for first, last in windows:
            inside = False
            for (start, end), tag in zip(places[first:last], self.tags(scores[first:last].tolist())):
                if tag == INSIDE and inside:
                    found[-1] = (found[-1][0], end, "tagged")
                elif tag != OUTSIDE:
                    found.append((start, end, "tagged"))
                inside = tag != OUTSIDE
        return found

    def spans(self, text: str, words: WordScores) -> list[Span]:
        """Pattern spans, and tagged ones wherever no pattern span is."""
        known, free, i = pattern_spans(text), [], 0
        for span in self.tagged(text, words):
            while i < len(known) and known[i][1] <= span[0]:
                i += 1
            beside = takewhile(lambda k: k[0] < span[1], islice(known, i, None))
            if not any(end > span[0] for _, end, _ in beside):
                free.append(span)
        return _ordered(known + free)


def _training_rows(text: str, most: int, length: int = 20) -> list[dict]:
    """Up to ``most`` stretches of a text's lines with the tags that the patterns give them.

    Stretches with a match come first; the others are spread over the text.
    """
    known, rows, i = pattern_spans(text), [], 0
    stretches: list[list[tuple[int, int]]] = [[]]
    for found in _TOKEN.finditer(text):
        if found[0] == "\n" or len(stretches[-1]) == length:
            stretches.append([])
        if found[0] != "\n":
            stretches[-1].append(found.span())
    for stretch in filter(None, stretches):
        tags, last = [], None
        for start, end in stretch:
            while i < len(known) and known[i][1] <= start:
                i += 1
            span = known[i] if i < len(known) and known[i][0] < end else None
            tags.append(OUTSIDE if span is None else INSIDE if span == last else BEGIN)
            last = span
        rows.append((stretch, tags))
    matched = [row for row in rows if any(row[1])][:most]
    others = [row for row in rows if not any(row[1])]
    room = most - len(matched)
    if room < len(others):
        others = [others[i * len(others) // room] for i in range(room)]
    file = file_feature(text)
    return [{"features": features([text[a:b] for a, b in stretch], file), "tags": tags} for stretch, tags in matched + others]


def fit_tagger(docs: DataFrame, samples: int = 1000, most: int = 4, pool: int = 20_000, steps: int = 150) -> SecretTagger:
    """Learn a tagger from ``docs`` (``text``), labelled by the patterns.

    Training uses a bounded sample of labelled rows, chosen by a hash: of
    about ``pool`` texts, ``samples`` in which a pattern may match and as many
    others, and of each up to ``most`` stretches from all over the text.
    """
    share = min(1.0, pool / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64("text", F.lit("pool")), F.lit(1 << 30)) < int(share * (1 << 30)))
    may_match = F.col("text").rlike(r"AKIA|[0-9a-f]{16}|(?i)(passw|secret|token|api_?key)[^\n]{0,4}[:=]")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.struct([("features", pa.list_(pa.list_(pa.string()))), ("tags", pa.list_(pa.int32()))])
        for batch in batches:
            rows = [row for text in texts(batch) for row in _training_rows(text, most)]
            yield pa.RecordBatch.from_arrays(pa.array(rows, kinds).flatten(), ["features", "tags"])

    chosen = sampled(some.select("text", may_match.alias("kind")), "kind", F.col("text"), samples).select("text")
    rows = chosen.mapInArrow(label, "features array<array<string>>, tags array<int>").collect()
    return fit_chain(sorted((r["features"], r["tags"]) for r in rows), steps)


def fit_chain(rows: list[tuple[list[list[str]], list[int]]], steps: int, penalty: float = 1e-4) -> SecretTagger:
    """Maximum likelihood of the random field, by forward and backward passes over all rows at once."""
    counts: dict[str, int] = defaultdict(int)
    for tokens, _ in rows:
        for token in tokens:
            for f in token:
                counts[f] += 1
    index = {f: i + 1 for i, f in enumerate(sorted(f for f, n in counts.items() if n >= 5))}
    follows = np.zeros((3, 3))
    follows[OUTSIDE, INSIDE] = -30.0  # nothing is inside a secret that did not begin
    if not rows:
        return SecretTagger({"bias": (0.0, -30.0, -30.0)}, tuple(map(tuple, follows.tolist())))
    n, length, width = len(rows), max(len(t) for _, t in rows), max(len(x) for t, _ in rows for x in t)
    ids = np.zeros((n, length, width), np.int64)
    tags = np.zeros((n, length), np.int64)
    used = np.zeros((n, length), bool)
    for i, (tokens, labels) in enumerate(rows):
        used[i, : len(labels)] = True
        tags[i, : len(labels)] = labels
        for j, token in enumerate(tokens):
            ids[i, j, : len(token)] = [index.get(f, 0) for f in token]
    weights = np.zeros((len(index) + 1, 3))
    truth = np.eye(3)[tags] * used[..., None]
    steps_weights, steps_follows = np.full_like(weights, 1e-8), np.full_like(follows, 1e-8)
    for _ in range(steps):
        own = np.exp(np.clip(weights[ids].sum(axis=2), -30, 30))
        own[~used] = (1, 0, 0)  # past the end all is outside
        move = np.exp(follows)
        ahead, back = np.empty((length, n, 3)), np.ones((length, n, 3))
        state = np.tile([1.0, 0, 0], (n, 1))
        for t in range(length):
            state = state @ move * own[:, t]
            state /= state.sum(axis=1, keepdims=True)
            ahead[t] = state
        back[-1] = move[:, OUTSIDE]
        for t in range(length - 2, -1, -1):
            back[t] = (back[t + 1] * own[:, t + 1]) @ move.T
            back[t] /= back[t].sum(axis=1, keepdims=True)
        chance = ahead * back
        chance = (chance / chance.sum(axis=2, keepdims=True)).transpose(1, 0, 2) * used[..., None]
        error = (chance - truth) / n
        slope = np.stack([
            np.bincount(ids.ravel(), np.repeat(error[..., k].ravel(), width), len(weights)) for k in range(3)
        ], axis=1) + penalty * weights
        pairs = np.zeros((3, 3))
        for t in range(1, length):
            both = ahead[t - 1][:, :, None] * move * (own[:, t] * back[t])[:, None, :]
            both /= both.sum(axis=(1, 2), keepdims=True)
            seen = truth[:, t - 1, :, None] * truth[:, t, None, :]
            pairs += ((both - seen) * used[:, t, None, None]).sum(axis=0) / n
        pairs[OUTSIDE, INSIDE] = 0
        steps_weights += slope**2
        steps_follows += pairs**2
        weights -= 0.5 * slope / np.sqrt(steps_weights)
        follows -= 0.5 * pairs / np.sqrt(steps_follows)
        weights[0] = 0
    return SecretTagger(
        {f: tuple(weights[i].tolist()) for f, i in index.items()}, tuple(map(tuple, follows.tolist()))
    )


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Add ``secrets``: the spans of every secret in the whole ``text``, with their kind.

    Spans are in code points, end exclusive, by start and then kind; those of
    one kind never overlap.  An ``assign`` span covers the name and the value.
    A text that is null or empty has none.  A column ``secrets`` is replaced.
    """
    kept = docs.drop("secrets")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScores(tagger.weights)
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind"), s)) for s in tagger.spans(t, words)] for t in texts(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, _SPANS)], [*batch.schema.names, "secrets"])

    return kept.mapInArrow(scan, widened(kept, "secrets array<struct<start: long, end: long, kind: string>>"))


def without_secrets(docs: DataFrame, tagger: SecretTagger, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; a null text stays null."""

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScores(tagger.weights)
        for batch in batches:
            place = batch.schema.get_field_index("text")
            out = [None if t is None else _masked(t, tagger.spans(t, words), mask) for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, "text", pa.array(out, pa.string()))

    return docs.mapInArrow(hide, docs.schema)


def _masked(text: str, spans: list[Span], mask: str) -> str:
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])
