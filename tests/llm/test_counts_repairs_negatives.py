"""Token counts, conversation repair and hard negatives against brute-force versions.

All texts, turns and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.conftest import spark  # the shared session
from widecell.llm import conversations, hard_negatives, token_counts

__all__ = ["spark"]


# -- token counts ------------------------------------------------------------

TEXTS = [None, "", " ", "a b", "a▁b", "a b", "Ünï <s> </s> \0 ½\r\n", "中文 text", "word " * 30_000, "a b", "x" * 5_000]


def test_token_counts_are_those_of_the_tokenizer_and_are_kept(spark, tmp_path):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [(None if i == 3 else i // 2, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    want = Counter((i, len((t or "").encode()), len(tokenizer.encode(t or ""))) for i, t, _ in rows)
    cache = str(tmp_path / "cache")
    assert Counter(map(tuple, token_counts.count_tokens(docs, cache).collect())) == want
    counted = spark.read.parquet(cache)
    assert counted.count() == len({(t or "").replace("▁", " ") for t in TEXTS})

    # A second run tokenises only what is new.
    more = docs.unionByName(spark.createDataFrame([(99, "one new text", "x")], docs.schema))
    want[99, 12, len(tokenizer.encode("one new text"))] += 1
    before = counted.count()
    assert Counter(map(tuple, token_counts.count_tokens(more, cache).collect())) == want
    assert spark.read.parquet(cache).count() == before + 1


def test_token_counts_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for _ in range(2):
        assert token_counts.count_tokens(docs, str(tmp_path / "cache")).collect() == []


# -- conversation repair -------------------------------------------------------

DUE = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest_repair(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """Best-first search over whole repairs, ordered by cost and audit."""
    heap, seen = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, i, said, lines = heapq.heappop(heap)
        if i == len(rows) and said in ("", "a"):
            return cost, audit, lines
        if (i, said) in seen:
            continue
        seen.add((i, said))
        due = DUE[said]
        heapq.heappush(heap, (cost + 3, audit + "I", i, due[0], [*lines, f"{due}:"]))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, said, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3 + more, audit + "R", i + 1, due[0], [*lines, f"{due}:{text}"]))
                if role[:1] == due[0] or (role[:1] == "s" and said == ""):
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, role[:1], [*lines, f"{role}:{text}"]))


def plain_report(turns: list[tuple[int | None, str | None, str | None]]) -> dict:
    """Everything reported of one conversation, read turn by turn."""
    rows, seen = [], set()
    for _, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0)):
        role, text = " " if role is None else role, " " if text is None else text
        last = re.sub(r"[ \t-\r]", "", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [t for t, _, _ in turns if t is not None]
    cost, audit, lines = cheapest_repair(rows)
    faults = Counter(fault for _, _, fault in rows)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        "blank": faults["blank"], "duplicate": faults["duplicate"], "truncated": faults["truncated"],
        "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


@pytest.fixture(scope="module")
def talks() -> dict[int, list]:
    """Made-up conversations with faults of every kind, one of them long."""
    rng = random.Random(12)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No", "Why?\n", "", " \t", None, "A\nb!"]
    out = {}
    for conv_id in range(120):
        turns = [(i, rng.choice(roles), rng.choice(texts) and f"{rng.choice(texts) or ''}{rng.randrange(9)}{rng.choice('.!? x')}") for i in range(rng.randrange(1, 10))]
        out[conv_id] = [t for t in turns if rng.random() < 0.9] or turns
    out[200] = [(None, "user", "Hi.")]
    out[201] = [(3, "user", "Hi."), (3, "user", "Hi."), (9, "assistant", "Bye.")]
    out[202] = [(i, ("user", "assistant")[(i + i // 50) % 2], f"Turn {i % 290}.") for i in range(300)]
    return out


@pytest.mark.parametrize("block", [3, 4096])
def test_conversations_are_repaired_as_in_a_plain_search(spark, talks, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rows = [(c, t, role, text, 1) for c, turns in talks.items() for t, role, text in turns] + [(None, 1, "user", "Lost.", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost long").repartition(4)
    got = {r["conv_id"]: r.asDict() for r in conversations.repair_report(turns).collect()}
    assert got == {c: {"conv_id": c} | plain_report(t) for c, t in talks.items()}


def test_repaired_turns_follow_each_other(spark, talks):
    rows = [(c, t, role, text) for c, turns in talks.items() for t, role, text in turns]
    turns = conversations.repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    found = defaultdict(list)
    for r in sorted(turns, key=lambda r: (r["conv_id"], r["place"])):
        found[r["conv_id"]].append(r)
    for conv_id, own in found.items():
        assert re.fullmatch("(s?(ua)+)?", "".join(r["role"][0] for r in own))
        lines = "\n".join(f"{r['role']}:{r['text']}" for r in own)
        assert hashlib.sha256(lines.encode()).hexdigest() == plain_report(talks[conv_id])["repaired_sha256"]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(empty).collect() == []


# -- hard negatives ------------------------------------------------------------


def plain_negatives(rows: dict, anchors, positives: int, negatives: int) -> set:
    out = set()
    for a in anchors:
        label, x = rows[a]
        scores = [(-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in rows.items() if i != a and len(y) == len(x)]
        for minus_p, positive, _ in sorted(s for s in scores if s[2] == label)[:positives]:
            p = -minus_p
            window = sorted(s for s in scores if s[2] != label and 30 * p <= -100 * s[0] <= 90 * p)[:negatives]
            out |= {(a, positive, rank, i, p, -s) for rank, (s, i, _) in enumerate(window, 1)}
    return out


@pytest.mark.parametrize("block", [1 << 9, 1 << 20])
def test_negatives_are_those_of_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = random.Random(13)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.5) for c in centres[i % 6]], i % 4) for i in range(700)]
    rows += [(i, rows[5][1], i % 2) for i in range(700, 800)]  # one vector many times
    rows += [(i, [1.0, -2.0, 3.0], i % 2) for i in range(800, 810)]  # another length
    odd = [(900, None, 1), (901, [1.0] * 11 + [None], 1), (902, [float("nan")] * 12, 1), (903, [1.0] * 12, None), (904, [], 1), (None, [1.0] * 12, 1)]
    data = spark.createDataFrame(rows + odd + rows[20:30], "key long, v array<double>, kind int").withColumn("score", F.lit("x"))
    vectors = hard_negatives.labelled_vectors(data.repartition(3), "key", "v", "kind", 256)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(vectors, vectors.where("id % 20 = 0"), 3, 4).collect()]
    whole = {i: (label, [int(256 * c // 1) for c in x]) for i, x, label in rows}
    assert len(got) == len(set(got))
    assert set(got) == plain_negatives(whole, [i for i in whole if i % 20 == 0], 3, 4)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "id long, label long, x array<long>")
    assert hard_negatives.mine_hard_negatives(empty, empty).collect() == []
