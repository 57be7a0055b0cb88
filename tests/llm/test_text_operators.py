"""Text operators against brute-force versions on small rows, odd ones included.

All texts, secrets among them, are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tests.conftest import spark  # the shared session
from widecell.llm import (
    decontamination, language_id, packing, repeated_bytes, repeated_units, secrets, shingle_join, toxicity, vector_search,
    web_archive,
)

__all__ = ["spark"]
DOCS = "doc_id long, text string, n_words string"  # a column whose name an operator also returns


def prose(seed: int, n: int, words: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    common, rng = prose(1, 60), random.Random(2)
    out = {0: None, 1: "", 2: " \n ", 3: "Ünï ".strip(), 4: "a" * 900, 5: prose(5, 30_000), 6: "short one", 7: "short one"}
    for i in range(8, 60):
        out[i] = prose(i, rng.randrange(5, 200)) + (f"\n{common}\n" if i % 3 == 0 else " ") + prose(i + 1000, rng.randrange(40))
    base = prose(77, 300).split()
    for i in range(60, 90):  # near copies
        copy = list(base)
        for _ in range(rng.randrange(12)):
            copy[rng.randrange(len(copy))] = f"x{i}"
        out[i] = " ".join(copy)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], DOCS).repartition(5).cache()


def test_repeated_strings_go_as_in_a_plain_count(spark, docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[k : k + 50] for d in data.values() for k in range(len(d) - 49))
    want = {}
    for i, d in data.items():
        gone = {j for k in range(len(d) - 49) if seen[d[k : k + 50]] > 1 for j in range(k, k + 50)}
        want[i] = bytes(b for j, b in enumerate(d) if j not in gone)
    got = repeated_bytes.remove_repeated_strings(docs, 50).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == want


def test_suffixes_carry_no_hashes_through_their_shuffle(spark):
    content = spark.createDataFrame([(11, 12, 3, bytearray(b"abcdefgh"), [0], 7)], "trigger long, phrase long, reach long, content binary, blocks array<long>, number long")
    suffixes = repeated_bytes._suffixes(content, 5)
    assert suffixes.columns == ["number", "at", "suffix"]
    assert sorted((r[0], r[1], bytes(r[2])) for r in suffixes.collect()) == [(7, i, b"abcdefgh"[i : i + 5]) for i in range(4)]


def test_near_duplicates_match_all_pairs(docs, texts):
    def cut(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = {i: cut(t) for i, t in texts.items()}, {i: i for i in texts}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}


def test_r_tree_finds_every_pair_within_the_bound():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.poisson(2, (150, 16)), rng.poisson(9, (50, 16))]).astype(np.int32)
    sizes = points.sum(axis=1)
    tree = shingle_join.r_tree(points, sizes, np.arange(200), leaf=8)
    found = np.concatenate(list(shingle_join.close_pairs(points, sizes, tree, tree)))
    want = {(a, b) for a in range(200) for b in range(a) if 175 * np.minimum(points[a], points[b]).sum() >= 75 * (sizes[a] + sizes[b])}
    assert {(max(p), min(p)) for p in found.tolist() if p[0] != p[1]} == want


def test_benchmark_windows_and_places(spark):
    item = "One two, three four five six seven eight nine ten eleven twelve thirteen fourteen"
    rows = [(1, "é one TWO three four five six seven eight nine ten eleven twelve thirteen! zero", ""), (2, "onetwo", ""), (3, None, ""), (4, "x YES.", "")]
    bench = spark.createDataFrame([(7, item), (7, item), (8, "yes"), (9, ""), (10, None), (None, "x")], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.find_benchmark_text(spark.createDataFrame(rows, DOCS), bench).collect()}
    assert [(got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) for i in (1, 2, 3, 4)] == [(15, 13, ["7"]), (1, 0, []), (0, 0, []), (2, 1, ["8"])]
    start, end = got[1]["spans"][0]
    assert rows[0][1][start:end].startswith("one TWO") and rows[0][1][start:end].endswith("thirteen")


def test_large_benchmarks_are_found_in_parts(spark):
    items = [(i, prose(i, 5 + i, 10**6)) for i in range(40)] + [(40, prose(30, 35, 10**6))]
    rows = [(i, f"Start {items[i][1]} between, {items[39 - i][1].upper()}. É", "") for i in range(40)] + [(None, items[3][1], ""), (40, None, "")]
    docs, bench = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    whole, parts = (
        sorted(map(repr, decontamination.find_benchmark_text(docs, bench, most=most).collect())) for most in (10**9, 300)
    )
    assert whole == parts and len(parts) == 42
    got = {r["doc_id"]: r for r in decontamination.find_benchmark_text(docs, bench, most=300).where("doc_id < 40").collect()}
    assert all(r["n_hit"] == 49 and {str(i), str(39 - i)} <= set(r["items"]) for i, r in got.items())


def test_packing_keeps_every_token_once(docs, texts):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*coder.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    rows = packing.pack_documents(docs, 128).toPandas()
    assert rows.groupby("doc_id")["length"].sum().to_dict() == {i: len(x) for i, x in ids.items()}
    for i, own in rows.sort_values("piece").groupby("doc_id"):
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["piece"].tolist() == list(range(len(own)))
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[i][a : a + n]) for a, n in zip(own["start"], own["length"])]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 128
    assert rows["sequence_id"].nunique() <= 1.02 * rows["length"].sum() / 128 + 1


def test_words_encode_as_whole_texts_do():
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocabulary = packing.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for text in ("a  b", "a\t \tb", " \n x", "it's\n\nfine. \n", "end ", "a \x1c!b  c", "né 12ab,c\r\nd", "\n", "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>\n\n"):
        assert np.frombuffer(vocabulary.encode(text), "<u4").tolist() == coder.encode(text, add_special_tokens=False).ids, repr(text)


def test_repeated_lines_stay_once(spark):
    line = "This line has quite a few words."
    rows = [(1, f"{line}\nOwn words of the first one.", ""), (2, f"Other words start the second. {line.upper()}", ""), (3, None, ""), (4, f"{line}\n{line}\nYes.", "")]
    got = {r["doc_id"]: r["text"] for r in repeated_units.remove_repeated_units(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: rows[0][1], 2: "Other words start the second. ", 3: "", 4: "\nYes."}


def test_short_lines_stay_once_and_short_sentences_stay(spark):
    rows = [(1, "Read more\nIt rains. We stay at home today.", ""), (2, "READ  more\n \nIt rains. They go out all the same.\nShare\nShare", "")]
    got = {r["doc_id"]: r["text"] for r in repeated_units.remove_repeated_units(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: rows[0][1], 2: "\n \nIt rains. They go out all the same.\nShare\n"}


def test_texts_split_alike_together_and_alone():
    rng = random.Random(5)
    pieces = ["a", "Word ", "ΟΔΟΣ", "İ", "é", "😀", " ", "  ", "\n", "\t", "\x1c", "\u3000", ". ", "?! ", ".", "\r\n"]
    made_up = ["", *("".join(rng.choices(pieces, k=rng.choice((1, 5, 40, 400)))) for _ in range(300)), "", "\n"]
    together = list(repeated_units.split_texts(iter(made_up), 2))
    assert together == [next(repeated_units.split_texts(iter([text]), 2)) for text in made_up]
    for text, units, stretches in together:
        spans = []
        for line in re.finditer(r"[^\n]+", text):
            own = [(m.start(), m.end()) for m in re.compile(r".*?(?:[.!?]+\s+|$)", re.S).finditer(text, *line.span()) if m[0]]
            spans += [line.span()] * bool(line[0].strip()) + [s for s in own if len(own) > 1 and len(text[slice(*s)].split()) >= 2]
        assert [(a, b) for a, b, _ in units] == spans
        assert [d for *_, d in units] == [xxhash.xxh3_128_digest(" ".join(text[a:b].lower().split())) for a, b in spans]
        for a, b, digest in stretches:
            assert digest == xxhash.xxh3_128_digest(" ".join(text[a:b].lower().split()), seed=1)


def test_passages_inside_sentences_stay_once(spark):
    rows, runs = [], {}
    for i in range(0, 80, 2):
        run = runs[i + 1] = prose(i, 48, 10**6)
        rows.append((i, f"{prose(i + 500, 30, 10**6)} {run} {prose(i + 600, 30, 10**6)}.", ""))
        rows.append((i + 1, f"É {prose(i + 700, 40, 10**6)} {run.upper()} {prose(i + 800, 40, 10**6)}.", ""))
    found = repeated_units.remove_repeated_units(spark.createDataFrame(rows, DOCS)).collect()
    for (_, text, _), row in zip(rows, sorted(found)):
        gone = [text[a:b] for a, b in row["removed"]]
        if row["doc_id"] in runs:
            assert gone and all(g.lower().strip() in runs[row["doc_id"]] for g in gone)
            assert row["text"] == text.replace(gone[0], "")
        else:
            assert row["text"] == text and not gone


def test_languages_are_told_apart(spark):
    words = {"aa": "kiru mola tesh vani", "bb": "ston grelt frim blosk"}
    rng = random.Random(4)
    rows = [(" ".join(rng.choices(words[lang].split(), k=40)), lang) for lang in words for _ in range(40)]
    known = language_id.language_dictionaries(spark.createDataFrame([*rows, (None, "aa"), ("kiru", None)], "text string, lang string"))
    found = language_id.identify_language(spark.createDataFrame([*rows, (None, "aa"), ("12 !", "bb"), ("½ ²", "bb"), ("Ⅷ 12", "bb")], "text string, lang string"), known).collect()
    assert all(r["closest_lang"] == r["lang"] for r in found[:-4]) and {r["lang_id"] for r in found[-4:]} == {"und"}


def test_severity_rises_with_marked_words(spark):
    rows = [(i, prose(i, 60) + " vilest" * (i % 4), int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (500, None, 1)], "doc_id long, text string, toxic int")
    copies = docs.union(docs.where("doc_id < 9"))
    model = toxicity.fit_severity(copies, copies.select("doc_id", "toxic"))
    got = {r["doc_id"]: r for r in toxicity.predict_severity(docs, model).collect()}
    sample = toxicity.labelled_sample(copies, docs, 4000).collect()
    assert len({r["text"] for r in sample}) == len(sample) > 370
    assert sum(got[i]["toxic"] == bool(t) for i, _, t in rows) >= 396 and got[500]["severity"] == 0
    assert got[1]["severity"] < got[3]["severity"] and model.thresholds[0] < model.thresholds[1]


def test_secrets_by_pattern_and_context(spark):
    rng = random.Random(6)

    def key() -> str:
        return "".join(rng.choices("ABCDEFGHabcdefgh0123456789", k=32)) + "7"

    rows = [(i, f'{prose(i, 9)} api_key = "{key()}" {prose(i, 5)}' if i % 2 else prose(i, 30), "") for i in range(300)]
    tagger = secrets.fit_tagger(spark.createDataFrame(rows, DOCS))
    assert secrets.pattern_spans("token: abc Password=abcdefghijkl AKIA12345678901234") == [(11, 32, "assign"), (33, 51, "access")]
    masked = {r["doc_id"]: r["text"] for r in secrets.without_secrets(spark.createDataFrame([(1, rows[1][1], ""), (2, rows[2][1], ""), (3, None, "")], DOCS), tagger).collect()}
    assert "[secret]" in masked[1] and masked[2] == rows[2][1] and masked[3] is None


def test_every_line_is_decoded_as_by_all_its_features(spark):
    rng = random.Random(7)

    def word() -> str:  # half the made-up passwords are letters alone
        return "".join(rng.choices("abcdefghXYZ" + "123" * rng.randrange(2), k=14))

    rows = [(i, f"{prose(i, 9)}\nlogin password= {word()}\n{prose(i + 1, 5)}" if i % 2 else prose(i, 30), "") for i in range(400)]
    tagger = secrets.fit_tagger(spark.createDataFrame(rows, DOCS))
    words = secrets.WordScores(tagger.weights, kept=50)
    for text in [rows[1][1], rows[2][1], "a", "\n\n b\n", " ".join(rows[i][1] for i in range(20)), "x" * 900 + " y\n\tz1 "]:
        want = []
        for line in re.finditer(r"[^\n]+", text):
            spans = [(line.start() + m.start(), line.start() + m.end()) for m in re.finditer(r"\S+", line[0])]
            if not spans:
                continue
            rows_of = secrets.features([text[a:b] for a, b in spans], secrets.file_feature(text))
            scores = [[sum(tagger.weights.get(f, (0, 0, 0))[tag] for f in row) for tag in range(3)] for row in rows_of]
            before = 0
            for (a, b), tag in zip(spans, tagger.tags(scores)):
                if tag == 2 and before:
                    want[-1] = (want[-1][0], b, "tagged")
                elif tag:
                    want.append((a, b, "tagged"))
                before = tag
        assert tagger.tagged(text, words) == want
    # No pattern matches a value of under twelve characters, but the words before it give it away.
    hidden = "w1 w2\nlogin password= abXYcdefgh\nw3"
    assert secrets.pattern_spans(hidden) == [] and tagger.tagged(hidden, words) == [(12, 32, "tagged")]


def test_secret_scans_take_linear_time():
    tagger = secrets.SecretTagger({"bias": (0.0, -5.0, -5.0)}, ((0.0, 0.0, -30.0), (0.0, 0.0, 0.0), (0.0, 0.0, 0.0)))
    words, text = secrets.WordScores(tagger.weights), "user7 wrote 12 lines to file3\n" * 100_000
    started = time.monotonic()
    assert tagger.spans(text, words) == []
    assert time.monotonic() - started < 20  # 3 million characters; a quadratic scan takes over ten minutes


@pytest.mark.parametrize("seed", range(3))
def test_known_forms_are_those_of_a_plain_search(seed):
    rng = random.Random(seed)
    parts = ["password", "API_KEY", "token", "\"", "'", " ", ":", "=", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef", "\n", "é", "x.y/z+w=a-b_c"]
    text = "".join(rng.choices(parts, k=4000))
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)"""
    want = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.ASCII) if len(m[1]) >= 12]
    want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    assert secrets.pattern_spans(text) == [(a, b, secrets.KINDS[kind]) for a, kind, b in sorted(want)]


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(8)
    rows = [(i, (rng.normal(size=12) * (50 if i % 9 == 0 else 1)).tolist()) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 420)] + [(900, None), (901, [float("nan")] * 12), (902, [None] * 12)]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v", 256)
    got = vector_search.top_inner_products(vectors, vectors.where("id % 20 = 0"), 5, block=1200).collect()
    ids, x = np.arange(420), np.array([np.floor(256 * np.array(v)) for _, v in rows[:420]]).astype(np.int64)
    want = set()
    for q in range(0, 420, 20):
        scores, others = x @ x[q], ids != q
        best = np.lexsort((ids[others], -scores[others]))[:5]
        want |= {(q, r + 1, int(ids[others][b]), int(scores[others][b])) for r, b in enumerate(best)}
    assert {tuple(r) for r in got} == want


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(i, f"http://e.org/{i}", None if i == 3 else "é" * (i % 7) * 40) for i in range(50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive = str(tmp_path / "warc")
    manifest = web_archive.write_archive(pages, archive, shard_bytes=5000, file_bytes=2000)
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in web_archive.read_archive(spark, archive).collect()}
    first = {i % 7: i for i in reversed(range(50)) if i != 3}
    want = {}
    for i, _, html in rows:
        size, own = len((html or "").encode()), first[i % 7]
        want[i] = (size, "revisit", own) if size >= 100 and own < i else (size, "response", None)
    assert got == want and manifest.count() > 1


def test_archive_shards_are_cut_by_bytes(spark):
    sizes = [30_000, 30_000, 0, 0, 10, 30_000, *[200] * 40, 9_000, 5]
    pages = spark.createDataFrame([(3 * i, "x" * n or None) for i, n in enumerate(sizes)], "page_id long, html string")
    want, total, shard = [], 0, None
    for i, n in enumerate(sizes):
        if total // 10_000 != shard:
            shard = total // 10_000
            want.append(3 * i)
        total += n + web_archive.HEADER_BYTES
    assert web_archive.shard_starts(pages.repartition(5), 10_000) == want
    assert web_archive.shard_starts(pages.limit(0), 10_000) == []


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert repeated_bytes.remove_repeated_strings(none).count() == shingle_join.near_duplicates(none).count() == 0
    assert packing.pack_documents(none).count() == repeated_units.remove_repeated_units(none).count() == 0
    assert decontamination.find_benchmark_text(none, bench).count() == 0
