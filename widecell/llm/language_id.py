"""Language identification by compression.

Each language gets a dictionary of raw sample text.  A text is compressed
with every dictionary in turn, and the language whose dictionary gives the
smallest encoding wins; where the runner-up is nearly as small, the operator
declines to decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widecell.llm.common import sampled, texts, widened

UNDECIDED = "und"


def language_dictionaries(labelled: DataFrame, samples: int = 1000, excerpt: int = 100) -> dict[str, bytes]:
    """Sample text of every language in ``labelled`` (``text``, ``lang``).

    The sample is bounded: ``samples`` texts for each language, chosen by a
    hash of their content, and of each a stretch of ``excerpt`` characters
    from a place that the hash picks; where a language has fewer texts, the
    stretches are longer instead.  All dictionaries are cut to the size of the
    smallest, since a larger one would compress better whatever the language,
    but not below a fifth of the full size.  Rows without a language or a
    letter teach nothing.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    size = (F.lit(samples * excerpt) / F.count(F.lit(1)).over(Window.partitionBy("lang"))).cast("int")
    room = F.greatest(F.char_length("text") - F.col("size"), F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("text"), room) + 1).cast("int")
    chosen = sampled(known, "lang", F.col("text"), samples).withColumn("size", size)
    rows = chosen.select("lang", F.substr("text", start, "size").alias("part")).collect()
    parts: dict[str, list[str]] = {}
    for row in sorted(rows, key=tuple):
        parts.setdefault(row["lang"], []).append(row["part"])
    joined = {lang: "\n".join(p).encode() for lang, p in parts.items()}
    size = max(samples * excerpt // 5, min(map(len, joined.values()), default=0))
    return {lang: data[:size] for lang, data in joined.items()}


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02, block: int = 16_384, level: int = 6
) -> DataFrame:
    """Add the language of every whole text.

    ``docs`` has ``text``.  Adds ``closest_lang`` (the smallest encoding; of
    equal ones the first by name), ``margin`` (how much smaller it is than
    the runner-up's, from 0 to 1) and ``lang_id`` (the closest language, or
    ``und`` where the margin is under ``min_margin``).  Columns of those names are
    replaced.  Texts are compressed in blocks, so that the dictionary counts
    in all parts of a long one.  A text that is null or has no letter is
    ``und`` with margin 0, as are all if there is no dictionary.
    """
    added = ["closest_lang", "margin", "lang_id"]
    kept = docs.drop(*added)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for lang, data in sorted(dictionaries.items()):
            words = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            coders.append((lang, zstandard.ZstdCompressor(level=level, dict_data=words, write_content_size=False)))
        for batch in batches:
            rows = [_closest(text, coders, block) for text in texts(batch)]
            langs, margins = zip(*rows) if rows else ((), ())
            sure = [lang if m >= min_margin else UNDECIDED for lang, m in rows]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(margins, pa.float64()), pa.array(sure, pa.string())],
                [*batch.schema.names, *added],
            )

    return kept.mapInArrow(compare, widened(kept, "closest_lang string, margin double, lang_id string"))


def _closest(text: str, coders: list, block: int) -> tuple[str, float]:
    if not coders or not any(map(str.isalpha, text)):
        return UNDECIDED, 0.0
    data = text.encode("utf-8", "replace")
    blocks = [data[i : i + block] for i in range(0, len(data), block)]
    sizes = sorted((sum(len(coder.compress(b)) for b in blocks), lang) for lang, coder in coders)
    (best, lang), *rest = sizes
    return lang, 1 - best / rest[0][0] if rest else 1.0
