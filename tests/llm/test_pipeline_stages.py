"""What the stages of the corpus pipeline do with odd rows and column names."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.test_text_operators import prose

# Columns that the operators also use as names of their results.
COLUMNS = "doc_id long, severity string, text string, toxic string, others long"


def test_toxic_documents_go_and_columns_keep_their_values(spark, tmp_path):
    # Made-up texts, in which one made-up word stands for toxic language.
    rows = [(i, f"s{i}", prose(i, 60) + " vilest" * (i % 4), "own", i) for i in range(400)]
    odd = [(500, None, None, None, None), (None, "x", prose(7, 60), "own", 1), (None, "x", prose(7, 60) + " vilest" * 3, "own", 1)]
    docs = spark.createDataFrame(rows + odd, COLUMNS)
    labels = [(i, int(i % 4 > 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    got = [tuple(r) for r in kept.collect()]
    assert kept.columns == docs.columns and set(got) <= set(rows + odd)
    assert odd[0] in got and odd[1] in got and odd[2] not in got
    assert len({r[0] for r in got} ^ {500, None, *range(0, 400, 4)}) <= 4


def test_one_near_duplicate_stays_and_rows_without_id_stay(spark):
    base = prose(1, 200)
    rows = [
        (4, "a", base, "t", 1), (4, "a", base, "t", 1), (9, "b", base + " more", "t", 2), (7, "c", prose(2, 200), "t", 3),
        (7, "c", prose(2, 200), "t", 3), (8, "d", None, "t", 4), (10, "e", "", "t", 5), (None, "f", base, "t", 6), (None, "f", base, "t", 6),
    ]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[3], *rows[5:]])
