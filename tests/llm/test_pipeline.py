"""The stages of the document pipeline on a small table, each on what the one before kept."""

from __future__ import annotations

import corpus_pipeline
from wakeline.sources.tables import read_table


def test_stages(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = read_table(spark, tables, "documents")
    items = [r.text for r in read_table(spark, tables, "benchmark").collect()]
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).transform(corpus_pipeline.materialize, f"{corpus_pipeline.work_folder(spark, 'test')}/{len(counts)}")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.6 * counts[0]
    left = [r.text for r in docs.collect()]
    assert len(set(left)) == len(left) and not any(item in text for item in items for text in left)
    assert any("[secret]" in text for text in left)
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert ids.count() == counts[-1]


def test_empty_and_odd_tables(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = read_table(spark, tables, "documents")
    odd = docs.limit(0).union(spark.createDataFrame([(None, None, None, None, None), (1, "", "", None, 0), (1, None, "en", "s", 3)], docs.schema))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0
        stage(spark, odd, tables).collect()


def test_one_row_of_each_group_stays(spark):
    text = lambda name, last="end": " ".join(f"{name}{i}" for i in range(60)) + f" {last}"
    rows = [(1, text("a")), (1, text("a")), (2, text("a", "other"))]  # a row twice, and a near copy
    rows += [(3, text("b")), (3, text("b", "other")), (3, text("c"))]  # near copies under one id, and another text
    rows += [(None, text("d")), (None, text("d")), (None, text("d", "other")), (None, text("e"))]
    rows += [(4, ""), (4, ""), (None, None), (None, None)]  # no words
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = [(r.doc_id, (r.text or "").split(" ")[0]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    want = [(1, "a0"), (3, "b0"), (3, "c0"), (None, "d0"), (None, "e0"), (4, ""), (4, ""), (None, ""), (None, "")]
    assert sorted(left, key=str) == sorted(want, key=str)
