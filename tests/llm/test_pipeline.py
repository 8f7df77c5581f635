"""The corpus pipeline's stages on small texts made up for the test."""

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_cut_keeps_every_whole_character(spark):
    shared = "".join(chr(0x4E00 + k) for k in range(40))
    texts = ["a�b " + shared, "� é " + shared[1:] + " rest�", shared]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], COLUMNS)
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert got == {0: texts[0], 1: "� é  rest�"}


def test_whole_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(rows) == len({r.doc_id for r in rows}) < len(docs)
    assert all(r.text and len(r.text) <= len(docs[r.doc_id].text) and r.source == docs[r.doc_id].source for r in rows)
