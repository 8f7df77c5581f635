"""Toxicity scores on odd labelled rows and very long texts, made up for the test."""

import time

from roadwatch.llm import toxicity


def test_labelled_texts_may_be_empty(spark):
    rows = [(i, t, "clash") for i, t in enumerate([None, "", " \n", *["you 1d10t"] * 8, *["a fine day"] * 8, "what an idiot", "a day"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    labels = spark.createDataFrame([(i, int(3 <= i < 11) if i else None) for i in range(19)] + [(4, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert got[0] == got[1] == got[2] and got[19] > got[20]


def test_every_labelled_document_teaches(spark):
    # One telling word stands in four texts only, among more than 20,000 labelled ones.
    rows = spark.range(40_000).selectExpr("id AS doc_id", "if(id % 10000 = 5, 'you zorgle', 'a fine day') AS text", "int(id % 10000 = 5) AS toxic")
    docs = rows.select("doc_id", "text")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, rows.select("doc_id", "toxic")).filter("doc_id IN (1, 5, 10005)").collect()}
    assert got[5] == got[10005] > got[1]


def test_time_grows_with_the_length_of_a_text():
    restorer = toxicity.Restorer.learn(["some plain words"])
    start = time.time()
    for text in ("漢" * 500_000, "b" * 500_000 + "1", "a1" * 50_000):
        toxicity.features(text, restorer)
    assert time.time() - start < 30


def test_labels_meet_texts_by_merging_at_any_size(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(toxicity, "written_copy", noted)
    docs = spark.createDataFrame([(1, "you idiot"), (2, "a fine day")], "doc_id long, text string")
    toxicity.toxicity_scores(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int"))
    assert len(plans) == 2 and all("SortMergeJoin" in p and "BroadcastHashJoin" not in p for p in plans)
