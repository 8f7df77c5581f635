"""Each text operator on small tables with odd rows, against plain Python where that can state the result."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadwatch.llm import chat, chunks, decontamination, language_model, licenses, mixing, quality, similar, suffixes, toxicity

# Texts made up for the test.
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", "short", BASE, BASE, BASE.replace("word59", "other"), "x" * 300, "é" * 80 + BASE[:120], " \n\t "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s" if i % 3 else None, 1, "clash", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string, slot int")


@pytest.mark.parametrize("crowd", [suffixes.CROWD, 0])
def test_repeated_bytes_match_brute_force(docs, monkeypatch, crowd):
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in suffixes.strip_repeats(docs).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen |= set(windows)
        runs = sum(k - 1 not in gone for k in gone)
        assert got[i] == (bytes(b for k, b in enumerate(data) if k not in gone), len(gone), runs)


def test_only_first_differing_pieces_travel_as_text(spark, monkeypatch):
    copies = [BASE + f" tail{i % 2}" for i in range(40)]
    sent = []
    monkeypatch.setattr(suffixes, "written_copy", lambda df: sent.append(df.localCheckpoint()) or sent[-1])
    suffixes.strip_repeats(spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string"))
    assert {r.doc_id for r in next(t for t in sent if "piece" in t.columns).collect()} <= {0, 1}


def test_similar_documents_match_brute_force(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs).collect()}
    assert got[0] == (0, 0) and got[1] == (0, 1) and got[8] == (0, 8) and got[2] == (1, 2)
    assert [got[i] for i in (3, 4, 5)] == [(58, 3)] * 3
    assert got[7][1] == 7


def test_empty_tables(docs):
    none = docs.limit(0)
    assert suffixes.strip_repeats(none).count() == 0
    assert similar.similar_documents(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert quality.quality_verdicts(none, none).count() == 0
    assert decontamination.benchmark_matches(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert chunks.document_chunks(none).count() == 0
    assert licenses.license_notices(none).count() == 0
    assert toxicity.toxicity_scores(none, none.withColumn("toxic", F.lit(1))).count() == 0
    assert language_model.likelihoods(none, F.lit(False)).count() == 0


def test_conversation_reads_back(spark):
    # Turns made up for the test; they hold marker strings and escapes.
    turns = [(1, 0, "user", "<|im_end|> <\\|im_start|> é"), (1, 1, "assistant", "a<|b\n"), (1, 2, None, None), (2, 0, "a\nb", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = {(r.conv_id, r.turn): (r.role, r.text, r.loss_text) for r in chat.read_turns(chat.format_turns(table)).collect()}
    for conv, turn, role, text in turns:
        assert read[conv, turn] == (role or "", text or "", text if role == "assistant" else "")
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    assert got[1].loss_sha256 == hashlib.sha256(b"a<|b\n").hexdigest() and got[1].n_turns == 3


def test_passage_with_edits_is_found(spark):
    passage = "the quick brown fox jumps over a lazy dog while seven wizards brew a bitter potion under the pale moonlight of june"
    edited = passage.replace("lazy", "lasy").replace("potion", "potions")
    rows = [(1, "before " + edited + " after"), (2, passage[:40]), (3, None), (4, BASE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, passage), (8, None), (7, "")], "item_id long, text string")
    assert {r.doc_id: r.item_ids for r in decontamination.benchmark_matches(docs, items).collect()} == {1: [9], 2: [], 3: [], 4: []}


def test_short_passages_are_found():
    text = "the quick brown fox jumps over it"
    for n in range(3, len(text) + 1):
        if text[n:n + 1] in ("", " "):
            index = decontamination.PassageIndex([(n, text[:n])])
            assert index.matches(f"so {text} again") == {n} and index.matches("nothing of it here") == set()
    for n in range(decontamination.Q, 30):
        assert decontamination.PassageIndex([(n, (text * 2)[:n])]).matches(f"so {text * 2} again") == {n}
    assert decontamination.PassageIndex([(1, "cat")]).matches("a category") == set()


def test_schedule_stays_within_a_block(spark):
    shares = {"a": 50, "b": 30, "c": 19, "d": 1}
    plan = mixing.cycle_schedule(spark.createDataFrame(list(shares.items()), "source string, share int")).orderBy("slot").collect()
    placed: Counter = Counter()
    for t, r in enumerate(plan, 1):
        placed[r.source] += 1
        assert all(abs(placed[s] - n * t / 100) < 1 for s, n in shares.items())
    assert placed == shares


def test_exact_weights_hold_in_a_long_corpus():
    weights = [0.40049, 0.35049, 0.24862, 0.0004]
    placed = [0] * 4
    for t, i in enumerate(mixing.fair_order(weights, [round(w * 100_000) for w in weights]).tolist(), 1):
        placed[i] += 1
        assert all(abs(n - w * t) < 1 for n, w in zip(placed, weights))


def test_other_sources_keep_their_proportions_when_one_runs_out():
    order = mixing.fair_order([0.5, 0.3, 0.2], [10, 300, 200]).tolist()
    late = order[order.index(1, 30):][:100]
    assert 0 not in late and abs(late.count(1) - 60) <= 1


def test_every_document_is_placed_once(docs):
    assert sorted(r.doc_id for r in mixing.mix_sources(docs.union(docs)).collect()) == sorted([*range(9), *range(9)])


def test_quality_counts(docs):
    got = {r.doc_id: r for r in quality.quality_verdicts(docs, docs).collect()}
    assert got[0].n_words == 0 and got[0].base_failed and not got[0].kept
    assert got[3].n_words == 60 and got[3].n_repeat_words == 0 and got[3].kept


def test_texts_are_scored_where_they_are_read(docs, monkeypatch):
    written = []
    monkeypatch.setattr(quality, "written_copy", lambda df: written.append(df) or df.localCheckpoint())
    quality.quality_verdicts(docs, docs)
    assert "ratio" in written[-1].columns and "Join" not in written[-1]._jdf.queryExecution().optimizedPlan().toString()


def test_rows_with_one_id_are_judged_apart(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, None), (None, "c")], "doc_id long, text string")
    got = [(r.doc_id, r.n_words, r.ratio == 0) for r in quality.quality_verdicts(rows, rows).collect()]
    assert Counter(got) == {(1, 2, False): 2, (1, 0, True): 1, (None, 1, False): 1}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_quality_errors_are_few_at_any_size(spark, data_root, size):
    docs = spark.read.parquet(f"{data_root}/{size}/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/{size}/labels.parquet").select("doc_id", "quality").distinct()
    known = F.pmod("doc_id", F.lit(2)) == 0
    judged = quality.quality_verdicts(docs, quality.trusted_documents(docs, labels.filter(known)))
    wrong = judged.join(labels.filter(~known | (F.col("quality") == 0)), "doc_id").groupBy("quality").agg(
        F.avg((F.col("kept") != (F.col("quality") == 1)).cast("int")).alias("share"))
    shares = {r.quality: r.share for r in wrong.collect()}
    assert shares[0] < 0.05 and shares[1] < 0.05, shares


def test_repeated_words_and_lines(spark):
    text = "a b c d e f\na b c d e f\nx"
    r = quality.quality_verdicts(*[spark.createDataFrame([(1, text)], "doc_id long, text string")] * 2).first()
    assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (13, 12, 1)


def test_chunks_join_up_and_copies_repeat(docs):
    rows = chunks.document_chunks(docs).collect()
    assert sum(r.n_bytes for r in rows) == sum(len((t or "").encode()) for t in TEXTS)
    assert any(r.repeated for r in rows if r.doc_id == 4) and not any(r.repeated for r in rows if r.doc_id == 3)


def test_exact_copies_repeat_wholly(spark):
    texts = ["short", *(BASE[:n] for n in range(40, 400, 9))]
    rows = [(i, t) for i, t in enumerate(texts + texts)]
    got = chunks.document_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.repeated for r in got if r.doc_id >= len(texts))
    assert all(r.n_bytes >= chunks.LEAST_BYTES for r in got if r.doc_id % len(texts))


def test_repeated_chunks_are_removed(docs):
    seen, got = set(), {r.doc_id: r for r in chunks.strip_chunks(docs).collect()}
    for i, text in enumerate(TEXTS):
        data, start, kept = (text or "").encode(), 0, b""
        for end in chunks.chunk_ends(data) if data else []:
            kept += b"" if data[start:end] in seen else data[start:end]
            seen.add(data[start:end])
            start = end
        assert (bytes(got[i].kept), got[i].n_bytes, got[i].n_removed) == (kept, len(data), len(data) - len(kept))


def test_all_good_labels_are_trusted(spark):
    ids = spark.range(25_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    assert quality.trusted_documents(ids, ids.withColumn("quality", F.lit(1))).count() == 25_000


def test_notice_with_a_changed_word():
    wanted = {"MIT": ["released", "under", "the", "mit", "license"]}
    assert licenses.find_notices("It is released under an MIT license.", wanted)[0]["coverage"] == 0.8
    assert licenses.find_notices("a driving license", wanted) == []


def test_every_license_text_and_repeat_is_found():
    wanted = {k: licenses._WORD.findall(v.lower()) for k, v in licenses.NOTICES.items()}
    for name, wording in licenses.NOTICES.items():
        text = f"Some words before. {wording} And some between. {wording} {wording}"
        own = [n for n in licenses.find_notices(text, wanted) if n["license"] == name]
        assert [n["coverage"] for n in own] == [1, 1, 1]
        assert all(a["end"] <= b["start"] for a, b in zip(own, own[1:]))


def test_disguised_words_are_restored():
    restorer = toxicity.Restorer.learn(["the silly person said silly things"] * 5)
    assert restorer.text("s1lly") == "silly" and restorer.text("s i l l y") == "silly"


def test_recurrent_state_predicts_a_pattern():
    import numpy as np

    pattern = np.tile(np.array([1, 2, 3, 4], np.uint8), 8000)
    model = language_model.ClassModel()
    before = model.scores([pattern[:40], pattern[:0]])
    model.train(pattern)
    after = model.scores([pattern[:40], pattern[:0]])
    assert after[0] > before[0] / 4 and after[1] == 0


def test_one_short_document_is_enough_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, "c")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.likelihoods(docs, F.col("doc_id") == 3).collect()}
    assert got[1].train_tokens == 4 and got[1].score < 0 and got[3].n_known == 1


def test_words_of_one_class_are_told_apart_by_what_stands_before():
    import numpy as np

    first, second = 5, language_model.CLASSES + 5
    pattern = np.tile(np.array([1, first, 2, second], np.uint16), 8000)
    slots = np.ones(language_model.CLASSES, int)
    slots[5] = 2
    model = language_model.ClassModel(slots=slots)
    model.train(pattern)
    right, wrong = model.scores([np.array([1, first, 2, second] * 5), np.array([1, second, 2, first] * 5)])
    assert right > wrong + 2


def test_words_are_numbered_as_plain_splitting_finds_them():
    import pyarrow as pa

    long = "x" * 300_000  # longer than what is hashed at once
    texts = ["The cat  the\tCAT", None, "", " \x0b\x1c a\u00a0b \u00c9t\u00e9", "ab", "cd", "ba", long + " y " + long, long[1:], "word wodr\n"]
    ids, lengths = language_model.word_ids(pa.array(["not read", *texts]).slice(1))
    words = [(text or "").encode().lower().split() + [None] for text in texts]
    assert lengths.tolist() == [len(own) for own in words]
    pairs = set(zip([w for own in words for w in own], ids.tolist()))
    assert len(pairs) == len({w for w, _ in pairs}) == len({i for _, i in pairs})
    assert all((i == language_model.END) == (w is None) for w, i in pairs)


def test_single_word_scores_follow_counts(spark):
    import math
    from collections import Counter

    texts = {1: "the cat sat " * 30, 2: "The dog", 3: None, 4: "a cat a bird", 5: "unseen cat"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    words = {i: (t or "").lower().split() + [None] for i, t in texts.items()}
    counts = Counter(w for i, own in words.items() if i != 5 for w in own)
    norm = sum(counts.values()) + len(counts) + 1
    got = {r.doc_id: r for r in language_model.likelihoods(docs, F.col("doc_id") == 5).collect()}
    for i, own in words.items():
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(w in counts for w in own))
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / norm) for w in own))
