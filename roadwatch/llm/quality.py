"""Quality rules: a document must pass simple counts and read like trusted text.

The second rule compares two multinomial models over hashed word n-grams, one
of trusted documents and one of the whole corpus. A document's verdict is its
mean log-likelihood ratio against a cut-off set by the trusted documents, each
scored without the part of them it belongs to. Everything is built from SQL
functions. The models lie in one row of a table, which the scoring tasks look up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadwatch.llm.tables import written_copy
from roadwatch.session import reliable_copy

BUCKETS = 1 << 16
FOLDS = 5  # parts of the trusted documents, each scored by a model of the others
LOST_SHARE = 0.002  # of trusted text may lie below it

_SPACES = " \t\n\v\f\r"
_BUCKET = "int(pmod(xxhash64({words}), " + str(BUCKETS) + "))"
# A word, with its neighbour, and how it ends, which shows words strewn with signs.
_GRAMS = [_BUCKET.format(words=words) for words in ("w", "w, v", "right(w, 2), 7")]
_LINES = r"filter(split(coalesce(text, ''), '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')"
_WINDOWS = """if(size(words) < 5, array(), transform(sequence(0, size(words) - 5),
    i -> xxhash64(words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])))"""


def _words(docs: DataFrame) -> DataFrame:
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(_SPACES))
    return docs.withColumn("words", F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, r"[\x20\x09-\x0D]+")))


def _fold() -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(FOLDS)).cast("int")


def _with_grams(words: DataFrame) -> DataFrame:
    """A row for each word, `w`, with the buckets of itself, of the pair with its neighbour `v`, and of its end.

    `words` is replaced by these columns; a row without words stays, with a null `w`.
    """
    kept = [c for c in words.columns if c != "words"]
    named = words.select(*kept, F.inline_outer(F.expr("arrays_zip(words, slice(words, 2, size(words)))")).alias("w", "v"))
    return named.select(*kept, "w", *[F.expr(g).alias(f"gram{k}") for k, g in enumerate(_GRAMS)])


def _gram_counts(docs: DataFrame) -> DataFrame:
    """How often each bucket occurs in all rows, `raw`, and in those of each `fold`; one row a bucket keeps what is shuffled small."""
    grams = _with_grams(_words(docs).select("fold", "words")).filter("w is not null")
    return grams.select("fold", F.explode(F.array("gram0", "gram1", "gram2")).alias("gram")).groupBy("gram").agg(
        F.count("*").alias("raw"), *[F.count(F.when(F.col("fold") == k, 1)).alias(f"fold{k}") for k in range(FOLDS)])


def gram_weights(docs: DataFrame) -> DataFrame:
    """One row with log P(gram | trusted) - log P(gram | corpus), with one added to every count.

    `trusted` marks the rows of `docs` that set the tone. Each bucket has FOLDS + 1 values
    in a row: from all trusted documents, then leaving out one fold each.
    """
    found = _gram_counts(docs.select("text", F.when(F.col("trusted"), _fold()).alias("fold")))
    names = ["raw", *[f"fold{k}" for k in range(FOLDS)]]
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("gram"), *[F.lit(0).cast("long").alias(n) for n in names])
    # Written down, which frees the texts shuffled to find the trusted ones.
    counts = written_copy(found.unionByName(every).groupBy("gram").agg(*[F.sum(n).alias(n) for n in names]))
    total = counts.agg(*[F.sum(n).alias(n) for n in names]).first()
    own, size = [F.col(n) for n in names[1:]], sum(total[1:])
    all_good = sum(own[1:], own[0])

    def log_share(count: Column, whole: int) -> Column:
        return F.log((count + 1) / F.lit(float(whole + BUCKETS)))

    models = [log_share(all_good, size), *[log_share(all_good - c, size - n) for c, n in zip(own, total[1:])]]
    rows = counts.select("gram", F.array([m - log_share(F.col("raw"), total.raw) for m in models]).alias("values"))
    listed = rows.agg(F.array_sort(F.collect_list(F.struct("gram", "values"))).alias("all"))
    return reliable_copy(listed.select(F.flatten("all.values").alias("weights")))


def _with_ratios(counted: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace `words` by the mean weight of each row's grams, and by the one without the row's own fold."""
    kept = [c for c in counted.columns if c != "words"]
    # The number tells repeated rows apart.
    grams = _with_grams(counted.withColumns({"row": F.monotonically_increasing_id(), "fold": _fold()}))

    def weight(model: Column) -> Column:
        one, two, three = [F.get(weights.scalar(), (FOLDS + 1) * F.col(f"gram{k}") + model) for k in range(3)]
        return F.when(F.col("w").isNotNull(), one + two + three).otherwise(0.0)

    weighed = grams.select("row", *kept, weight(F.lit(0)).alias("ratio"), weight(F.col("fold") + 1).alias("apart"))
    size = F.greatest(3 * F.col("n_words"), F.lit(1))
    return weighed.groupBy("row", *kept).agg(F.sum("ratio").alias("ratio"), F.sum("apart").alias("apart")).select(
        *kept, (F.col("ratio") / size).alias("ratio"), (F.col("apart") / size).alias("apart"))


def quality_verdicts(docs: DataFrame, trusted: DataFrame, lost_share: float = LOST_SHARE) -> DataFrame:
    """(doc_id, counts, ratio, base_failed, kept) for every row of `docs`.

    `trusted` names, by doc_id, the documents of `docs` that read as all should. A null
    text counts as empty: no words, base_failed, not kept. Repeated rows are judged
    alike; other columns are left out. Time grows with the length of a text, and a
    text must fit a task's memory several times. Without a trusted document of ten
    words to set the cut-off, the counts alone decide.
    """
    docs = docs.select("doc_id", "text")
    known = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    weights = gram_weights(docs.join(known, "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False))))
    text = F.coalesce("text", F.lit(""))
    own = _words(docs)
    own = own.withColumn("windows", F.expr(_WINDOWS)).withColumn("lines", F.expr(_LINES))
    pairs = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    own = own.withColumn("pairs", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), pairs))
    own = own.withColumn("starts", F.expr("""array_sort(transform(filter(pairs,
        (p, k) -> p.h <=> get(pairs, k - 1).h or p.h <=> get(pairs, k + 1).h), p -> p.i))"""))
    own = own.withColumn("n_repeat_words", F.expr("""coalesce(aggregate(transform(starts,
        (s, k) -> least(5, coalesce(get(starts, k + 1), s + 5) - s)), 0L, (a, x) -> a + x), 0L)"""))
    own = own.select(
        "doc_id", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )
    own = written_copy(_with_ratios(own, weights))
    # Only the trusted ones are joined by their scores, so texts need not travel for it.
    cut_off = own.filter("n_words >= 10").join(known, "doc_id", "left_semi").agg(F.percentile("apart", F.lit(lost_share))).first()[0]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    reads_well = F.lit(True) if cut_off is None else F.col("ratio") >= cut_off
    return own.drop("apart").withColumn("base_failed", failed).withColumn("kept", ~failed & reads_well)


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents that people marked as good."""
    return docs.join(labels.filter("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_verdicts(docs, trusted_documents(docs, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")
