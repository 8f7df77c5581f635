"""Raw feed files read as text, one row per line with its file and line number.

Spark's text source splits large files into byte ranges and does not number
lines. Line numbers are rebuilt without reading a file in one task:

* every row carries its file, the byte offset of its split
  (``_metadata.file_block_start``) and ``monotonically_increasing_id``, which
  is consecutive within a split;
* a small table with one row per split gives each split's first id, its line
  count and the lines of the earlier splits of the same file;
* a join adds them back, so ``line_no = lines before the split + position in it``.

The Hadoop line reader drops a UTF-8 byte-order mark at the very start of a
file. Whether one was there is recovered exactly from the byte count: a file's
size exceeds the bytes of its lines and line feeds by the three bytes of the
mark (two if the last line has no line feed), and the mark is put back on
line 1. Lines are split at line feeds only; one final carriage return may be
removed from each line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BOM = "\ufeff"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def relative_name(spark: SparkSession, root: str, path: str) -> Column:
    """The column ``path``, a file path as Spark reports it, relative to ``root``.

    Spark reports paths percent-encoded; the result is the plain name.
    """
    p, fs = hadoop_path(spark, root)
    start = len(fs.makeQualified(p).toString().rstrip("/")) + 2
    # A plus sign stands for itself in a path, but for a space in what url_decode reads.
    plain = F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))
    return F.substring(plain, start, 2**31 - 1)


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


# What the text source tells about a line, in batch and in a stream.
RAW_COLUMNS = (
    "_metadata.file_path AS _path", "_metadata.file_block_start AS _block", "_metadata.file_size AS _size", "value"
)


def read_feed_lines(spark: SparkSession, root: str, strip_cr: bool = True) -> DataFrame:
    """Every line of every feed file under ``root``: feed_file (path relative
    to ``root``), line_no (from 1) and value. Empty lines are kept.

    With ``strip_cr`` one final carriage return is removed, as text readers
    do for CRLF files; without it the line is kept byte for byte, as a strict
    parser of the feed format sees it.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    return number_lines(spark, root, reader.text(root).selectExpr(*RAW_COLUMNS), strip_cr)


def number_lines(spark: SparkSession, root: str, raw: DataFrame, strip_cr: bool) -> DataFrame:
    """Lines as described above, from RAW_COLUMNS of whole files under ``root``."""
    raw = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = raw.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.octet_length("value") + 1).alias("_bytes"),
        F.max("_size").alias("_size"),
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_path")
    splits = splits.select(
        "_path",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"),
        ((F.max("_size").over(whole) - F.sum("_bytes").over(whole)) >= 2).alias("_bom"),
    )
    lines = raw.join(splits, ["_path", "_block"], "inner")
    line_no = (F.col("_base") + F.col("_id") - F.col("_first") + 1).cast("int")
    value = F.regexp_replace(F.col("value"), "\r\\z", "") if strip_cr else F.col("value")
    value = F.when((line_no == 1) & F.col("_bom"), F.concat(F.lit(BOM), value)).otherwise(value)
    return lines.select(
        relative_name(spark, root, "_path").alias("feed_file"),
        line_no.alias("line_no"),
        value.alias("value"),
    )
