"""Link documents whose word sets are nearly alike, with a prefix join.

Sets of three-word shingles stand in one global order, rare ones first. Two sets
with a Jaccard similarity of 0.9 share a tenth of their shingles among the first
fifth of each. Those are counted exactly, and sets of about equal size are grouped
by the rarest ones that others hold too. In each group a set is compared with all
those not yet connected to it at once.

Most links lie within crowds of near copies. A first join over groups with the same
least hash, cut into parts of CROWD_PART sets, connects those; the second join then
needs only groups that hold sets not yet connected.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadwatch.llm.tables import WrittenCopies
from roadwatch.session import reliable_copy

SHINGLE = 3
PERCENT = 90
COUNTERS = 1 << 18
OTHER_ORDER = 0x5DEECE66D1234567
CROWD_PART = 64
GROUP_SHINGLES = 300_000
SLICE_BYTES = 1 << 16
LINK_ROWS = 10_000
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BYTE[[*range(9, 14), 32]] = 0  # between words
_PLACE = 0x9E3779B97F4A7C15
_BACK = pow(_PLACE, -1, 1 << 64)
MARKS = pa.schema([
    ("doc_id", pa.int64()), ("mark", pa.binary()), ("n_shingles", pa.int64()), ("least", pa.list_(pa.int64())),
    ("head", pa.list_(pa.int64())), ("need", pa.int64()), ("step", pa.int64())])


def _powers(base: int, n: int) -> np.ndarray:
    if n > 2 * SLICE_BYTES:
        return np.cumprod(np.full(n, base, np.uint64))
    return _slice_powers(base)[:n]


@cache
def _slice_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(2 * SLICE_BYTES, base, np.uint64))


def _shingle_slice(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Shingles of each text; words are told apart by a hash that takes upper and lower case A-Z alike."""
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    letters = _BYTE[data]
    inside = letters != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        yield from (np.zeros(0, np.int64) for _ in texts)
        return
    # A word's hash weighs its letters by their place in the slice, then takes the word's own place out again.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(letters * _powers(_PLACE, len(data)))])
    words = np.diff(sums[starts], append=sums[-1]) * _powers(_BACK, len(data))[starts]

    def joined(own: np.ndarray, n: int) -> np.ndarray:
        count = len(own) - n + 1
        out = np.full(count, n, np.uint64)
        for k in range(n):
            out = (out ^ own[k : k + count]) * np.uint64(_PLACE)
            out ^= out >> np.uint64(29)
        return out.view(np.int64)

    whole = joined(words, size) if len(words) >= size else None
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])).tolist()
    for low, high in zip([0, *ends], ends):
        if high - low >= size:
            own = np.sort(whole[low : high - size + 1])
            new = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=new[1:])
            yield own[new]
        else:
            yield joined(words[low:high], high - low) if high > low else np.zeros(0, np.int64)


def shingle_sets(texts: Iterable[str | None], size: int) -> Iterator[np.ndarray]:
    """Distinct 64-bit hashes of each text's word shingles, sorted; fewer words than `size` make one."""
    held, length = [], 0
    for text in texts:
        held.append((text or "").encode())
        length += len(held[-1])
        if length >= SLICE_BYTES:
            yield from _shingle_slice(held, size)
            held, length = [], 0
    if held:
        yield from _shingle_slice(held, size)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents hold the shingles of each of COUNTERS slots; it sets the order of shingles."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for rows in batches:
            for g in shingle_sets((t.as_py() for t in rows["text"]), size):
                np.add.at(total, g & (COUNTERS - 1), 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    counts = np.zeros(COUNTERS, np.int64)
    for r in docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r["slot"]] = r["n"]
    return counts


def document_marks(docs: DataFrame, size: int, percent: int, order: Broadcast) -> DataFrame:
    """(doc_id, mark, n_shingles, least, head, need, step) for every row.

    Equal sets have the same mark, near copies mostly one of two least hashes. The
    head holds the rarest shingles: linked sets share `need` of those at least. Their
    steps of size differ by one at most.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for g in shingle_sets((t.as_py() for t in rows["text"]), size):
                shared = -(-percent * len(g) // 100)
                first = len(g) - shared + 1
                # With m more shingles in both heads, linked sets share m + 1 of them at least.
                head = g[np.lexsort((g, order.value[g % COUNTERS]))[: first + len(g) // 10]]
                out.append((
                    hashlib.blake2b(g.tobytes(), digest_size=16).digest(), len(g),
                    [g[0], (g ^ OTHER_ORDER).min()] if len(g) else [], head, shared // 10 + 1,
                    int(math.log(max(1, len(g))) / math.log(100.1 / percent))))
            columns = list(zip(*out)) or [()] * len(MARKS.names[1:])
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], *(pa.array(c, t) for c, t in zip(columns, MARKS.types[1:]))], schema=MARKS)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(build, from_arrow_schema(MARKS))


def connected_sets(sets: list[np.ndarray], known: list[int], percent: int) -> list[int]:
    """The component of each set, as the place of one of its members; sets with the same `known` label are connected.

    A set is compared with those that its component hasn't reached yet, all at once, so
    a crowd of near copies takes hardly more than one comparison each.
    """
    sizes = np.array([len(s) for s in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    labels = np.unique(known, return_inverse=True)[1]
    own = np.zeros(len(values), np.int32)
    component = np.full(len(sets), -1)
    left, held = np.arange(len(sets)), places  # sets not reached yet, and their shingles
    while len(left):
        first, reached = left[0], labels[left] == labels[left[0]]
        waiting: list[int] = []
        while True:
            if reached.any():
                waiting += left[reached].tolist()
                component[left[reached]] = first
                held = held[np.repeat(~reached, sizes[left])]
                left = left[~reached]
            if not waiting or not len(left):
                break
            i = waiting.pop()
            mine = places[starts[i] : starts[i] + sizes[i]]
            own[mine] = 1
            shared = np.add.reduceat(own[held], np.cumsum(sizes[left]) - sizes[left])
            own[mine] = 0
            linked = 100 * shared >= percent * (sizes[left] + sizes[i] - shared)
            reached = np.isin(labels[left], labels[left[linked]]) if linked.any() else linked
    return component.tolist()


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) links to (id, component): the smallest id each one can reach.

    Every round joins each id's larger neighbours, then its smaller ones, to the
    least neighbour, until nothing changes.
    """
    edges = reliable_copy(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a")
        small = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(moved.select("a", F.col("m").alias("b")))
        after = reliable_copy(small.filter("a <> b").distinct())
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after.select(F.col("a").alias("id"), F.col("b").alias("component"))
        edges = after


def _meetings(heads: DataFrame) -> DataFrame:
    """(doc_id, known, meeting): sets that must be compared, about two times GROUP_SHINGLES in a meeting.

    Sets outside a shingle's largest component meet all others, block by block;
    those inside it need not meet each other.
    """
    crowds = heads.groupBy("gram", "known").agg(
        F.sum("n_shingles").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"))
    groups = crowds.groupBy("gram").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "known")).alias("top"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    # Many shingles are shared by just the same documents; one of them is enough.
    groups = groups.filter("n > top.n").groupBy("n", "x", "y").agg(F.min(F.struct("gram", "top")).alias("one")).select(
        "one.gram", F.col("one.top.known").alias("top"), F.ceil(F.col("n") / GROUP_SHINGLES).alias("blocks"),
        F.ceil((F.col("n") - F.col("one.top.n")) / GROUP_SHINGLES).alias("others"))
    places = F.expr("""array_distinct(concat(
        transform(sequence(0L, others - 1), i -> struct(i as i, pmod(xxhash64(doc_id), blocks) as j)),
        if(known = top, array(), transform(sequence(0L, blocks - 1), j -> struct(pmod(xxhash64(doc_id, 1), others) as i, j as j)))))""")
    return heads.join(groups, "gram").select("doc_id", "known", "gram", F.inline(places)).select(
        "doc_id", "known", F.xxhash64("gram", "i", "j").alias("meeting"))


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The rows of each meeting, which may go on from one batch to the next."""
    held: list[pa.RecordBatch] = []
    for rows in batches:
        meeting = rows["meeting"].to_numpy()
        edges = np.flatnonzero(np.r_[True, meeting[1:] != meeting[:-1], True]) if len(meeting) else []
        for low, high in zip(edges[:-1], edges[1:]):
            if held and held[0]["meeting"][0].as_py() != meeting[low]:
                yield held
                held = []
            held.append(rows.slice(low, high - low))
    if held:
        yield held


def _links(meetings: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): each set that has a link within a meeting, and one set of its component there.

    Meetings stream through a task one after another; one holds few sets or, of very
    long texts, a single pair.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a: list[int] = []
        b: list[int] = []
        for group in _met(batches):
            known = {i: k for part in group for i, k in zip(part["doc_id"].to_pylist(), part["known"].to_pylist())}
            own = {i: t for part in group for i, t in zip(part["doc_id"].to_pylist(), part["text"])}
            if len(known) < 2:
                continue
            ids = list(known)
            sets = list(shingle_sets((own[i].as_py() for i in ids), size))
            for i, r in zip(ids, connected_sets(sets, list(known.values()), percent)):
                if i != ids[r]:
                    a.append(i), b.append(ids[r])
            if len(a) >= LINK_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    # Merged at any size: what moves then grows with the input, and no task holds a table whole.
    return texts.join(meetings.hint("merge"), "doc_id").select("meeting", "doc_id", "known", "text").repartition("meeting").sortWithinPartitions(
        "meeting").mapInArrow(join, "a long, b long")


def similar_documents(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row.

    Texts without words have no shingles and stand alone. Equal sets are one
    member of the join, so exact copies cost nothing there. Rows that share a
    doc_id share a component.
    """
    copies = WrittenCopies(docs.sparkSession)
    order = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, size))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    members = copies.write("members", document_marks(docs, size, percent, order))
    classes = copies.write("classes", members.filter("n_shingles > 0 and doc_id is not null").groupBy("mark").agg(
        F.min(F.struct("doc_id", "n_shingles", "least", "head", "need", "step")).alias("one")).select("mark", "one.*"))

    least = classes.select("doc_id", "n_shingles", F.explode("least").alias("gram"))
    crowds = least.groupBy("gram").agg(F.count("*").alias("n"), F.greatest(
        F.ceil(F.count("*") / CROWD_PART), F.ceil(F.sum("n_shingles") / GROUP_SHINGLES)).alias("parts")).filter("n > 1")
    parts = copies.write("parts", least.join(crowds, "gram").select("doc_id", F.col("doc_id").alias("known"), F.xxhash64(
        "gram", F.pmod(F.xxhash64("doc_id", "gram"), "parts")).alias("meeting")))
    near = copies.write("near", _links(parts, texts, size, percent))
    known = connected_components(near)

    heads = classes.select("doc_id", F.explode("head").alias("gram"))
    shared = copies.write("shared", heads.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1"))
    # Of the `need` shingles that linked sets share in their heads, the rarest has need - 1 more common ones behind it in both.
    places = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.desc("gram"))
    rare = heads.join(shared.hint("shuffle_hash"), "gram").withColumn("place", F.row_number().over(places)).join(
        classes.select("doc_id", "n_shingles", "need", "step"), "doc_id").filter("place >= need").join(
        known.select(F.col("id").alias("doc_id"), F.col("component").alias("known")), "doc_id", "left")
    # Linked sets differ by one step of size at most, so they meet in one of two.
    sized = copies.write("sized", rare.select(
        "doc_id", "n_shingles", F.coalesce("known", "doc_id").alias("known"), "gram", F.explode(F.array("step", F.col("step") + 1)).alias("step")).select(
        "doc_id", "n_shingles", "known", F.xxhash64("gram", "step").alias("gram")))
    copies.remove("shared")
    meetings = copies.write("meetings", _meetings(sized))
    copies.remove("sized")
    links = copies.write("links", _links(meetings, texts, size, percent))
    found = connected_components(links.union(known.select(F.col("id").alias("a"), F.col("component").alias("b"))))
    named = classes.join(found, F.col("doc_id") == F.col("id"), "left").select(
        "mark", F.coalesce("component", "doc_id").alias("component_id"))
    return members.join(named, "mark", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest doc_id of its group."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
