"""Find lines that repeat an earlier line, up to a few edits.

Two lines within ``k`` edits of each other share one of ``k + 1`` equal-length segments, almost in
place.  A line publishes its own segments and, for every length it could match, the substrings
where the other line's segments can lie.  Lines that share a key are verified with a bit-parallel
edit distance on a band of ``2 k + 1`` diagonals.  Equal lines are one line from the start.

Short lines may differ by one edit only.  Their segments would be too common, so they publish
themselves and what is left of them without one byte: lines one edit apart share one of these.

A line is dropped only if it is alike to an earlier line that stays, so a row of numbered lines
does not collapse into its first one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cinedex.llm.components import with_company
from cinedex.llm.steps import stored
from cinedex.llm.text_arrays import byte_sums, mix, text_slices
from cinedex.session import read_table, ship_package

MOST_EDITS = 2
#: Bytes in the shortest segment; lines of fewer bytes only match equal lines.
SHORTEST_SEGMENT = 8
#: Earliest lines of a key that the others are compared with in the first pass.
LEADERS = 16
#: Classes of bytes that a line's profile counts.
_CLASSES = 24


def allowed_edits(length: int, most: int) -> int:
    """Edits that the shorter of two lines allows, if it has at least ``SHORTEST_SEGMENT`` bytes."""
    return min(most, max(1, length // SHORTEST_SEGMENT - 1))


class _Lines:
    """The non-blank lines of a slice of texts, without surrounding spaces."""

    def __init__(self, data, offsets):
        self.data = data
        breaks = np.flatnonzero(data == 10)
        starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
        starts = starts[starts < len(data)]
        row = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(np.append(starts[1:], len(data)), offsets[row + 1])
        number = np.arange(len(starts)) - np.searchsorted(starts, offsets[row])
        blank = np.isin(data, (9, 10, 11, 12, 13, 32))
        ink = np.concatenate([[0], np.cumsum(~blank)])
        full = ink[ends] > ink[starts]
        starts, ends, self.row, self.number = starts[full], ends[full], row[full], number[full]
        marks = np.flatnonzero(~blank)
        self.start, self.end = marks[ink[starts]], marks[ink[ends] - 1] + 1
        self.sums, self.down = byte_sums(data)
        self.id = self.prints(self.start, self.end - self.start)

    def prints(self, start, length):
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start] + length.astype(np.uint64))

    def keys(self, own, edits):
        """(key, line) for the lines ``own``: every pair within ``edits`` edits shares a key."""
        start, length = self.start[own], self.end[own] - self.start[own]
        keys, lines = [], []
        for shorter in range(edits + 1):
            other = length - shorter
            for i in range(edits + 1):
                size = other // (edits + 1) + (i >= edits + 1 - other % (edits + 1))
                at = i * (other // (edits + 1)) + np.maximum(0, i - (edits + 1 - other % (edits + 1)))
                # Edits left of a segment shift it by that many bytes at most; so do edits to its right.
                low, high = max(-i, shorter - (edits - i)), min(i, shorter + (edits - i))
                for shift in range(low, high + 1):
                    fits = (at + shift >= 0) & (at + shift + size <= length)
                    seen = self.prints((start + at + shift)[fits], size[fits])
                    keys.append(mix(seen + (other[fits] * (edits + 1) + i).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
                    lines.append(own[fits])
        return np.concatenate(keys), np.concatenate(lines)

    def shortened(self, own):
        """(key, line) for the lines ``own``: every pair within one edit shares a key."""
        start, length = self.start[own], self.end[own] - self.start[own]
        line = np.repeat(np.arange(len(own)), length)
        at = start[line] + np.arange(len(line)) - np.repeat(np.cumsum(length) - length, length)
        first, end = start[line], self.end[own][line]
        left = (self.sums[at] - self.sums[first]) * self.down[first] + (self.sums[end] - self.sums[at + 1]) * self.down[first + 1]
        return np.concatenate([self.id[own], mix(left + (length[line] - 1).astype(np.uint64))]), np.concatenate([own, own[line]])

    def all_keys(self, own, edits):
        """(key, line) for the lines ``own``: every pair within its allowed edits shares a key."""
        length, fewest = self.end[own] - self.start[own], min(2, edits)
        found = [self.shortened(own[length <= SHORTEST_SEGMENT * (fewest + 1)])] if edits else []
        for k in range(fewest, edits + 1):
            low = SHORTEST_SEGMENT * (k + 1)
            # The longer line of a pair may exceed the lengths that allow k edits by k bytes.
            fits = (length >= low) & ((length < low + SHORTEST_SEGMENT + k) | (k == edits))
            found.append(self.keys(own[fits], k))
        return tuple(np.concatenate(x) for x in zip(*found))


def _occurrences(batches):
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            lines = _Lines(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row + lines.row)), pa.array(lines.number), pa.array(lines.id.view(np.int64))],
                names=["doc_id", "line_no", "line_id"])


def _new_lines(lines, done, shortest):
    """Lines long enough to match others that this task hasn't met, each once."""
    _, first = np.unique(lines.id, return_index=True)
    first = first[(lines.end - lines.start)[first] >= shortest]
    return np.array([i for i, h in zip(first.tolist(), lines.id[first].tolist()) if not (h in done or done.add(h))], np.int64)


def _published(edits):
    def run(batches):
        done = set()
        for batch in batches:
            for _, offsets, data in text_slices(batch.column(1)):
                lines = _Lines(data, offsets)
                keys, own = lines.all_keys(_new_lines(lines, done, SHORTEST_SEGMENT), edits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(lines.id[own].view(np.int64)),
                     pa.array((lines.end - lines.start)[own].astype(np.int32))], names=["key", "node", "n"])
    return run


def _texts(batches):
    done = set()
    for batch in batches:
        for _, offsets, data in text_slices(batch.column(1)):
            lines = _Lines(data, offsets)
            own = _new_lines(lines, done, SHORTEST_SEGMENT)
            texts = [data[a:b].tobytes() for a, b in zip(lines.start[own].tolist(), lines.end[own].tolist())]
            profiles = [np.bincount(np.frombuffer(t, np.uint8) % _CLASSES, minlength=_CLASSES) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines.id[own].view(np.int64)), pa.array(texts, pa.binary()), pa.array(profiles, pa.list_(pa.int32()))],
                names=["node", "line", "profile"])


def within_edits(a: bytes, b: bytes, most: int) -> bool:
    """Whether ``a`` becomes ``b`` with at most ``most`` inserted, deleted or replaced bytes.

    Bit ``d`` of a state says that the diagonal ``d - most`` reaches the current byte with at most
    that many edits; one step moves the whole band.
    """
    if abs(len(a) - len(b)) > most:
        return False
    low, high = 0, min(len(a), len(b))
    while low < high:  # what both start with needs no edits
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    a, b = a[low:], b[low:]
    full = (1 << (2 * most + 1)) - 1

    def spread(states):  # bytes of b may be skipped at one edit each
        for e in range(1, most + 1):
            states[e] |= (states[e - 1] << 1) & full
        return states

    states = spread([1 << most] * (most + 1))
    for i in range(len(a)):
        same = 0
        for d in range(2 * most + 1):
            j = i + d - most
            if 0 <= j < len(b) and a[i] == b[j]:
                same |= 1 << d
        after = [states[0] & same]
        for e in range(1, most + 1):  # match, replace, or drop a byte of a
            after.append((states[e] & same) | states[e - 1] | (states[e - 1] >> 1))
        states = spread(after)
        if not states[most]:
            return False
    return bool(states[most] >> (len(b) - len(a) + most) & 1)


def _verified(edits):
    def run(batches):
        for batch in batches:
            a, b, x, y = (c.to_pylist() for c in batch.columns)
            keep = [within_edits(p, q, allowed_edits(min(len(p), len(q)), edits)) for p, q in zip(x, y)]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, k in zip(c, keep) if k], pa.int64()) for c in (a, b)], names=["a", "b"])
    return run


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Write ``df`` and tell its number of rows."""
    seen = Observation()
    df = stored(df.observe(seen, F.count(F.lit(1)).alias("rows")), name)
    return df, seen.get["rows"]


def _follow_earlier(links: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Lines that leave as (node, head), and the links between lines that can't be settled yet.

    ``links`` leads from an earlier line ``a`` to an alike later line ``b``; ``known`` says that all earlier
    lines alike to ``a`` are linked to it.  Such a line stays if none of them is left, and takes its later
    neighbours with it; this repeats on the links that are left.
    """
    gone = None
    while True:
        later = links.select(F.col("b").alias("a")).distinct()
        taken, rows = _counted(links.where("known").join(later, "a", "left_anti")
                               .groupBy(F.col("b").alias("node")).agg(F.min("a").alias("head")), "taken-lines")
        if not rows:
            return gone, links
        gone = taken if gone is None else gone.union(taken)
        left = taken.select(F.col("node").alias("b"))
        links = stored(links.join(left, "b", "left_anti").join(left.withColumnRenamed("b", "a"), "a", "left_anti")
                       .select("a", "b", "known"), "open-links")


def _heads(shared: DataFrame, close: str, similar) -> DataFrame:
    """(node, head): lines that leave, each with an alike earlier line that stays.

    ``shared`` has ``key``, ``node``, its profile ``n`` and its first ``place``.  Each pass compares the lines of a key
    with the earliest few of them.  Only lines behind these in a very common key wait for the next
    pass, which compares twice as many and leaves out all lines that are settled.
    """
    heads, leaders = None, LEADERS
    while True:
        ranked = stored(shared.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy("place"))), "ranked-lines")
        first = ranked.where(F.col("rank") <= leaders).select(
            "key", F.col("node").alias("a"), F.col("n").alias("m"), F.col("rank").alias("before"))
        pairs = (ranked.join(first, "key").where("before < rank").where(close)
                 .select("a", F.col("node").alias("b")).distinct())
        waiting, rows = _counted(ranked.where(F.col("rank") > leaders).select("node").distinct(), "waiting-lines")
        links = stored(similar(pairs), "line-links").join(
            waiting.select(F.col("node").alias("a"), F.lit(True).alias("waits")), "a", "left").select("a", "b", F.isnull("waits").alias("known"))
        gone, links = _follow_earlier(links)
        if gone is not None:
            heads = gone if heads is None else heads.union(gone)
        if not rows:
            return shared.select("node", F.col("node").alias("head")).limit(0) if heads is None else heads
        waiting = waiting.union(links.select("b")).distinct()
        if gone is not None:
            waiting = waiting.join(gone, "node", "left_anti")
        shared = stored(with_company(shared.join(waiting, "node", "left_semi"), "node"), "line-keys")
        leaders *= 2


def repeated_lines(docs: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """Lines that repeat a line of an earlier document or an earlier line of their own.

    Lines are alike if they are equal or within ``edits`` byte edits; the shorter line allows one edit
    from 8 bytes, two from 24 and one more for every 8 bytes beyond, and must be equal below 8.  In
    order of their first places, a line stays unless it is alike to one that stays already.
    Surrounding white space doesn't count and blank lines are ignored, so null and empty texts have
    no lines.  Returns one row per line to drop: ``doc_id``, ``line_no`` (from 0) and the ``first_doc_id``
    and ``first_line_no`` of an alike line that stays.  Null ids come last.  Rows that repeat a ``doc_id``
    and text keep one row's lines.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    lines = stored(texts.mapInArrow(_occurrences, "doc_id bigint, line_no bigint, line_id bigint"), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "line_no")
    shared = stored(with_company(texts.mapInArrow(_published(edits), "key bigint, node bigint, n int"), "node"), "shared-segments")
    members = shared.select("node").distinct()
    held = stored(texts.mapInArrow(_texts, "node bigint, line binary, profile array<int>").join(members, "node", "left_semi")
                  .dropDuplicates(["node"]), "line-texts")

    def similar(pairs):
        x = held.select(F.col("node").alias("a"), F.col("line").alias("x"))
        y = held.select(F.col("node").alias("b"), F.col("line").alias("y"))
        return (pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y")
                .mapInArrow(_verified(edits), "a bigint, b bigint"))

    # An edit changes at most two of a profile's counts, by one each.
    most = F.expr(f"least({edits}, greatest(1, length(line) div {SHORTEST_SEGMENT} - 1))")
    # Lines with equal places come from repeated rows; the line itself then tells them apart.
    places = (lines.withColumnRenamed("line_id", "node").join(members, "node", "left_semi")
              .groupBy("node").agg(F.min(place).alias("place")).select("node", F.struct("place", "node").alias("place")))
    profiles = held.select("node", F.struct("profile", most.alias("most")).alias("n")).join(places, "node")
    alike = "aggregate(zip_with(n.profile, m.profile, (x, y) -> abs(x - y)), 0, (s, d) -> s + d) <= 2 * least(n.most, m.most)"
    shared = stored(shared.select("key", "node").distinct().join(profiles, "node").select("key", "node", "n", "place"), "line-keys")
    heads = _heads(shared, alike, similar)
    lines = (lines.join(heads, lines["line_id"] == heads["node"], "left")
             .select("doc_id", "line_no", F.coalesce("head", "line_id").alias("line_class")))
    first = lines.groupBy("line_class").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return (lines.join(first, "line_class").where(place > F.col("first"))
            .select("doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no")))


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines to drop from all documents."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))
