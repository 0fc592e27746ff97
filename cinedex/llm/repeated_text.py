"""Remove long passages that an earlier document already has, byte for byte.

Documents arrive in batches of ascending ids.  Each batch gets a sorted array of its suffixes,
which is scanned against an index of the batches before it and then joins that index.  The index
is a family of sorted levels: a new array is a level of its own, and levels of equal size merge,
so there are only logarithmically many and each entry is merged as often.  Suffixes are spread
over tasks by the top bits of their fingerprints; every task keeps the levels of its own range.

Two things keep the arrays small:

* Suffixes are sorted by fingerprints of fixed length instead of alphabetically.
* All strings of ``min_bytes`` bytes whose smallest 20-byte fingerprint (their anchor) is the same
  occurrence form a run, and the array first holds runs: anchor and content.  Only where one
  anchor occurs in different runs are the single strings of those runs looked up.

A text leaves its batch once per step and is never gathered; answers come back as bits in the
order of the question.  Fingerprints have 64 bits.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm.steps import stored
from cinedex.llm.text_arrays import byte_sums, mix, text_slices
from cinedex.session import read_table, ship_package

MIN_BYTES = 50
_ANCHOR_BYTES = 20
#: Text in a batch, and the most ranges of fingerprints.
BATCH_BYTES = 16 << 20
_MOST_RANGES = 1 << 16


class Levels:
    """Sorted arrays of fingerprints whose sizes at least double from one to the next."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for level in self.levels:
            found |= level[np.minimum(np.searchsorted(level, keys), len(level) - 1)] == keys
        return found

    def add(self, keys: np.ndarray) -> None:
        while self.levels and len(self.levels[-1]) < 2 * len(keys):
            keys = np.union1d(self.levels.pop(), keys)
        if len(keys):
            self.levels.append(keys)


class _Slice:
    """Runs of a slice of texts, and fingerprints of any of its byte strings."""

    def __init__(self, data, offsets, min_bytes):
        self.data, self.offsets, self.min_bytes = data, offsets, min_bytes
        self.start = self.stop = self.row = np.empty(0, np.int64)
        self.key = np.empty(0, np.uint64)
        last = offsets[1:] - min_bytes + 1
        filled = np.flatnonzero(last > offsets[:-1])
        if not len(filled):
            return
        self.sums, self.down = byte_sums(data)
        width = min_bytes - _ANCHOR_BYTES + 1
        anchor = self.prints(np.arange(len(data) - _ANCHOR_BYTES + 1), _ANCHOR_BYTES)
        reach = 1
        while reach < width:
            step = min(reach, width - reach)
            anchor = np.minimum(anchor[:-step], anchor[step:])
            reach += step
        edges = np.zeros(len(data) + 1, np.int8)
        edges[offsets[:-1][filled]] += 1
        edges[last[filled]] -= 1
        new = np.cumsum(edges[:len(anchor)], dtype=np.int8).astype(bool)
        new[1:] &= (anchor[1:] != anchor[:-1]) | (edges[1:len(anchor)] != 0)
        new[offsets[:-1][filled]] = True
        self.start = np.flatnonzero(new)
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        self.stop = np.minimum(np.append(self.start[1:], len(data)), last[self.row])
        content = self.prints(self.start, self.stop - self.start + min_bytes - 1)
        high = np.uint64(0xFFFFFFFF00000000)
        self.key = (mix(anchor[self.start]) & high) | (content >> np.uint64(32))

    def prints(self, start, length):
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start] + np.asarray(length).astype(np.uint64))

    def strings(self, runs):
        """Start and run of every ``min_bytes`` string of the chosen runs."""
        each = self.stop[runs] - self.start[runs]
        run = np.repeat(runs, each)
        return np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + self.start[run], run


def _first_rows(keys: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest rank of each, and each input's place among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, place, ranks)
    return distinct, least, place


class _Batch:
    """All slices of a batch, with its sorted run array."""

    def __init__(self, table: pa.Table, min_bytes: int):
        ids = table["doc_id"].to_numpy()
        self.table, rank, self.slices, self.ranks = table, np.unique(ids, return_inverse=True)[1], [], []
        done = 0
        for chunk in table["text"].chunks:
            for row, offsets, data in text_slices(chunk, 2 << 20):
                self.slices.append(_Slice(data, offsets, min_bytes))
                self.ranks.append(rank[done + row:done + row + len(offsets) - 1])
            done += len(chunk)
        keys = [s.key for s in self.slices] or [np.empty(0, np.uint64)]
        self.run_ranks = [r[s.row] for s, r in zip(self.slices, self.ranks)]
        self.keys, least, place = _first_rows(np.concatenate(keys), np.concatenate(self.run_ranks or [np.empty(0, np.int64)]))
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        self.places, self.repeats = np.split(place, cuts), []
        for p, r in zip(self.places, self.run_ranks):
            self.repeats.append(least[p] < r)

    def open_strings(self, earlier: np.ndarray, mixed: np.ndarray):
        """Strings of the runs that neither settle as a whole nor stand alone: per slice (start, run), and their array."""
        found = []
        for s, p, again in zip(self.slices, self.places, self.repeats):
            found.append(s.strings(np.flatnonzero(mixed[p] & ~earlier[p] & ~again)) if len(p) else (p, p))
        prints = [s.prints(start, s.min_bytes) if len(start) else np.empty(0, np.uint64) for s, (start, _) in zip(self.slices, found)]
        ranks = [r[run] for r, (_, run) in zip(self.run_ranks, found)]
        if not prints:
            return found, (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)), ranks
        return found, _first_rows(np.concatenate(prints), np.concatenate(ranks)), ranks


def _question(batch: int, keys: np.ndarray, ranges: int) -> pa.Table:
    """The sorted keys of a batch, one row for each range of fingerprints."""
    shift = np.uint64(64 - (ranges.bit_length() - 1))
    bounds = (np.searchsorted(keys, np.arange(1, ranges, dtype=np.uint64) << shift) if ranges > 1 else np.empty(0, np.int64))
    bounds = np.concatenate([[0], bounds, [len(keys)]]).astype(np.int64)
    used = np.flatnonzero(np.diff(bounds))
    return pa.table({"batch": pa.array(np.full(len(used), batch, np.int64)), "part": pa.array(used, pa.int64()),
                     "keys": pa.array([keys[bounds[i]:bounds[i + 1]].tobytes() for i in used], pa.binary())})


def _answers(table: pa.Table) -> pa.Table:
    """Scan each batch's array against the levels of the batches before it.

    Two bits a key: an earlier batch has it; its upper half occurs with several lower halves.
    """
    levels, rows = Levels(), []
    table = table.sort_by("batch")
    arrays = [np.frombuffer(k.as_buffer(), np.uint64) for k in table["keys"]]
    for keys in arrays:
        rows.append(levels.holds(keys))
        levels.add(keys[~rows[-1]])
    everything = np.sort(np.concatenate(levels.levels))
    upper = everything >> np.uint64(32)
    several = np.unique(upper[1:][upper[1:] == upper[:-1]])
    out = []
    for keys, earlier in zip(arrays, rows):
        own = keys >> np.uint64(32)
        mixed = (several[np.minimum(np.searchsorted(several, own), len(several) - 1)] == own if len(several)
                 else np.zeros(len(own), bool))
        out.append(np.packbits(np.concatenate([earlier, mixed])).tobytes())
    return pa.table({"batch": table["batch"], "part": table["part"],
                     "n": pa.array([len(k) for k in arrays], pa.int64()), "bits": pa.array(out, pa.binary())})


def _read_answers(table: pa.Table, step: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    table = table.filter(pa.compute.equal(table["step"], step)).sort_by("part")
    earlier, mixed = [np.zeros(0, bool)], [np.zeros(0, bool)]
    for size, bits in zip(table["n"].to_pylist(), table["bits"]):
        own = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=2 * size).astype(bool)
        earlier.append(own[:size])
        mixed.append(own[size:])
    assert sum(map(len, earlier)) == n, "a batch changed between two steps"
    return np.concatenate(earlier), np.concatenate(mixed)


def _covered(batch: _Batch, answers: pa.Table) -> pa.Table:
    earlier, mixed = _read_answers(answers, 1, len(batch.keys))
    found, (strings, least, place), ranks = batch.open_strings(earlier, mixed)
    before, _ = _read_answers(answers, 2, len(strings))
    columns, at = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": []}, 0
    for s, p, again, (start, _), rank in zip(batch.slices, batch.places, batch.repeats, found, ranks):
        edges = np.zeros(len(s.data) + 1, np.int32)
        whole = np.flatnonzero(earlier[p] | again)
        np.add.at(edges, s.start[whole], 1)
        np.add.at(edges, s.stop[whole] + s.min_bytes - 1, -1)
        own = place[at:at + len(start)]
        at += len(start)
        single = start[before[own] | (least[own] < rank)]
        np.add.at(edges, single, 1)
        np.add.at(edges, single + s.min_bytes, -1)
        gone = np.cumsum(edges[:-1]) > 0
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        heads = s.offsets[:-1][s.offsets[:-1] < s.offsets[1:]]
        first[heads] = gone[heads]
        removed, spans = (np.concatenate([[0], np.cumsum(x)])[s.offsets] for x in (gone, first))
        columns["n_bytes"].append(np.diff(s.offsets))
        columns["n_removed"].append(np.diff(removed))
        columns["n_spans"].append(np.diff(spans))
        columns["kept_sha256"] += [hashlib.sha256(s.data[a:b][~gone[a:b]] if r else s.data[a:b]).hexdigest()
                                   for a, b, r in zip(s.offsets[:-1].tolist(), s.offsets[1:].tolist(), np.diff(removed).tolist())]
    numbers = {k: pa.array(np.concatenate(v)) for k, v in columns.items() if k != "kept_sha256"}
    return pa.table({"doc_id": batch.table["doc_id"], **numbers, "kept_sha256": pa.array(columns["kept_sha256"], pa.string())})


def remove_repeated_text(docs: DataFrame, min_bytes: int = MIN_BYTES, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Which bytes of every document repeat text of documents with smaller ids.

    A byte goes if it lies in a string of ``min_bytes`` UTF-8 bytes that also occurs in a document
    with a smaller ``doc_id``.  ``docs`` needs ``doc_id`` and ``text``.  Returns, once per input row,
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` of the
    bytes that stay.  Null texts are empty.  Rows with equal ids don't count as earlier than each
    other; null ids come last, and are returned as null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    last = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(last)).alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = max(1, -(-size // batch_bytes))
    bounds = [] if batches == 1 else sorted(set(texts.agg(F.percentile_approx(
        "doc_id", [i / batches for i in range(1, batches)], 100 * batches)).first()[0] or []))
    number = F.size(F.filter(F.lit(bounds), lambda b: b < F.col("doc_id"))).cast("bigint") if bounds else F.lit(0).cast("bigint")
    grouped = texts.withColumn("batch", number).groupBy("batch")
    ranges = min(_MOST_RANGES, 1 << (batches - 1).bit_length())
    question, answer = "batch bigint, part bigint, keys binary", "batch bigint, part bigint, n bigint, bits binary"

    def ask_runs(key, table):
        return _question(key[0].as_py(), _Batch(table, min_bytes).keys, ranges)

    def ask_strings(key, table, answers):
        batch = _Batch(table, min_bytes)
        _, (strings, _, _), _ = batch.open_strings(*_read_answers(answers, 1, len(batch.keys)))
        return _question(key[0].as_py(), strings, ranges)

    def finish(key, table, answers):
        return _covered(_Batch(table, min_bytes), answers)

    runs = stored(grouped.applyInArrow(ask_runs, question).groupBy("part").applyInArrow(_answers, answer)
                  .withColumn("step", F.lit(1)), "run-answers")
    strings = stored(grouped.cogroup(runs.groupBy("batch")).applyInArrow(ask_strings, question)
                     .groupBy("part").applyInArrow(_answers, answer).withColumn("step", F.lit(2)), "string-answers")
    return grouped.cogroup(runs.union(strings).groupBy("batch")).applyInArrow(
        finish, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ).withColumn("doc_id", F.when(F.col("doc_id") != last, F.col("doc_id")))


def repeated_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return remove_repeated_text(read_table(spark, tables_dir, "documents"))
