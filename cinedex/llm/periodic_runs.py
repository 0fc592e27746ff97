"""Runs: stretches of a document in which the same words repeat back to back.

A run has a smallest period ``q`` (words ``q`` apart are identical), spans at least four periods
and six words, and can't be extended on either side.  Loops of a generator, stuttered lines and
repeated menu blocks are runs.

Runs are found by seeds on diagonals.  A run whose period lies in ``[Q, 2Q)`` matches itself,
moved by its period, over at least ``3Q`` words, so every stretch of ``3Q`` words in it occurs again
exactly one period later.  For ``Q`` = 1, 2, 4, ... all stretches of ``3Q`` words of a document are
indexed, and each one together with its next occurrence is a seed.  Seeds of equal distance lie on
one diagonal; a seed that starts inside what its diagonal already covers only moves the end of
that match.  There are at most as many seeds as words for each ``Q``, and stretches that occur once
are left out from then on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.llm.text_arrays import split_words, text_slices
from cinedex.session import ship_package

#: A run spans at least this many periods, and this many words.
LEAST_PERIODS = 4
LEAST_WORDS = 6

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _numbered(key: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions ``at`` whose key occurs again, by key and position, each with its key's first position.

    The third array tells which positions have another one of their key right before them.
    """
    order = np.argsort(key, kind="stable")
    key, at = key[order], at[order]
    later = np.zeros(len(at), bool)
    later[1:] = key[1:] == key[:-1]
    first = at[~later][np.cumsum(~later) - 1] if len(at) else at
    again = later.copy()
    again[:-1] |= later[1:]
    return at[again], first[again], later[again]


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of several documents: rows of (start, length, period), by start and period.

    ``words`` numbers the words of all documents, equal numbers for equal words; ``first`` holds
    each document's first word and the end of the last document.
    """
    n, sizes = len(words), np.diff(first)
    row, end = np.repeat(np.arange(len(sizes)), sizes), np.repeat(first[1:], sizes)
    # A stretch goes by the position where it first occurs in its document.
    at, number, later = _numbered(row * (int(words.max(initial=0)) + 1) + words, np.arange(n))
    runs, least, size = [], 1, 1
    while len(at):
        stretch = np.arange(n)
        stretch[at] = number
        at.sort()
        longer = 3 if size == 2 else 2 * size
        at = at[at + longer <= end[at]]
        at, number, later = _numbered(stretch[at] * n + stretch[at + longer - size], at)
        size = longer
        if size < 3:
            continue
        seed = np.flatnonzero(later)
        start, lag = at[seed - 1], at[seed] - at[seed - 1]
        near = (lag >= least) & (lag < 2 * least)
        start, lag = start[near], lag[near]
        order = np.lexsort((start, lag))
        start, lag = start[order], lag[order]
        covered = start + size
        fresh = np.ones(len(start), bool)
        fresh[1:] = (lag[1:] != lag[:-1]) | (start[1:] > covered[:-1])
        last = np.append(fresh[1:], True)[:len(fresh)]
        start, period = start[fresh], lag[fresh]
        length = covered[last] - start + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        runs.append(np.stack([start[long], length[long], period[long]], 1))
        least *= 2
    found = np.concatenate(runs) if runs else np.empty((0, 3), np.int64)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(batches):
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            starts, ends, first = split_words(data, offsets)
            length = ends - starts
            byte = np.arange(length.sum()) + np.repeat(starts - (np.cumsum(length) - length), length)
            words = pa.Array.from_buffers(pa.binary(), len(starts), [
                None, pa.py_buffer(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)), pa.py_buffer(data[byte])])
            runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), first)
            start, size, period = runs.T
            repeats = np.zeros(len(starts) + 1, np.int64)
            np.add.at(repeats, start + period, 1)
            np.add.at(repeats, start + size, -1)
            kept = np.flatnonzero(np.cumsum(repeats[:-1]) == 0)
            text = pc.binary_join(pa.ListArray.from_arrays(
                pa.array(np.searchsorted(kept, first), pa.int32()), words.take(pa.array(kept))), b" ")
            of_text = np.searchsorted(start, first)
            own = first[np.searchsorted(first, start, "right") - 1]
            fields = [pa.array(x, pa.int64()) for x in (start - own, size, period)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(offsets) - 1),
                 pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUN))),
                 text.cast(pa.string())], names=["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every document and keep one period of each.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are separated by
    ASCII white space, and case matters.  Returns one row per input row: ``doc_id``, ``runs`` (an
    array of ``start``, ``length`` and ``period``, counted in words from 0, by start and period) and
    ``text``, the words outside repeats joined by one space: a word goes if any run holds it after
    that run's first period.  Null, empty and blank texts have no runs and an empty text.  Every
    document is read whole by the task that holds it; nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _collapsed, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: number of runs, the longest run, and digests of all runs and of the collapsed text.

    The longest run has the greatest length, then the smallest start and period; its columns
    ``start``, ``length``, ``period`` and ``exponent_milli`` (length over period, in thousandths) are
    null without runs.  Equal digests mean equal results, so two deliveries compare without their texts.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    listed = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return (collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("-(1000 * longest.length div longest.period)").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256")))
