"""Runs against a check of every stretch and period, on small made-up texts."""

import random
import re

import numpy as np

from cinedex.llm.periodic_runs import collapse_runs, find_runs, run_report


def all_runs(words):
    """Every maximal stretch with smallest period q, by trying all periods at all places."""
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size = j - i + q
            if size >= max(6, 4 * q) and not any(
                    all(words[k] == words[k + p] for k in range(i, i + size - p)) for p in range(1, q)):
                found.add((i, size, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = []
    while len(words) < rng.randint(0, 120):
        block = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.choice((1, 1, 2, 3, 5, 8, 13)))]
        words += (block * rng.randint(1, 7))[:rng.randint(1, 90)]
    return words


def test_runs_match_all_periods():
    rng = random.Random(3)
    texts = [made_up_words(rng) for _ in range(400)]
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    runs = find_runs(np.array([ord(w) for t in texts for w in t], np.int64), first)
    for a, b, text in zip(first[:-1], first[1:], texts):
        assert [(s - a, n, q) for s, n, q in runs.tolist() if a <= s < b] == all_runs(text)


def test_collapsed_text(spark):
    rng = random.Random(4)
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, "x " * 9), (4, "so on so on"), (4, "One one " * 3), (5, "é\n" * 6 + "é"),
            *((i, rng.choice(("", " ")) + "  ".join(made_up_words(rng))) for i in range(6, 60))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int").repartition(3)
    found = [(r["doc_id"], [tuple(run) for run in r["runs"]], r["text"]) for r in collapse_runs(docs).collect()]
    expected = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        expected.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c"), (2, None), (3, "no loop here")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 6, 8, 2, 4000)
    assert tuple(rows[2])[1:6] == tuple(rows[3])[1:6] == (0, None, None, None, None)
    assert rows[2]["runs_sha256"] == rows[2]["collapsed_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert run_report(docs.where("doc_id > 9")).count() == 0
