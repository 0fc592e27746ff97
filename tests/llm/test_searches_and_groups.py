"""Keyword search and near-duplicate groups against plain versions, on small made-up texts."""

import collections
import math
import random
import re

import numpy as np
import pytest

from cinedex.llm import chosen_paths, ranked_search
from cinedex.llm.components import connected_components

ASCII_LOWER = {65 + i: 97 + i for i in range(26)}


def found_in(df):
    return sorted(tuple(r) for r in df.collect())


def smallest_reachable(links):
    least = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("kind", ["chain", "hub", "random"])
def test_components_reach_the_smallest_id(spark, kind):
    rng = random.Random(kind)
    ids = rng.sample(range(-1000, 1 << 60), 300)
    links = {"chain": list(zip(ids, ids[1:])), "hub": [(ids[0], i) for i in ids[1:]] + [(ids[5], ids[0])],
             "random": [(rng.choice(ids), rng.choice(ids)) for _ in range(250)]}[kind]
    table = spark.createDataFrame([*links, (None, ids[0]), (ids[1], ids[1])], "a long, b long").repartition(7)
    found = {r["node"]: r["component"] for r in connected_components(table).collect()}
    assert found == {i: low for i, low in smallest_reachable(links).items() if i != low}


def test_no_links_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# ---- near duplicates -----------------------------------------------------------------

def word_pairs(text):
    words = [w.translate(ASCII_LOWER) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(map(tuple, [words] if words else []))


def plain_groups(rows, percent=80):
    sets = [(i, word_pairs(t)) for i, t in rows]
    links = [(i, j) for n, (i, s) in enumerate(sets) for j, u in sets[:n]
             if i is not None and j is not None and s and u and 100 * len(s & u) >= percent * len(s | u)]
    least = smallest_reachable(links)
    return sorted(((i, len(s), least.get(i, i), i is None or least.get(i, i) == i) for i, s in sets), key=str)


def edited(rng, words, share):
    return [rng.choice("pqrstuvw") * 3 if rng.random() < share else w for w in words]


def test_groups_match_all_pairs(spark, monkeypatch):
    # Places count as large early on, so that sets travel over several levels.
    monkeypatch.setattr(chosen_paths, "SMALL_NODE", 3)
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one "), (6, "one two"), (None, "one two"), (1 << 60, "ONE  two")]
    vocabulary = [f"w{i}" for i in range(400)]
    for size in (2, 3, 70):
        original = [rng.choice(vocabulary) for _ in range(80)]
        rows += [(rng.randrange(10, 1 << 50), " ".join(edited(rng, original, rng.choice((0, 0.02, 0.05, 0.09))))) for _ in range(size)]
    rows += [(rng.randrange(10, 1 << 50), " ".join(rng.choices(vocabulary, k=rng.randint(1, 60)))) for _ in range(60)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int").repartition(5)
    found = sorted((tuple(r) for r in chosen_paths.near_duplicates(docs).collect()), key=str)
    assert found == plain_groups(rows)


def test_repeated_rows_are_one_document(spark):
    docs = spark.createDataFrame([(7, "a b c d")] * 3 + [(9, "a b c d"), (7, "x y z"), (11, "x y z")], "doc_id long, text string")
    assert {(r["doc_id"], r["component_id"]) for r in chosen_paths.near_duplicates(docs).collect()} == {(7, 7), (9, 7), (11, 7)}
    assert chosen_paths.near_duplicates(docs.where("doc_id < 0")).count() == 0


def test_deeper_levels_take_more_trees():
    for level in range(chosen_paths.FIRST_LEVEL, chosen_paths.LAST_LEVEL + 1):
        trees = chosen_paths.trees_of_level(level, 80)
        assert (1 - 0.8 ** level) ** trees <= chosen_paths.MISSED < (1 - 0.8 ** level) ** (trees - 1)


# ---- ranked search -------------------------------------------------------------------

def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def plain_search(items, docs, k):
    held = [(i, collections.Counter(terms_of(t))) for i, t in docs]
    n_docs, n_words = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    holders, found = collections.Counter(t for _, c in held for t in c), []
    for item, text in items:
        scores = []
        for i, counts in held:
            m = 50 + 50 * sum(counts.values()) * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * m)) for t in {*terms_of(text)} if counts[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_matches_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_ROWS", 40)
    monkeypatch.setattr(ranked_search, "PAIR_TERMS", 6)
    rng = random.Random(8)
    common, rare = ["the", "of", "And", "été"], [f"t{i}" for i in range(150)]

    def text(n):
        return rng.choice((" ", "-", "\n")).join(rng.choice(common if rng.random() < 0.6 else rare) for _ in range(n))

    docs = [(i, text(rng.randint(1, 60))) for i in range(400)]
    docs += [(1000 + i, docs[i][1]) for i in range(30)] + [(2000, None), (2001, ""), (None, "the t1 t2"), (2002, "?!"), (2003, "The " * 500)]
    items = [(i, text(12)) for i in range(25)] + [(90, None), (91, "..."), (92, "unknown"), (93, "THE the of")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    queries = spark.createDataFrame([*items, (None, "t3")], "item_id long, text string")
    found = ranked_search.ranked_documents(queries, table, k=10)
    assert found_in(found) == plain_search(items, docs, 10)
    # A small bound on the terms held at once takes several passes and changes nothing.
    assert found_in(ranked_search.ranked_documents(queries, table, k=10, item_bytes=1000)) == plain_search(items, docs, 10)
    assert ranked_search.ranked_documents(queries, table.where("doc_id < 0")).count() == 0
    assert ranked_search.ranked_documents(queries.where("item_id < 0"), table).count() == 0


def test_pairs_tighten_the_bounds():
    # Two documents: one holds terms 0 and 1 weakly, the others hold one of them strongly.
    block = ranked_search.Block(np.arange(3), np.array([0, 0, 1, 2]), np.array([0, 1, 0, 1]), np.array([2, 3, 10, 10]), 2)
    assert block.bounds(np.array([0, 1])).tolist() == [0, 10, 10]
    assert block.search(np.array([0, 1]), 11)[0].size == 0
