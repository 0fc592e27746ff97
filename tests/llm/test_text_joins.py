"""Pair and passage operators against brute force, on small made-up texts with odd rows."""

import hashlib
import random
import re

import pytest

from cinedex.llm.chat_format import ROLES, format_conversations
from cinedex.llm.components import _pairs_across
from cinedex.llm.decontaminate import benchmark_matches, without_benchmark
from cinedex.llm.jaccard_join import jaccard_components
from cinedex.llm.line_dedup import repeated_lines, within_edits
from cinedex.llm.repeated_text import remove_repeated_text

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def made_up_rows(seed, n=60):
    """Invented texts: copies, edited copies, shared passages, nulls, blanks, short and long ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(("ka", "lo", "mi", "é", "Ru", "st")) for _ in range(rng.randint(1, 4)))
    shared = " ".join(word() for _ in range(25))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "two words"), (5, "two words"), (6, "Two  Words")]
    for i in range(7, n):
        if len(rows) > 12 and rng.random() < 0.5:
            words = (rng.choice(rows[7:])[1] or "").split(" ")
            for _ in range(rng.choice((0, 1, 1, 4))):
                words[rng.randrange(len(words))] = word()
            text = " ".join(words)
        else:
            text = " ".join(word() + rng.choice(("", "", ",", "\n")) for _ in range(rng.choice((6, 40, 90, 400))))
        rows.append((i, text + (" " + shared if rng.random() < 0.3 else "")))
    rng.shuffle(rows)
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, node long").repartition(3)


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_all_pairs(spark, seed):
    rows, sets = made_up_rows(seed), {}
    for i, text in rows:
        words = WORDS.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_components(frame(spark, rows)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_large_ids_beside_a_null_id(spark):
    words = [f"w{i}" for i in range(80)]
    large = 2 ** 60 + 1
    rows = [(None, "a text without an id"), (large, " ".join(words)), (large + 2, " ".join(words[1:])), (large + 4, "another text")]
    found = {r["doc_id"]: r["component_id"] for r in jaccard_components(frame(spark, rows).coalesce(1)).collect()}
    assert found == {None: None, large: large, large + 2: large, large + 4: large + 4}


def test_open_nodes_are_paired_once(spark):
    """Nodes 0 to 9 share 30 keys and have the labels 0 (five nodes) to 5; only key 7 shows that they are close."""
    place = spark.createDataFrame([(key, node, int(key != 7), max(0, node - 4)) for key in range(30) for node in range(10)],
                                  "key long, node long, n int, label long")
    expected = {(a, b) for a in range(10) for b in range(max(5, a + 1), 10)}
    for close in ("n + m = 0", "n + m = 2"):
        found = [tuple(sorted((r["node"], r["hub"]))) for r in _pairs_across(place, close).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_joins_accept_empty_tables(spark):
    empty = frame(spark, [(1, "x")]).where("doc_id < 0")
    assert jaccard_components(empty).count() == remove_repeated_text(empty).count() == repeated_lines(empty).count() == 0


@pytest.mark.parametrize("batch_bytes", [2_000, 1 << 24])
def test_repeated_passages_match_brute_force(spark, batch_bytes):
    rows, first, expected = made_up_rows(3), {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = b"\1" * 50
        spans = len(re.findall(b"\x01+", bytes(gone)))
        expected[i] = len(data), sum(gone), spans, hashlib.sha256(bytes(x for x, g in zip(data, gone) if not g)).hexdigest()
    found = remove_repeated_text(frame(spark, rows), batch_bytes=batch_bytes).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected


def test_edit_distance_matches_dynamic_programming():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, above = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(above[j - 1] + (x != y), above[j] + 1, row[-1] + 1))
        return row[-1]

    rng = random.Random(5)
    for _ in range(2000):
        a, b = (bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 7))) for _ in range(2))
        assert [within_edits(a, b, k) for k in range(4)] == [distance(a, b) <= k for k in range(4)]


def test_repeated_lines(spark):
    line = "a line that is long enough to be compared by its segments"
    rows = [(1, f"{line}\nshort"), (2, f"  {line[:-1]}\n\nshort\nshorT"), (3, None), (4, line.replace("long", "lng").replace("its", "hits")),
            (5, line.replace("enough", "")), (None, "short")]
    found = {tuple(r) for r in repeated_lines(frame(spark, rows)).collect()}
    assert found == {(2, 0, 1, 0), (2, 2, 1, 1), (4, 0, 1, 0), (None, 0, 1, 1)}


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_short_lines_match_all_pairs(spark, edits):
    rng = random.Random(edits)
    lines = ["And with.", "And, with.", "Ant with.", "seven b", "seven c"]
    for length in [*range(6, 36)] * 2:
        line = "".join(rng.choice("abcdefgh") for _ in range(length))
        lines.append(line)
        for changes in (1, 2, 3):
            other = line
            for _ in range(changes):
                at = rng.randrange(len(other))
                other = other[:at] + rng.choice(("", "x", "y" + other[at])) + other[at + 1:]
            lines.append(other)
    check_lines(spark, lines, edits)


def check_lines(spark, lines, edits=2):
    """Compare with all pairs: a line leaves if an earlier one that stays is alike."""
    def alike(x, y):
        n = min(len(x), len(y))
        most = 0 if n < 8 else min(edits, 1 if n < 24 else 2 if n < 32 else 3)
        return x == y or within_edits(x.encode(), y.encode(), most)

    stay = []
    for i, line in enumerate(lines):
        if not any(alike(lines[j], line) for j in stay):
            stay.append(i)
    found = {r["doc_id"]: r["first_doc_id"] for r in repeated_lines(frame(spark, list(enumerate(lines))), edits).collect()}
    assert set(found) == set(range(len(lines))) - set(stay)
    assert all(j in stay and j < i and alike(lines[i], lines[j]) for i, j in found.items())


def test_numbered_lines_do_not_chain(spark):
    lines = [f"Figure {i}" for i in range(10, 70)] + [f"Table {i:03} of the long appendix" for i in range(0, 300, 7)]
    random.Random(3).shuffle(lines)
    check_lines(spark, lines)


def test_benchmark_items_are_found_whole_or_nearly(spark):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(n))
    item, other = text(60), text(20)
    changed = item.split()
    changed[0] = "zz"
    docs = frame(spark, [(1, f"{text(300)} {item.upper()} {text(50)}"), (2, text(500)), (3, None), (4, " ".join(changed)),
                         (5, " ".join(item.split()[:30])), (6, "ab"), (7, f"{text(9)}\n{other}")])
    items = spark.createDataFrame([(10, item), (11, other), (12, "ab"), (13, None), (None, item)], "item_id long, text string")
    for per_pass in (1, 100):
        found = {(r["doc_id"], r["item_id"]): r for r in benchmark_matches(docs, items, items_per_pass=per_pass).collect()}
        assert set(found) == {(1, 10), (4, 10), (7, 11), (1, None), (4, None)}
        assert (found[1, 10]["similarity"], found[1, 10]["first_word"], found[1, 10]["n_words"]) == (1, 300, 60)
    assert {r["doc_id"] for r in without_benchmark(docs, items).collect()} == {2, 3, 5, 6}


def test_benchmark_items_longer_than_the_document(spark):
    words = [f"w{i}" for i in range(60)]
    cut = lambda n: " ".join(words[:n])
    docs = frame(spark, [(1, cut(59)), (2, cut(49)), (3, cut(48)), (4, " ".join(words[3:])), (5, cut(8))])
    items = spark.createDataFrame([(10, cut(60)), (11, cut(9))], "item_id long, text string")
    found = {tuple(r) for r in benchmark_matches(docs, items).collect() if r["item_id"] == 10 or r["doc_id"] == 5}
    assert found == {(1, 10, 55 / 56, 0, 59), (2, 10, 45 / 56, 0, 49), (4, 10, 53 / 56, 0, 57), (5, 11, 4 / 5, 0, 8)}


def test_conversations_are_repaired(spark):
    """Turns are made up.  One conversation is cut into many stretches."""
    roles = ["user", "user", "assistant", "robot", None, "system", "assistant"]
    rows = [(1, i, roles[i * i % 7], f"t{i}") for i in range(300)] + [(2, 0, "assistant", None), (None, None, "user", "x"), (3, 1, "USER", "q")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = format_conversations(turns).toPandas().sort_values("place")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(found) == len(rows) and (found["place"] // 2 ** 33).nunique() > 2
    for conv, part in found.groupby("conv_id", dropna=False):
        text = "".join(part["rendered"])
        turns = re.findall(r"<\|im_start\|>(\w+)\n", text)
        assert re.fullmatch("s?(ua)+", "".join(r[0] for r in turns)), (conv, turns[:9])
        assert text.count("<|im_end|>\n") == len(turns) and set(turns) <= set(ROLES)
