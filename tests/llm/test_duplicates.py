"""Line and document de-duplication against brute force on small rows made up for the tests."""

import random
import time

import pytest

from tickloom.llm import line_dedup, near_duplicates
from tickloom.llm.components import connected_components


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, line):
    at = rng.randrange(len(line))
    return rng.choice([line[:at] + line[at + 1:], line[:at] + "é" + line[at:], line[:at] + "z" + line[at + 1:]])


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(4)
    lines = ["".join(rng.choice("abc dé") for _ in range(rng.randrange(18, 40))) for _ in range(40)]
    for _ in range(60):
        lines.append(changed(rng, rng.choice(lines)))
    lines += ["", "}", "short line"]
    docs = [(k, "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 6)))) for k in range(80)]
    docs += [(1000, None), (1001, ""), (None, lines[0]), (1002, "x" * 5000), (1003, "x" * 5001)]
    got = line_dedup.drop_repeated_lines(
        spark.createDataFrame([(d, t, 7) for d, t in docs], "doc_id long, text string, n_lines int"))
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    seen, expected = [], {}
    for d, text in docs:
        left = text
        if d is not None and text is not None:
            left = []
            for line in text.split("\n"):
                compared = len(line) >= 20 or any(map(str.isalnum, line))
                if not compared or not any(
                        line == s or min(len(line), len(s)) >= 20 and abs(len(line) - len(s)) < 2
                        and (len(s) > 100 or edits(line, s) < 2) for s in seen):
                    left.append(line)
                if compared:
                    seen.append(line)
            left = "\n".join(left)
        expected[d] = left
    assert {r.doc_id: r.text for r in got.collect()} == expected


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, width):
    rng = random.Random(width)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrst") + rng.choice("uvwxyz")
    base = [word() for _ in range(120)]
    texts = [None, "", " ", "one", "One", "one two", "TWO one"]
    for _ in range(150):  # one large group whose members differ by various amounts
        copy = list(base)
        for _ in range(rng.randrange(12)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    for _ in range(60):
        texts.append(" ".join(word() for _ in range(rng.randrange(1, 200))))
        texts.append(texts[-1] + " end")
    sets, parent = [shingles(t, width) for t in texts], list(range(len(texts)))

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, component_id int")
    got = near_duplicates.group_near_duplicates(docs, width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        k: (len(sets[k]), root(k), root(k) == k) for k in range(len(texts))}


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (None, None)], "doc_id long, text string")
    got = sorted(near_duplicates.group_near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [
        (5, 5, True), (5, 5, True), (None, None, True), (None, 5, False)]
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 130)}


def test_line_dedup_compares_each_line_once(spark):
    alike = ["the quick brown fox jumps", "the quick brown fox jumpt"]  # of equal length
    longer = ["seven large ships sailed on", "seven large ships sailed  on"]
    rows = [(k, 0, line) for k, line in enumerate((alike + longer + ["a line that is like no other"]) * 20)]
    met = line_dedup._meetings(spark.createDataFrame(rows, "id long, line_no int, line string")).collect()
    assert {(r.id, r.line) for r in met} == {(k, line) for k, line in enumerate(alike + longer)}
    assert len(met) == len({(r.key, r.line) for r in met})
    assert not any(r.shorter for r in met if r.line in alike)


def test_line_dedup_of_very_long_documents_takes_time_in_proportion(spark):
    text = "\n".join(f"own {k}" for k in range(300_000))
    docs = spark.createDataFrame([(1, text), (2, text + "\nlast")], "doc_id long, text string")
    begun = time.monotonic()
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert time.monotonic() - begun < 60  # minutes if each line searched all dropped ones
    assert got == {1: (text, 300_000, 0), 2: ("last", 1, 300_000)}
