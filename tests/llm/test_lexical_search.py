"""Reversed search against a plain scoring of every pair, and against reference SQL."""

import math
import re
from collections import Counter

import pytest

from tickloom.llm import lexical_search, queries, reference_sql
from tests.conftest import sf_dir
from tests.oracle import assert_matches

SCHEMA = "doc_id long, text string, rank string, item_id double"
# Made up for the tests: ties, repeated rows, no terms, other scripts, very long texts.
DOCS = [(1, "the cat sat"), (2, "the cat sat"), (2, "the cat sat"), (3, None), (4, ""), (5, " .,;\n"), (None, "the cat sat"),
        (6, "Cat CAT cat ÉTÉ été"), (7, "the " * 50_000 + "dog"), (8, "dog\tdog\0dog-cat_x1"), (9, "中文 cat"), (10, "x" * 300_000)]
DOCS += [(100 + k, f"the word{k % 7} cat{k % 3} dog") for k in range(60)]
ITEMS = [(1, "the cat the cat"), (2, None), (3, "!!"), (4, "unknown"), (5, "DOG word3 中文 été ÉTÉ"), (5, "cat1"), (5, "cat1"),
         (None, "dog")]


def plain_terms(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def plain_ranking(docs, items, k):
    counts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id in {i for i, _ in items}:
        terms = plain_terms(" ".join({t for i, t in items if i == item_id and t}))
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in
                 enumerate(sorted(scores, key=lambda s: (s[:2], s[2] or 0))[:k], 1)]
    return rows


@pytest.mark.parametrize("index_bytes", [lexical_search.INDEX_BYTES, 100])
@pytest.mark.parametrize("k", [1, 10])
def test_rankings_equal_a_plain_scoring(spark, k, index_bytes):
    docs = spark.createDataFrame([(*d, "x", 0.5) for d in DOCS], SCHEMA).repartition(5)
    items = spark.createDataFrame([(*i, 7) for i in ITEMS], "item_id int, text string, doc_id int")
    found = lexical_search.rank_documents(docs, items, k, index_bytes=index_bytes)
    assert found.schema.simpleString() == "struct<item_id:int,rank:int,doc_id:bigint,score:bigint>"
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(found.collect()) == order(plain_ranking(DOCS, ITEMS, k))


def test_many_documents_enter_the_heaps_in_blocks(spark, monkeypatch):
    docs = [(k, f"a{k % 11} b{k % 13} c{k % 17} " * (1 + k % 5)) for k in range(3000)]
    items = [(k, f"a{k} b{k} c{k} c{k}") for k in range(10)]
    found = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(docs, items, 10))


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs.limit(0), items.limit(0))):
        assert lexical_search.rank_documents(d, i).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_benchmark_rankings_match_sql(spark, folder):
    root = sf_dir(folder)
    assert_matches(queries.ranked_documents(spark, root), reference_sql.RANKED_DOCUMENTS_SQL, root, rel=0)
