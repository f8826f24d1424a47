"""Fill-in-the-middle examples: cuts against a plain split, exact round trips and reference SQL."""

import re

import pytest
from pyspark.sql import functions as F

from tickloom.llm import fill_middle, queries, reference_sql
from tests.conftest import sf_dir
from tests.oracle import assert_matches

# Made up for the tests.
TEXTS = ["", "a", "ab cd", "...", "déjà vu, 中文 🙂 text", "x<P>y", "<M>", "<S", "a <", "P> b", "\0\n\r\t", "<<S>", "word " * 400_000,
         "a" * 1_000_000, "é" * 70_000, "ab1" * 3000]


def units(text):
    return re.findall("[A-Za-z]+|[^A-Za-z]", text)


@pytest.mark.parametrize("text", TEXTS)
def test_the_skip_list_finds_every_rank(text):
    found, data = fill_middle.UnitSkipList(text.encode()), text.encode()
    parts = units(text)
    assert found.n_units == len(parts)
    step = max(1, len(parts) // 500)
    for rank in {*range(0, len(parts) + 1, step), len(parts)}:
        before = "".join(parts[:rank])
        assert found.before(rank) == (len(before), len(before.encode())) and data.startswith(before.encode())


def test_examples_hold_the_whole_text(spark):
    rows = [(100 * r + k, text, "x", 1) for k, text in enumerate(TEXTS[:12] + TEXTS[-1:]) for r in range(40)]
    rows += [(None, "null id here", "x", 1), (None, None, "x", 1), (7, None, "x", 1), (7, "twice", "x", 1), (7, "twice", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    made = fill_middle.fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "n", "n_units", "form", "example", "prefix_chars", "middle_chars"]
    back = made.withColumn("back", fill_middle.original(F.col("example"), F.col("form"))).collect()
    assert len(back) == len(rows)
    forms = set()
    for r in back:
        text = r.text or ""
        assert r.back == text and r.n_units == len(units(text))
        if not text or re.search("<[PSM]>", text):
            assert r.form == "plain"
        if r.form == "plain":
            assert (r.example, r.prefix_chars, r.middle_chars) == (text, None, None)
        else:
            a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
            prefix, suffix = "<P>" + text[:a], "<S>" + text[b:]
            assert r.example == (prefix + suffix if r.form == "psm" else suffix + prefix) + "<M>" + text[a:b]
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}
    assert len({tuple(r) for r in back if r.text == "twice"}) == 1


def test_an_empty_table(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_examples_match_sql(spark, folder):
    root = sf_dir(folder)
    assert_matches(queries.fill_in_middle_examples(spark, root), reference_sql.FILL_IN_MIDDLE_SQL, root, rel=0)
