"""Personal data: rules against plain expressions, the field against brute force and on held-out lines."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from tickloom.llm import personal_data, pii_examples, queries
from tests.conftest import sf_dir

# Made up for the tests.
TEXTS = [
    None, "", " ", "plain words only", "a@b.c_d@e.f x@y a@b. @c.d a.b%+-@x-.y", "a@b.c@d.e@f.g", "mail ana.lopez@example.org, or 1.2.3.4.5.6.7.8",
    "ip 256.1.1.1 010.0.0.255 1.2.3 1.2.3.4.", "1234.5.6.7", "4539 5787-6362 1486", "4539578763621486 4539578763621487 " + "7" * 30,
    "+1 (212) 555-0187 +12 +1234567 +123456789012345678 ++44 20 7946 0018.", "é+49 30 5550 0147é ana@exämple.org",
    "Dear Mr. Paul Hartnell, call (212) 555-0187.\n\nMy name is Ravi Menon.\r\nName: Carla Fuentes", "9" * 100_000 + " " + "a" * 100_000,
    "@" * 50_000, "Ho " * 30_000, "x " * 60_000 + "\nName: Ana Lopez", "1.2." * 20_000,
]
LONG = (14, 15, 18)  # the plain expressions take too long for these
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and sum(
        int(c) if k % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for k, c in enumerate(reversed(d))) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, ok) in PLAIN.items() for m in re.finditer(pattern, text) if ok(m[0])]


@pytest.fixture(scope="module")
def field(spark):
    return personal_data.train(pii_examples.labelled(spark))


def test_rules_equal_plain_expressions(spark, field):
    docs = [t or "" for k, t in enumerate(TEXTS) if k not in LONG]
    docs += [r.text or "" for r in spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet").collect()]
    for text in docs:
        assert [(kind, *s) for kind, rule in personal_data.RULES.items() for s in rule(text)] == plain_spans(text)


def test_likeliest_tags_equal_a_search_of_all_tags():
    rng = np.random.default_rng(3)
    tags, moves, starts = personal_data._tags(["a", "b"])
    names = [f"word={w}" for w in "pqrs"] + ["edge", "shape=x"]
    for _ in range(30):
        weights = rng.normal(size=(7, 3, 5))
        weights[0], weights[5:, :, 0] = 0, weights[5:, :, 0] + rng.choice([0, 2])
        field = personal_data.Field(tags, dict(zip(names, range(1, 7))), weights, moves + rng.normal(size=(5, 5)), starts + rng.normal(size=5))
        tagger = personal_data.Tagger(field, caution=0.5)
        lines = ["".join(rng.choice(list("pqrsuv")) + " " for _ in range(n)) for n in (1, 5, 2, 4, 5, 3)]
        for line, found in zip(lines, tagger.tag([tagger.line_classes(line) for line in lines])):
            ids = [field.features["edge"], *(field.features.get(f"word={w}", 0) for w in line.split()), field.features["edge"]]
            plain = [0, *([field.features["shape=x"]] * len(line.split())), 0]

            def score(path):
                total = field.starts[path[0]] + sum(field.moves[a, b] for a, b in zip(path, path[1:])) + 0.5 * path.count(0)
                return total + sum(weights[f[t + role], role, tag] for f in (ids, plain) for t, tag in enumerate(path) for role in range(3))

            best = max(product(range(5), repeat=len(found)), key=score)
            assert abs(score(tuple(found.tolist())) - score(best)) < 1e-9


def test_slopes_equal_finite_differences():
    rng = np.random.default_rng(5)
    _, moves, starts = personal_data._tags(["a"])
    values = [rng.normal(size=(4, 3, 3)), moves + rng.normal(size=(3, 3)), starts + rng.normal(size=3)]
    ids, gold, lengths = rng.integers(0, 4, (3, 6, 2)), np.array([[0, 1, 2, 0], [1, 2, 0, 0], [0, 0, 0, 0]]), np.array([4, 2, 1])
    _, slopes = personal_data.loss_and_slopes(*values, ids, gold, lengths)
    for value, slope in zip(values, slopes):
        for at in np.argwhere(np.isfinite(value)):
            at = tuple(at)
            near = []
            for step in (1e-5, -2e-5):
                value[at] += step
                near.append(personal_data.loss_and_slopes(*values, ids, gold, lengths)[0])
            value[at] += 1e-5
            assert abs((near[0] - near[1]) / 2e-5 - slope[at]) < 1e-5


def test_held_out_lines(spark):
    lines = pii_examples.labelled(spark).collect()
    right = found = wanted = 0
    for fold in range(4):
        trained = personal_data.train(spark.createDataFrame([r for k, r in enumerate(lines) if k % 4 != fold], pii_examples.labelled(spark).schema))
        rest = [r for k, r in enumerate(lines) if k % 4 == fold]
        for r, spans in zip(rest, personal_data.Tagger(trained).spans([r.text for r in rest])):
            true = {(s.start, s.end) for s in r.spans}
            got = {s[1:] for s in spans}
            right += sum(any(a < d and c < b for c, d in true) for a, b in got)
            found, wanted = found + len(got), wanted + len(true)
    assert right >= 0.8 * found and right >= 0.5 * wanted


def test_spans_of_odd_rows(spark, field):
    rows = [(k, "x", t, k) for k, t in enumerate(TEXTS)] + [(5, "x", TEXTS[5], 5), (None, None, TEXTS[13], None)]
    docs = spark.createDataFrame(rows, "doc_id long, spans string, text string, start int")
    found = personal_data.find_personal_data(docs, field)
    assert found.columns == ["doc_id", "text", "start", "spans"]
    result = found.collect()
    assert len(result) == len(rows)
    for r in result:
        text = r.text or ""
        if r.doc_id not in LONG:
            assert [(s.kind, s.start, s.end) for s in r.spans if s.by_rule] == plain_spans(text)
        assert [s.by_rule for s in r.spans] == sorted((s.by_rule for s in r.spans), reverse=True)
        learnt = [text[s.start:s.end] for s in r.spans if not s.by_rule]
        if text == TEXTS[13]:
            assert {"Paul Hartnell", "Ravi Menon", "Carla Fuentes"} <= set(learnt)
        if r.doc_id == 17:
            assert learnt == ["Ana Lopez"]
        if r.doc_id in (0, 1, 2, 3, 14, 15, 16):
            assert learnt == []
    assert personal_data.find_personal_data(docs.limit(0), field).collect() == []


def test_without_examples_only_the_rules_find_anything(spark):
    field = personal_data.train(pii_examples.labelled(spark).limit(0))
    docs = spark.createDataFrame([("Mr. Paul Hartnell a@b.c",)], "text string")
    assert [s.kind for s in personal_data.find_personal_data(docs, field).first().spans] == ["email"]


def test_digest_of_the_rules(spark, tmp_path):
    rows = [(1, "é +1 212 555 0187 a@b.c 1.2.3.4"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    one, two = queries.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    base = "email:18:23,ip:24:31,phone:2:17"
    assert one.base_sha256 == hashlib.sha256(base.encode()).hexdigest() and one.spans.startswith(base)
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone) == (1, 1, 0, 1)
    assert (two.n_email, two.spans, two.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
