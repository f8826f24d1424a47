"""The stages on a small table made up for the tests, with copies, secrets and odd rows."""

import random

import corpus_pipeline as pipeline


def test_documents_stay_for_their_own_short_lines(spark):
    shared = "One long line that all of these documents have."
    texts = [shared, f"{shared}\nmilk\neggs", f"{shared}\n你好", f"{shared}\n}}\n", f"milk\n{shared}"]
    docs = spark.createDataFrame([(k, t, None, "src", 7) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    kept = pipeline.without_repeated_lines(spark, docs, "").collect()
    assert {r.doc_id: r.text for r in kept} == {0: shared, 1: "milk\neggs", 2: "你好"}


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9)))
    text = lambda n=150: "\n".join(" ".join(word() for _ in range(n // 3)) + "." for _ in range(3))
    good = {k: text() for k in range(60)}
    junk = {k: "bad*** " * 200 for k in range(100, 140)}
    base = [text(450), text(450)]
    near = {200: base[0], 201: "\n".join(line.replace(" ", " x ", 1) for line in base[0].split("\n")), 202: base[1]}
    secret = {300: text() + '\ntoken = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'}
    odd = {400: None, 401: ""}
    rows = [(k, t, None, "src", 7) for k, t in (good | junk | near | secret | odd).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        str(tmp_path / "documents.parquet"))
    labels = [(k, 1) for k in range(50)] + [(k, 0) for k in range(100, 130)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = {r.doc_id: r for r in docs.collect()}
        if name != "packing":
            assert docs.columns == pipeline.COLUMNS
    assert not set(kept["quality"]) & set(junk) and set(kept["quality"]) >= {*good, *near, *secret}
    assert {*good, 200, 202, 300} <= set(kept["line_dedup"]) and 201 not in kept["secrets"]
    assert all(kept["secrets"][k].text == t for k, t in good.items())
    assert kept["secrets"][300].text.endswith("[secret]\"") and kept["secrets"][300].n_chars == len(kept["secrets"][300].text)
    assert {*good, 200, 202, 300} <= set(kept["packing"])
    assert pipeline.run(spark, str(tmp_path)).count() == docs.count()
