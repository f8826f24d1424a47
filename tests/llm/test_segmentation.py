"""Sampled segmentations: distinct, spelling their text, and drawn in proportion to their probability."""

import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickloom.llm import queries, segmentation

TEXTS = ["the  cat\n", "", None, "a", "déjà 你好 𝒳\t", "x" * 40, " ", "word " * 3000]


@pytest.fixture(scope="module")
def model():
    return queries.tokenizer_file("piece_bpe_32k.model")


def test_samples_are_distinct_and_decode_to_their_text(spark, model):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, pieces string")
    samples = segmentation.sample_segmentations(docs, model, k=3)
    rows = segmentation.decode(samples, model).collect()
    by_doc = defaultdict(list)
    for r in rows:
        assert r.text == (TEXTS[r.doc_id] or "") and r.log_prob <= 0 and r.log_inclusion <= 0
        by_doc[r.doc_id].append(tuple(r.pieces))
    assert set(by_doc) == set(range(len(TEXTS)))
    assert all(len(set(v)) == len(v) for v in by_doc.values())
    assert {k: len(v) for k, v in by_doc.items()} == {0: 3, 1: 1, 2: 1, 3: 2, 4: 3, 5: 3, 6: 2, 7: 3}
    again = segmentation.sample_segmentations(docs.repartition(3), model, k=3).collect()
    assert Counter(map(str, again)) == Counter(map(str, samples.collect()))
    assert segmentation.sample_segmentations(docs.limit(0), model).count() == 0


def test_pairs_come_as_often_as_sampling_without_replacement_says(model):
    lattice, n = segmentation.lattice_of(model), 30_000
    drawn, chance = defaultdict(list), {}
    for row, _, ids, log_p, _ in segmentation.sample_block(lattice, ["in is"] * n, np.arange(n).astype(np.uint64), 2):
        drawn[row].append(tuple(ids.tolist()))
        chance[drawn[row][-1]] = np.exp(log_p)
    assert sum(chance.values()) == pytest.approx(1, abs=1e-3)
    pairs = Counter(map(tuple, drawn.values()))
    for a, p in chance.items():
        for b, q in chance.items():
            if a != b:
                assert pairs[a, b] / n == pytest.approx(p * q / (1 - p), abs=0.012)


@pytest.mark.parametrize("text", ["internationalization", "in     it", "internationalization" * 100])
def test_pieces_stand_anywhere_in_long_words_and_runs_of_spaces(model, text):
    lattice, marked = segmentation.lattice_of(model), "▁" + text.replace(" ", "▁")
    words = lattice.words
    pieces = {words.model.id_to_piece(k): words.weights[k] for k in range(words.model.get_piece_size())
              if not (words.model.is_byte(k) or words.model.is_control(k) or words.model.is_unknown(k))}
    paths = [0.0]  # log-sum of the segmentations of every beginning
    for end in range(1, len(marked) + 1):
        paths.append(np.logaddexp.reduce([
            paths[start] + pieces.get(marked[start:end], words.weights[-1] if end - start == 1 else -np.inf)
            for start in range(max(0, end - 16), end)]))
    n, crossing = 300, 0
    for _, _, ids, log_p, _ in segmentation.sample_block(lattice, [text] * n, np.arange(n).astype(np.uint64), 2):
        names = [words.model.id_to_piece(k) for k in ids.tolist()]
        assert log_p == pytest.approx(sum(pieces[name] for name in names) - paths[-1], abs=1e-3)
        ends = np.cumsum([len(name) for name in names])
        crossing += 16 not in ends if " " not in text else "▁▁" in "".join(name for name in names if len(name) > 1)
    assert crossing


def test_a_text_of_a_million_characters_without_spaces(model):
    lattice, text = segmentation.lattice_of(model), "".join(f"internationalization{k}" for k in range(40_000))
    begun = time.monotonic()
    got = list(segmentation.sample_block(lattice, [text], np.arange(1).astype(np.uint64), 2))
    assert time.monotonic() - begun < 60
    assert [lattice.words.model.decode(ids.tolist()) for _, _, ids, _, _ in got] == [text] * 2
    assert len({ids.tobytes() for _, _, ids, _, _ in got}) == 2
