"""Find licence wording in documents with templates.

A template is mandatory wording with marked regions: ``<<optional>>...<<end>>``
may be missing, and ``<<1-6>>`` stands for any one to six words. Each template is
compiled into an automaton over words; a text carries the licence where every
mandatory word matches exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickloom.session import ship_package

# Words are runs of ASCII letters and digits and of everything outside ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MARK = re.compile(r"<<(.*?)>>")

# Phrases that name a licence, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Longer wordings, which also tell the variant of a licence.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license <<optional>>version<<end>> 2 0",
    "gpl-versioned": "gnu general public license <<optional>>as published by the free software foundation "
                     "either<<end>> version <<1-1>>",
    "cc-by-nc": "cc by nc",
    "cc-by-sa": "cc by sa",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software "
                  "<<optional>>and associated documentation files the software<<end>> to deal in <<1-3>> without "
                  "restriction",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met",
}


class TokenAutomaton:
    """States are numbered from 0; ``words`` and ``skips`` say where each leads, ``loops`` where any word leads."""

    def __init__(self, template: str):
        self.words: list[dict[bytes, int]] = [{}]
        self.any_word: list[int | None] = [None]
        self.skips: list[list[int]] = [[]]
        self.mandatory = 0
        opened = None
        for k, part in enumerate(MARK.split(template)):
            if k % 2 == 0:
                for word in WORD.findall(part.lower().encode()):
                    self._state(word)
                    self.mandatory += opened is None
            elif part == "optional":
                opened = len(self.words) - 1
            elif part == "end":
                self.skips[opened].append(len(self.words) - 1)
                opened = None
            else:
                least, most = map(int, part.split("-"))
                first = len(self.words) - 1
                for _ in range(most):
                    self._state(None)
                for state in range(first + least, first + most):
                    self.skips[state].append(first + most)
        self.first_words = {w for s in self._reach({0}) for w in self.words[s]}

    def _state(self, word: bytes | None) -> None:
        new = len(self.words)
        if word is None:
            self.any_word[-1] = new
        else:
            self.words[-1][word] = new
        self.words.append({})
        self.any_word.append(None)
        self.skips.append([])

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def end(self, words: list[bytes], start: int) -> int | None:
        """Where the longest match that begins at ``start`` ends, or None."""
        states, at, found, last = self._reach({0}), start, None, len(self.words) - 1
        while states:
            if last in states:
                found = at
            if at == len(words):
                break
            word = words[at]
            states = self._reach({t for s in states for t in (self.words[s].get(word), self.any_word[s])
                                  if t is not None})
            at += 1
        return found


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``matches``, ``score``.

    ``matches`` lists every place, in order of its start: ``label``, ``start`` and
    ``end`` in words from 0, ``phrase`` (whether a phrase or a template matched).
    ``score`` is 0 without a match and grows towards 1 with the mandatory words of
    the longest match. ASCII letters match in either case. Null and empty texts have
    no words and no matches. Repeated rows are scanned each, null ids are kept, other
    columns are left out, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    match = T.StructType([T.StructField("label", T.StringType()), T.StructField("start", T.LongType()),
                          T.StructField("end", T.LongType()), T.StructField("phrase", T.BooleanType())])
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("matches", T.ArrayType(match)), T.StructField("score", T.DoubleType())])
    matches_type = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                       ("phrase", pa.bool_())]))

    def scan_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(label, TokenAutomaton(text), True) for text, label in phrases.items()]
        automata += [(label, TokenAutomaton(text), False) for label, text in templates.items()]
        by_first: dict[bytes, list] = {}
        for automaton in automata:
            for word in automaton[1].first_words:
                by_first.setdefault(word, []).append(automaton)
        for batch in batches:
            counts, found, scores = [], [], []
            for text in batch.column(1):
                words = WORD.findall((text.as_py() or "").encode().lower())
                places, most = [], 0
                if not by_first.keys().isdisjoint(words):
                    for start, word in enumerate(words):
                        for label, automaton, phrase in by_first.get(word, ()):
                            if (end := automaton.end(words, start)) is not None:
                                places.append({"label": label, "start": start, "end": end, "phrase": phrase})
                                most = max(most, automaton.mandatory)
                counts.append(len(words))
                found.append(places)
                scores.append(most / (most + 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()),
                                              pa.array(found, matches_type), pa.array(scores, pa.float64())],
                                             names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(scan_task, schema)
