"""Find licence statements in texts with one automaton of all known wordings.

A suffix automaton of the licence texts' words gives, for every word of a
document, the longest run ending there that some licence text also has.  Long
runs are chained where they follow each other in both the document and the
licence text; a chain that covers enough of a licence text is a finding.
Short phrases are read off the same runs wherever their words stand together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.common import letter_words, read_corpus, text_of

# Phrases whose every place counts, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Usual wordings of licence notices, with their labels.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "apache-2.0",
        "you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
    ),
    ("mit-notice", "Released under the MIT License"),
    (
        "mit-notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    (
        "gpl-notice",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
)

LEAST_RUN = 3
LEAST_COVER = 0.85
WIDEST_GAP = 8

FOUND = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double, spans array<struct<label:string,start:bigint,end:bigint,cover:double>>"
)
_ARROW = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "n_words", "n_base", "first_word", "last_word")),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
        (
            "spans",
            pa.list_(
                pa.struct(
                    [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())]
                )
            ),
        ),
    ]
)


class LicenceAutomaton:
    """A suffix automaton of several licence texts and the phrases to count.

    ``ends[state]`` maps each text that has the state's words to where they
    first end in it; ``phrases[state]`` lists the phrases that end there.
    """

    def __init__(self, notices: Iterable[tuple[str, str]], phrases: Mapping[str, str]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        self.ids: dict[bytes, int] = {}
        self.notices = [(label, letter_words(text)) for label, text in notices]
        counted = [(label, letter_words(text)) for text, label in phrases.items()]
        for k, (_, words) in enumerate([*self.notices, *counted]):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, self.ids.setdefault(word, len(self.ids)))
                self.ends[last].setdefault(k, place + 1)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            above = self.ends[self.link[state]]
            for k, end in self.ends[state].items():
                above[k] = min(end, above.get(k, end))
        starts: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for label, words in counted:
            state = 0
            for word in words:
                state = self.next[state][self.ids[word]]
            starts[state].append((len(words), label))
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.link]
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.phrases[state] = starts[state] + self.phrases[self.link[state]]

    def _new(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.link) - 1

    def _split(self, source: int, word: int, target: int) -> int:
        """The state for the words of ``source`` plus ``word``, parted from longer ones."""
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self._new(self.length[source] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        state, source = self._new(self.length[last] + 1, 0, {}), last
        while source >= 0 and word not in self.next[source]:
            self.next[source][word] = state
            source = self.link[source]
        if source >= 0:
            self.link[state] = self._split(source, word, self.next[source][word])
        return state

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Phrase places (start, label), and runs (end, words, state) that cannot grow."""
        places: list[tuple[int, str]] = []
        runs: list[tuple[int, int, int]] = []
        state = size = 0
        for at, word in enumerate(map(self.ids.get, words)):
            if word is None:
                if size >= LEAST_RUN:
                    runs.append((at, size, state))
                state = size = 0
                continue
            if word not in self.next[state]:
                if size >= LEAST_RUN:
                    runs.append((at, size, state))
                while state and word not in self.next[state]:
                    state = self.link[state]
                    size = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
                for length, label in self.phrases[state]:
                    if length <= size:
                        places.append((at - length + 1, label))
        if size >= LEAST_RUN:
            runs.append((len(words), size, state))
        return places, runs

    def findings(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Spans (label, start, end, share covered) where chained runs cover a notice."""
        by_notice = defaultdict(list)
        for end, size, state in runs:
            for k, there in self.ends[state].items():
                if k < len(self.notices):
                    by_notice[k].append((end - size, end, there - size, there))
        found = []
        for k, matches in by_notice.items():
            label, words = self.notices[k]
            chain: tuple[int, int, int, int] | None = None  # start, end, end in the notice, covered
            for start, end, begin, there in [*matches, (1 << 62, 1 << 62, 0, 0)]:
                if chain and start - chain[1] <= WIDEST_GAP and there > chain[2]:
                    new = min(end - max(start, chain[1]), there - max(begin, chain[2]))  # not what lies between
                    chain = (chain[0], end, there, chain[3] + new)
                    continue
                if chain and chain[3] >= LEAST_COVER * len(words):
                    found.append((label, chain[0], chain[1], chain[3] / len(words)))
                chain = (start, end, there, end - start)
        return sorted(found, key=lambda x: x[1:])


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document: phrase places, licence labels and the spans found.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A null text is
    empty.  Texts without findings have empty labels, null places and score 0.
    ``score`` is 1 where a phrase stands whole, else the best covered share.
    """
    automaton = LicenceAutomaton(NOTICES, PHRASES)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = letter_words(text.as_py())
                places, runs = automaton.scan(words)
                spans = automaton.findings(runs) if runs else []
                base = {label for _, label in places}
                starts = [start for start, _ in places]
                rows.append(
                    (
                        doc_id,
                        len(words),
                        len(places),
                        min(starts, default=None),
                        max(starts, default=None),
                        ",".join(sorted(base)),
                        ",".join(sorted(base | {x[0] for x in spans})),
                        1.0 if places else max((x[3] for x in spans), default=0.0),
                        [dict(zip(("label", "start", "end", "cover"), x)) for x in spans],
                    )
                )
            columns = zip(*rows) if rows else [[] for _ in _ARROW]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), field.type) for x, field in zip(columns, _ARROW)], schema=_ARROW
            )

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of(docs).alias("text"))
    return narrow.mapInArrow(scan, FOUND)


def scan_document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for licence statements."""
    return scan_licences(read_corpus(spark, data_dir))
