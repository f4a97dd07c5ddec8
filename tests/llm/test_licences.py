"""The licence automaton against brute-force search."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from ratingsmith.llm.common import letter_words
from ratingsmith.llm.licences import LEAST_RUN, NOTICES, PHRASES, LicenceAutomaton, scan_licences

AUTOMATON = LicenceAutomaton(NOTICES, PHRASES)
VOCABULARY = ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "the", "under", "licensed", "x"]


@given(st.lists(st.sampled_from(VOCABULARY), max_size=25))
def test_phrase_places_equal_a_plain_search(text):
    found = sorted(
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(text))
        if text[i : i + len(phrase.split())] == phrase.split()
    )
    places, runs = AUTOMATON.scan([x.encode() for x in text])
    assert sorted(places) == found
    for end, size, state in runs:
        words = [x.encode() for x in text[end - size : end]]
        assert size >= LEAST_RUN and AUTOMATON.ends[state]
        for k, there in AUTOMATON.ends[state].items():
            if k < len(NOTICES):
                assert letter_words(NOTICES[k][1])[there - size : there] == words


def test_documents(documents):
    apache = "Intro words. Licensed under the Apache License,\nVersion 2.0. More."
    rows = [
        (1, apache),
        (2, "Under the GNU GENERAL public-license? and cc by, cc by"),
        (3, None),
        (4, "licensed under the moon"),
        (None, "é" * 50_000),
        (6, "Permission is hereby granted, free of charge, to all and any person having a copy of this "
            "software and associated documentation files"),
    ]
    got = {r.doc_id: r for r in scan_licences(documents(rows)).collect()}
    assert len(got) == len(rows)
    assert (got[1].base_labels, got[1].labels, got[1].first_word) == ("apache", "apache,apache-2.0", 5)
    assert [x.label for x in got[1].spans] == ["apache-2.0"] and got[1].spans[0].end == 10
    assert (got[2].n_base, got[2].first_word, got[2].last_word, got[2].base_labels) == (3, 2, 9, "cc-by,gpl")
    assert (got[3].n_words, got[3].labels, got[3].first_word, got[3].score) == (0, "", None, 0.0)
    assert (got[4].labels, got[None].n_words) == ("", 1)
    assert got[6].labels == "mit-notice" and 0.85 <= got[6].score < 1


def test_no_documents(documents):
    assert scan_licences(documents([])).count() == 0
