"""Functions on single texts, against the tokenizers' own libraries and plain Python."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repograph.llm import privacy
from repograph.llm.jobs import tokenizer_file
from repograph.llm.near_duplicates import shingle_sets
from repograph.llm.packing import WordEncoder, best_fit
from repograph.llm.token_counts import PieceCounter

TEXTS = st.text(alphabet=st.sampled_from(" \n\t\r\x0b\x1c\x85\xa0aAbeEsStTnN'.,-=<|>/s0123▁é́ßÉΣﬁ日😀"), max_size=60)


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(tokenizer_file("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def counter():
    return PieceCounter(tokenizer_file("piece_bpe_32k.model"))


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_tokens_equal_the_libraries(encoder, counter, text):
    ids = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
    assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert counter.count([text]) == [len(counter.processor.encode(text))]


def test_special_strings_and_long_runs(encoder, counter):
    for text in ("<|endoftext|>a <|startoftext|> b", "<s></s><unk>", "a" * 3000, " " * 300 + "x" + " " * 77, "ab" * 2000, "= = ==== ----"):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert counter.count([text]) == [len(counter.processor.encode(text))]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=80))
def test_best_fit_fills_without_gaps(lengths):
    lengths = np.array(lengths)
    sequence, offset = best_fit(lengths, 40)
    for number in range(sequence.max() + 1):
        own = np.flatnonzero(sequence == number)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == (np.cumsum(lengths[own]) - lengths[own]).tolist()
        assert 0 < lengths[own].sum() <= 40
    # Longest first, each in the smallest gap that holds it: one piece at a time.
    gaps = []
    for length in sorted(lengths.tolist(), reverse=True):
        fits = [gap for gap in gaps if gap >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 40) - length)
    assert len(gaps) == sequence.max() + 1


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="aAbBÀ \n\x0b\xa0", max_size=40), max_size=5))
def test_shingle_sets_have_the_right_sizes(texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    values, counts = shingle_sets(texts) if texts else (np.zeros(0), np.zeros(0, int))
    sets = [shingles(text) for text in texts]
    assert counts.tolist() == [len(own) for own in sets]
    parts = np.split(values, np.cumsum(counts)[:-1]) if texts else []
    for a, x in zip(sets, parts):
        for b, y in zip(sets, parts):
            assert len(a & b) == len(np.intersect1d(x, y))


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(alphabet="a@.-_0159+ ()", max_size=40), st.from_regex("|".join(PATTERNS.values()))))
def test_entities_are_those_of_the_plain_patterns(text):
    found = privacy.entities(text)
    for kind, pattern in PATTERNS.items():
        plain = [m.span() for m in re.finditer(pattern, text)]
        own = [(a, b) for k, a, b in found if k == kind]
        assert set(own) <= set(plain)
        if kind == "email":
            assert own == plain
        if kind == "ip":
            assert own == [(a, b) for a, b in plain if all(int(part) <= 255 for part in text[a:b].split("."))]


def test_sanitised_text():
    # Made up for the test: address, number and surroundings.
    text = "Ask Zorblat at z@example.org or +1 (555) 555-0100."
    spans = "email:15:28,phone:32:49,term:4:11"
    assert text[15:28] == "z@example.org" and privacy.sanitised(text, spans) == "Ask  at <email> or <phone>."
    assert privacy.sanitised(None, spans) is None and privacy.sanitised("a", "") == "a"
