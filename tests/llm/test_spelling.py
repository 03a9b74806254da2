"""Spelling variants against comparing every word with every other."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from repograph.llm.spelling import CAPITALS, LETTERS, spared_letters, spelling_variants

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def every_pair(texts, least_letters, least_count):
    counts = Counter(run.translate(CAPITALS) for text in texts if text for run in LETTERS.findall(text))
    words = {word: n for word, n in counts.items() if len(word) >= least_letters and n >= least_count}
    forms, near = {}, {}
    for word, n in words.items():
        found = [other for other in words if one_edit(word, other)]
        near[word] = len(found)
        best = min(found, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best is not None and words[best] >= 2 * n else None
    rows = []
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, near[word], words.get(forms[word])))
    return sorted(rows)


LATIN = st.text(alphabet="aabbcéÉß", min_size=1, max_size=9)


@settings(max_examples=500, deadline=None)
@given(LATIN, LATIN, st.frozensets(st.text(alphabet="abcé", min_size=1, max_size=2)))
def test_words_one_edit_apart_share_an_entry(word, other, frequent):
    mirrored = frozenset(gram[::-1] for gram in frequent)
    near = [word[:i] + letter + word[i + drop :] for i in range(len(word) + 1) for letter in ("", "a", "ß") for drop in (0, 1)]
    for variant in [v for v in near + [other] if v and one_edit(word, v)]:
        own, others = (dict(spared_letters(w, frequent, mirrored)) for w in (word, variant))
        assert any(one_edit(own[spared], others[spared]) for spared in own.keys() & others.keys())


def test_equals_comparing_all_pairs(spark, data_dir):
    texts = [row.text for row in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("text").limit(60).collect()]
    # Made up for the test: chains of forms, ties, capitals outside A to Z, a very long word, empty and null texts.
    texts += ["colour " * 20 + "color " * 9 + "coler " * 4 + "colar " * 4 + "COLOR", "Éclair éclair " * 4 + "eclair " * 3, None, "", "a" * 20_000 + " "] * 3
    frame = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    got = sorted(map(tuple, spelling_variants(frame).select(*COLUMNS).collect()))
    want = every_pair(texts, 5, 3)
    assert got == want and any(row[1] and row[2] != row[1] for row in want)


def test_empty_tables(spark):
    for rows in ([], [(None,), ("",), ("1 2 3",)]):
        assert spelling_variants(spark.createDataFrame(rows, "text string")).collect() == []
