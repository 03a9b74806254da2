"""Spelling variants of a corpus' words: words that one inserted, deleted or replaced letter tells apart.

Words are decomposed into grams of variable length.  A dictionary holds the grams that are
frequent among the words; a gram grows while it is in the dictionary, so frequent letters come
in longer grams and rare ones stay alone.  Whether a gram ends depends on its own letters only.

One edit therefore spares all grams that end before it and, decomposed from the end, all that
begin after it.  For each place of an edit a word is listed under the letters that its spared grams cover,
such as ``com*sion``, kept as a hash.  Two words one edit apart share such a list, whatever the edit, so
merging the lists finds all of them.  The few further pairs differ by more in the short rest of their
letters, which is listed too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.llm.tables import saved, text_chunks

#: A run of Latin letters.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
CAPITALS = {letter: letter + 32 for letter in range(ord("A"), ord("Z") + 1)}
LONGEST_GRAM = 3
# Share of all letters at which a gram counts as frequent; so fewer than 1 / share grams of a length do.
FREQUENT_SHARE = 0.002
PRIME = 2**61 - 1


def count_words(documents: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word, n`` of all words in whole texts; only A to Z are lower-cased.  Null texts have no words."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, texts in text_chunks(frame["text"].tolist()):
                found = Counter()
                for run, n in Counter(run for text in texts for run in LETTERS.findall(text)).items():
                    if len(run) >= least_letters:
                        found[run.translate(CAPITALS)] += n
                yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())}, dtype=object)

    counts = documents.select("text").mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def frequent_grams(words: DataFrame, longest: int = LONGEST_GRAM, share: float = FREQUENT_SHARE) -> frozenset[str]:
    """Grams shorter than ``longest`` that make up at least ``share`` of all letters' grams."""
    grams = F.flatten(
        F.array(
            *[
                F.transform(F.sequence(F.lit(1), F.length("word") - (size - 1)), lambda i, size=size: F.substring("word", i, size))
                for size in range(1, longest)
            ]
        )
    )
    total = words.agg(F.sum(F.length("word"))).first()[0] or 0
    counted = words.where(F.length("word") >= longest).select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return frozenset(row.gram for row in counted.where(F.col("count") >= max(share * total, 1)).collect())


def gram_ends(word: str, frequent: frozenset[str], longest: int = LONGEST_GRAM) -> list[int]:
    """Where the grams of ``word`` end, from its start on.  A gram that the word's end cuts off doesn't count."""
    ends, start = [0], 0
    for end in range(1, len(word) + 1):
        if end - start == longest or word[start:end] not in frequent:
            ends.append(end)
            start = end
    return ends


def _hashes(letters: str) -> list[int]:
    """A hash of every beginning of ``letters``."""
    hashes = [0]
    for letter in letters:
        hashes.append((hashes[-1] * 1_000_003 + ord(letter)) % PRIME)
    return hashes


def spared_letters(word: str, frequent: frozenset[str], mirrored: frozenset[str], longest: int = LONGEST_GRAM) -> set[tuple[int, str]]:
    """For every place of an edit, a hash of the letters in grams that it doesn't affect, and the few letters between these."""
    size = len(word)
    starts, ends = _hashes(word), _hashes(word[::-1])
    before, after = [0] * (size + 1), [0] * (size + 1)
    # The letters spared before place i are the first before[i], those from place i on the last after[i].
    for end in gram_ends(word, frequent, longest):
        before[end] = end
    for end in gram_ends(word[::-1], mirrored, longest):
        after[size - end] = end
    for i in range(1, size + 1):
        before[i] = before[i] or before[i - 1]
        after[size - i] = after[size - i] or after[size - i + 1]
    places = [(i, i) for i in range(size + 1)] + [(i, i + 1) for i in range(size)]
    return {
        ((starts[before[i]] * 998_244_353 + ends[after[j]]) % PRIME, word[before[i] : size - after[j]]) for i, j in places
    }


def near_words(words: DataFrame, longest: int = LONGEST_GRAM) -> DataFrame:
    """All pairs of ``words`` (word, n) that one edit tells apart: ``word, n, near, near_n``, in both directions."""
    frequent = frequent_grams(words, longest)
    mirrored = frozenset(gram[::-1] for gram in frequent)

    def entries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [
                (number, *entry)
                for number, word in zip(frame["number"], frame["word"])
                for entry in spared_letters(word, frequent, mirrored, longest)
            ]
            yield pd.DataFrame(rows, columns=["number", "spared", "rest"])

    numbered = saved(words.withColumn("number", F.monotonically_increasing_id()), "numbered-words")
    index = numbered.select("number", "word").mapInPandas(entries, "number long, spared long, rest string")
    index = saved(index, "spelling-index")
    other = index.select("spared", F.col("number").alias("near"), F.col("rest").alias("near_rest"))
    pairs = (
        index.join(other, "spared")
        .where((F.col("number") < F.col("near")) & (F.levenshtein("rest", "near_rest", 1) == 1))
        .select("number", "near")
        .distinct()
    )
    pairs = saved(pairs, "near-words")
    near = numbered.select(F.col("number").alias("near"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    return (
        pairs.unionByName(pairs.select(F.col("near").alias("number"), F.col("number").alias("near")))
        .join(near, "near")
        .join(numbered, "number")
        .where(F.levenshtein("word", "near_word", 1) == 1)
        .select("word", "n", F.col("near_word").alias("near"), "near_n")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word of ``forms`` (word, form) ends when forms are followed.

    A form is at least twice as frequent as its word, so chains are short; each round doubles what is followed."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        joined = roots.join(further, F.col("root") == F.col("_word"), "left")
        moved = saved(joined.select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "spelling-roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(documents: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Each word of ``documents`` (text) with the common form that it probably misspells.

    Returns ``word, form, root, n, n_near, form_n`` for every word of at least ``least_letters``
    letters and ``least_count`` occurrences.  ``form`` is the most frequent word one edit away
    (of ties, the first in code-point order) if it occurs at least twice as often, else null;
    ``root`` follows forms to the last one; ``n_near`` counts the words one edit away.

    Repeated rows count each time; null and empty texts and empty tables have no words."""
    words = saved(count_words(documents, least_letters, least_count), "words")
    best = (
        near_words(words)
        .groupBy("word", "n")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
        .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n"), (-F.col("best.rank") >= 2 * F.col("n")).alias("common"))
    )
    best = saved(best, "spelling-forms")
    roots = follow_forms(best.where("common"))
    common = F.coalesce("common", F.lit(False))
    return (
        words.join(best, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word",
            F.when(common, F.col("form")).alias("form"),
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("form_n")).alias("form_n"),
        )
    )
