"""Find personal data, and the terms that would give it away.

Patterns find the protected entities: addresses, card and phone numbers.  A term that
mostly stands next to one entity reveals it even after the entity is masked.  How much it
reveals is its pointwise mutual information with the entity as a share of the
entity's own information, estimated from the whole corpus.  Terms above the
disclosure threshold are removed wherever they stand, and entities are generalised to
their kind.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.llm.near_duplicates import word_hashes
from repograph.llm.tables import WORD, saved, text_chunks

KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans of revealing terms.
TERM = "term"
#: Words on either side that count as next to an entity.
NEAR_WORDS = 5
#: Size of the filter that picks the words worth counting.
FILTER_BITS = 1 << 20

# A run of address characters either goes on with a domain or holds no address at all.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++(?:(\.[0-9]+)(\.[0-9]+)(\.[0-9]+))?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all protected entities, by kind and start, in code points."""
    found = []
    if "@" in text:
        found += [("email", m.start(), m.end()) for m in _EMAIL.finditer(text) if m[1]]
    for m in _IP.finditer(text) if "." in text else ():
        if m[1] and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def _neighbours(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """Words within NEAR_WORDS of a span, with their places."""
    left, right = start, end
    width = 200  # enough for most; doubled until it holds the words or meets the text's end
    while True:
        before = list(WORD.finditer(text, max(0, left - width), left))
        if len(before) > NEAR_WORDS or left - width <= 0:
            break
        width *= 2
    width = 200
    while True:
        after = list(WORD.finditer(text, right, min(len(text), right + width)))
        if len(after) > NEAR_WORDS or right + width >= len(text):
            break
        width *= 2
    return [(m[0], m.start(), m.end()) for m in before[-NEAR_WORDS:] + after[:NEAR_WORDS]]


def _without(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with blanks in place of its entities, so that what touches one is a word of its own."""
    parts, at = [], 0
    for start, end in sorted((start, end) for _, start, end in spans):
        if end > at:
            parts += [text[at:start], " " * (end - max(at, start))]
            at = end
    return "".join(parts) + text[at:]


def _mentions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text in frame.pop("text"):
            text = text or ""
            spans = entities(text)
            near = []
            for kind, start, end in spans:
                words = [word for word in _neighbours(text, start, end) if not any(a < word[2] and word[1] < b for _, a, b in spans)]
                hashes = word_hashes([word for word, _, _ in words])[0].view(np.int64).tolist() if words else []
                context = zlib.crc32(repr(hashes).encode())
                near += [{"entity": text[start:end], "word": h, "start": a, "end": b, "context": context} for h, (_, a, b) in zip(hashes, words)]
            rows.append([near])
        yield pd.DataFrame(rows, columns=["near"])


def _count_words(wanted: np.ndarray):
    """Count the words that pass the filter ``wanted``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, texts in text_chunks(frame["text"].tolist()):
                words = word_hashes([_without(text, entities(text)) for text in texts])[0]
                words, times = np.unique(words[wanted[words % np.uint64(FILTER_BITS)]], return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "times": times})

    return count


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _find_places(wanted: np.ndarray):
    """Describe the entities of every text, and find the places of the words that pass the filter ``wanted``."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for _, texts in text_chunks(frame.pop("text").tolist()):
                spans = [entities(text) for text in texts]
                bare = [_without(text, own) for text, own in zip(texts, spans)]
                words, owner = word_hashes(bare)
                chosen = wanted[words % np.uint64(FILTER_BITS)]
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                for whole, text, own, first, end in zip(texts, bare, spans, bounds, bounds[1:]):
                    hits, places = np.flatnonzero(chosen[first:end]), []
                    if len(hits):
                        at = [m.span() for m in WORD.finditer(text)]
                        places = [{"word": int(h), "start": at[i][0], "end": at[i][1]} for i, h in zip(hits, words[first:end][hits].view(np.int64))]
                    base = ",".join(f"{kind}:{a}:{b}" for kind, a, b in own)
                    rows.append([*(sum(kind == k for k, _, _ in own) for kind in KINDS), _sha256(base), base, _sha256(whole), places])
            names = [*(f"n_{kind}" for kind in KINDS), "base_sha256", "base", "text_sha256", "places"]
            yield pd.concat([frame.reset_index(drop=True), pd.DataFrame(rows, columns=names)], axis=1)

    return find


def _filter_of(words: DataFrame) -> np.ndarray:
    """A filter that the ``word`` column passes; at most FILTER_BITS numbers, whatever the corpus."""
    wanted = np.zeros(FILTER_BITS, bool)
    wanted[[row[0] for row in words.select(F.pmod("word", F.lit(FILTER_BITS))).distinct().collect()]] = True
    return wanted


def find_personal_data(documents: DataFrame, threshold: float = 0.9, min_contexts: int = 3) -> DataFrame:
    """Find the personal data in every whole text of ``documents`` (doc_id, text).

    A term counts as revealing if it stands next to the entity in at least
    ``min_contexts`` different surroundings and its disclosure reaches ``threshold``
    (1: it stands nowhere else).  It is then marked in every text, also far from the entity.  Copies of a text count as often as they occur, but as one
    surrounding.  One row per input row: doc_id, the number of entities of
    each kind, base_sha256 (of the entities' spans) and spans, written kind:start:end and
    joined by commas, revealing terms last, and text_sha256, which tells the texts of a repeated id apart.  Null texts have none.  Ids may be null or repeat."""
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    near = "array<struct<entity: string, word: long, start: long, end: long, context: long>>"
    near_entities = saved(documents.select("text").mapInPandas(_mentions, f"near {near}").withColumn("row", F.monotonically_increasing_id()), "mentions")
    mentions = near_entities.select("row", F.inline("near"))
    together = F.countDistinct("row", "start").alias("together")  # places, as in the totals below
    pairs = saved(mentions.groupBy("entity", "word").agg(together, F.countDistinct("context").alias("contexts")).filter(F.col("contexts") >= min_contexts), "pairs")

    shared = spark.sparkContext.broadcast(_filter_of(pairs))
    totals = documents.select("text").mapInPandas(lambda frames: _count_words(shared.value)(frames), "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    entity_times = mentions.select("row", "entity", "context").distinct().groupBy("entity").agg(F.count("*").alias("entity_times"))
    size = near_entities.count()
    own = -F.log(F.least(F.col("entity_times") / max(size, 1), F.lit(0.5)))
    mutual = F.log(F.least(F.col("together") / F.col("times"), F.lit(1.0))) + own
    revealing = saved(pairs.join(totals, "word").join(entity_times, "entity").filter(mutual / own >= threshold).select("word").distinct(), "revealing")

    marked = spark.sparkContext.broadcast(_filter_of(revealing))
    layout = f"doc_id {kind}, {counts}, base_sha256 string, base string, text_sha256 string, places array<struct<word: long, start: long, end: long>>"
    found = saved(documents.select("doc_id", "text").mapInPandas(lambda frames: _find_places(marked.value)(frames), layout).withColumn("row", F.monotonically_increasing_id()), "places")
    terms = (
        found.select("row", F.inline("places"))
        .join(revealing, "word", "left_semi")
        .groupBy(F.col("row").alias("of"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("terms"))
    )
    term_spans = F.transform("terms", lambda t: F.concat_ws(":", F.lit(TERM), t["start"], t["end"]))
    return found.join(terms, F.col("row") == F.col("of"), "left").select(
        "doc_id", *(f"n_{k}" for k in KINDS), "base_sha256",
        F.array_join(F.concat(F.when(F.col("base") != "", F.array("base")).otherwise(F.array().cast("array<string>")), F.coalesce(term_spans, F.array().cast("array<string>"))), ",").alias("spans"),
        "text_sha256",
    )


def sanitised(text: str | None, spans: str) -> str | None:
    """``text`` with its entities generalised to ``<kind>`` and its revealing terms removed."""
    if not text or not spans:
        return text
    parts, at = [], 0
    for start, end, kind in sorted((int(start), int(end), kind) for kind, start, end in (span.split(":") for span in spans.split(","))):
        if end > at:
            parts += [text[at:start], "" if kind == TERM else f"<{kind}>"]
            at = end
    return "".join(parts) + text[at:]


def sanitise(documents: DataFrame, personal_data: DataFrame) -> DataFrame:
    """Replace text in ``documents`` by its sanitised form, given the result of :func:`find_personal_data`.

    Rows are matched by id and text, so null and repeated ids get their own spans and each row stays one."""
    spans = personal_data.groupBy(F.col("doc_id").alias("_of"), F.col("text_sha256").alias("_sha256")).agg(F.first("spans").alias("_spans"))
    same = F.col("doc_id").eqNullSafe(F.col("_of")) & (F.sha2(F.coalesce("text", F.lit("")), 256) == F.col("_sha256"))
    clean = F.pandas_udf(lambda texts, spans: pd.Series([sanitised(t, s or "") for t, s in zip(texts, spans)], dtype=object), "string")
    return documents.join(spans, same, "left").withColumn("text", clean("text", "_spans")).select(documents.columns)
