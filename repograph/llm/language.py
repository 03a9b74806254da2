"""Identify languages with naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repograph.llm.tables import text_chunks

BUCKETS = 1 << 14
#: Lengths of the n-grams, in characters.
LENGTHS = (1, 2, 3)
UNKNOWN = "und"
_TURN = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_LETTER = np.array([chr(c).isalpha() for c in range(0x30000)])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Log-probability of each bucket, one column per language.
    weights: np.ndarray
    priors: np.ndarray


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of texts and, for each text, where its own begin.

    Letters are lower-cased; all else is a space."""
    points = np.frombuffer("".join(f" {text.lower()} " for text in texts).encode("utf-32-le", "replace"), "<u4")
    sizes = np.array([len(text.lower()) + 2 for text in texts])
    letters = np.where(_LETTER[np.minimum(points, len(_LETTER) - 1)], points, 32).astype(np.uint32)
    value, buckets = np.zeros(len(letters), np.uint32), []
    for n in range(max(LENGTHS)):
        value = value[: len(value) - 1] if n else value
        value = value + letters[n:] * _TURN[n]
        if n + 1 in LENGTHS:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
            bucket = (mixed >> np.uint32(32 - 14)).astype(np.int32)
            if n == 0:
                bucket[letters == 32] = BUCKETS
            buckets.append(np.r_[bucket, np.full(n, BUCKETS, np.int32)])
    return np.stack(buckets, axis=1), np.cumsum(sizes) - sizes


def train_language_model(labelled: DataFrame, rows_per_language: int = 4000) -> LanguageModel:
    """Fit the model to ``labelled`` (doc_id, text, lang) rows.

    Takes about ``rows_per_language`` rows of each language, chosen by a hash of
    their id.  Rows without language or text teach nothing."""
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = {lang: n for lang, n in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    number = {lang: i for i, lang in enumerate(languages)}
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, rows_per_language / counts[lang])])[F.col("lang")]
    chosen = rows.filter(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) < share * (1 << 30))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(languages), BUCKETS + 1), np.int64)
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                for _, chunk in text_chunks(texts.tolist()):
                    total[number[lang]] += np.bincount(_grams(chunk)[0].ravel(), minlength=BUCKETS + 1)
        yield pd.DataFrame({"counts": [total.tobytes()]})

    # The sample is bounded, so a fixed number of tasks hold its counts.
    parts = chosen.select("text", "lang").repartition(8).mapInPandas(count, "counts binary").collect()
    total = sum(np.frombuffer(part.counts, np.int64) for part in parts).reshape(len(languages), BUCKETS + 1).T[:BUCKETS] + 0.5
    weights = np.vstack([np.log(total / total.sum(axis=0)), np.zeros(len(languages))])
    return LanguageModel(languages, weights.astype(np.float32), np.log([1 / len(languages)] * len(languages)))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text of ``documents`` (doc_id, text).

    One row per input row: doc_id, lang_pred and score, the probability that the model gives
    its choice.  Texts that are null or have no letter, and all texts under a model
    without languages, get ``und`` with score 0.  Equal scores go to the first language by name."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for frame in frames:
            found, scores = np.full(len(frame), len(names) - 1), np.zeros(len(frame))
            for first, texts in text_chunks(frame.pop("text").tolist(), 500_000):
                if not model.languages:
                    continue
                buckets, begins = _grams(texts)
                total = np.stack([np.add.reduceat(model.weights[:, i][buckets].sum(axis=1, dtype=np.float64), begins) for i in range(len(names) - 1)], axis=1) + model.priors
                has_letter = np.add.reduceat((buckets[:, 0] < BUCKETS).astype(np.int64), begins) > 0
                best = total.argmax(axis=1)
                chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                own = slice(first, first + len(texts))
                found[own], scores[own] = np.where(has_letter, best, len(names) - 1), np.where(has_letter, chance, 0)
            yield frame.assign(lang_pred=names[found], score=scores)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double")


def held_out_rows() -> Column:
    """Documents set aside to measure the model: a quarter, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
