"""Count the tokens of texts by merging symbol pairs in numpy.

All distinct pre-tokens of a batch lie in one ragged array of symbols.  Each
pass finds every pre-token's lowest-rank pair and merges it everywhere at once,
until no pair is left; the surviving symbols are the tokens.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.llm.merging import PairMerger
from repograph.llm.tables import text_chunks

SPACE = "▁"
#: Distinct pre-tokens whose counts one Python worker remembers.
REMEMBERED = 500_000

_counters: dict[int, "PieceCounter"] = {}


class PieceCounter:
    """Token counts under a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        special = [self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i) for i in range(size)]
        pieces = {self.processor.id_to_piece(i): i for i in range(size) if not special[i]}
        inner = [piece for piece in pieces if len(piece) > 1]
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in inner):
            raise ValueError("the model joins symbols across white space")
        if self.processor.normalize("a\n") != SPACE + "a\n":
            raise ValueError("the model does not put one space before each text, or changes line breaks")
        # One rank per distinct score: the best score has rank 0.
        scores = sorted({self.processor.get_score(pieces[piece]) for piece in inner}, reverse=True)
        ranks = {score: rank for rank, score in enumerate(scores)}
        rules = [
            (pieces[a], pieces[b], ranks[self.processor.get_score(pieces[piece])], pieces[piece])
            for piece in inner
            for cut in range(1, len(piece))
            if (a := piece[:cut]) in pieces and (b := piece[cut:]) in pieces
        ]
        self.merger = PairMerger(*(np.array(x) for x in zip(*rules)), size + 1)
        # Of every code point: its symbol, and the bytes that stand for an unknown one.
        self.symbol = np.full(0x110000, size, np.int64)
        self.extra = np.repeat([0, 1, 2, 3], [0x80, 0x780, 0xF800, 0x100000])
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)], self.extra[ord(piece)] = i, 0
        self.split = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*")
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, as the model's own library counts them."""
        split = [self.pretokens(self.processor.normalize(text)) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            self.known.update(zip(part, self.survivors(part).tolist()))
        return [sum(map(self.known.__getitem__, words)) for words in split]

    def pretokens(self, text: str) -> list[str]:
        """Parts of a normalised text that no merge joins.  A part is written without
        its first space sign; one that follows a line break keeps the break instead."""
        if SPACE * 2 in text:
            return [part.removeprefix(SPACE) for part in self.split.findall(text)]
        return text[1:].replace("\n", SPACE + "\n").split(SPACE) if text else []

    def survivors(self, parts: list[str]) -> np.ndarray:
        """Symbols left of each part after all merges."""
        parts = [part if part[:1] == "\n" else SPACE + part for part in parts]
        points = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
        owner = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
        extra = np.bincount(owner, self.extra[points], len(parts)).astype(np.int64)
        return extra + np.bincount(self.merger.merge(self.symbol[points], owner)[1], minlength=len(parts))


def _counter(model: bytes) -> PieceCounter:
    key = zlib.crc32(model)
    if key not in _counters:
        _counters[key] = PieceCounter(model)
    return _counters[key]


def count_tokens(documents: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every whole text of ``documents`` (doc_id, text).

    One row per input row: doc_id, n_bytes, n_tokens and whether n_tokens exceeds
    ``limit``.  Null counts as empty, which has no tokens; other columns are
    ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(shared.value)
        for frame in frames:
            tokens = [n for _, texts in text_chunks(frame.pop("text").tolist()) for n in counter.count(texts)]
            yield frame.assign(n_tokens=np.array(tokens, np.int64))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
        .mapInPandas(counted, f"doc_id {kind}, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
