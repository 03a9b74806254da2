"""Pack tokenised documents into as few fixed-length training sequences as possible.

Packing is a bulk-synchronous best fit.  In each round the pieces are spread
over shards, and every shard sorts its pieces and open gaps by size and sweeps
them from the longest piece down: each piece takes its successor, the smallest
gap that holds it.  Pieces of one length that want the same gap are served by
rank, the gap shrinks, and the rest go on to the next larger one.  Sequences
that a shard leaves with room to spare give their pieces back, and the next
round packs those together in fewer shards.  Packing ends when one shard holds all
that is left, or when a round hardly saves any sequences.
"""

from __future__ import annotations

import json
import math
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.llm.merging import PairMerger
from repograph.llm.tables import saved, text_chunks

#: Distinct words whose token ids one Python worker remembers.
REMEMBERED_WORDS = 800_000

PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"

_encoders: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of words as packed little-endian 32-bit numbers.

    For a byte-level BPE tokenizer that lower-cases, drops white space and marks
    word ends, the ids of a text are those of its words in a row, so each distinct
    word is encoded once.  Words of Latin-1 characters are merged here, many at a
    time; the tokenizer itself encodes the rest."""

    def __init__(self, tokenizer_json: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        setting = json.loads(tokenizer_json)
        ids, end = setting["model"]["vocab"], setting["model"]["end_of_word_suffix"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in setting["model"]["merges"]]
        rules = [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)]
        self.merger = PairMerger(*(np.array(x) for x in zip(*rules)), max(ids.values()) + 1)
        self.split = regex.compile(setting["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        self.odd = re.compile(r"<\||[^\n!-~\xa1-\xff]")
        # Ids of the symbols of each byte, inside a word and at its end.
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = {chr(c).encode()[-1]: level.pre_tokenize_str(chr(c))[0][0][-1] for c in range(0x100)}
        letters |= {0xC2: level.pre_tokenize_str("\xa1")[0][0][0], 0xC3: level.pre_tokenize_str("\xe9")[0][0][0]}
        self.inside, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for byte, letter in letters.items():
            self.inside[byte], self.last[byte] = ids[letter], ids[letter + end]
        self.known = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        new = list(set().union(*split).difference(self.known))
        latin, other = new, []
        if self.odd.search("\n".join(new)):
            other = [word for word in new if self.odd.search(word)]
            latin = list(set(new).difference(other))
        for at in range(0, len(latin), 20_000):
            part = latin[at : at + 20_000]
            self.known.update(zip(part, self.merged(part)))
        for word, encoding in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = np.array(encoding.ids, "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def merged(self, words: list[str]) -> list[bytes]:
        """The ids of words that hold visible Latin-1 characters only."""
        parts = self.split.findall("\n".join(words).lower())
        ends_word = np.array([part == "\n" for part in parts], bool)
        word_of = np.cumsum(ends_word)[~ends_word]
        tokens = [part.encode() for part in parts if part != "\n"]
        data = np.frombuffer(b"".join(tokens), np.uint8)
        ends = np.cumsum([len(token) for token in tokens])
        symbol = self.inside[data]
        symbol[ends - 1] = self.last[data[ends - 1]]
        symbol, owner = self.merger.merge(symbol, np.repeat(np.arange(len(tokens)), np.diff(np.r_[0, ends])))
        cuts = (4 * np.r_[0, np.cumsum(np.bincount(word_of[owner], minlength=len(words)))]).tolist()
        ids = symbol.astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


def _encoder(tokenizer_json: bytes) -> WordEncoder:
    key = zlib.crc32(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def token_pieces(
    documents: DataFrame, tokenizer_json: bytes, capacity: int, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokenise every text, add ``end_id``, and cut what exceeds ``capacity``.

    One row per piece: id, piece (from 0), start, length and the CRC-32 of its
    ids.  A null or empty text is a single piece that holds only ``end_id``.  Ids
    may be null or repeat; each input row gets its own pieces."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        for frame in frames:
            rows = []
            for first, texts in text_chunks(frame["text"].tolist()):
                for i, ids in enumerate(encoder.encode(texts), first):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((i, k, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32"])
            out.insert(0, "id", frame["id"].take(out.pop("row")).to_numpy())
            yield out

    kind = documents.schema[id_column].dataType.simpleString()
    return (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .mapInPandas(pieces, f"id {kind}, {PIECE_SCHEMA}")
        .withColumnRenamed("id", id_column)
    )


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best fit of pieces, longest first: the sequence and offset of each.

    Gaps of one size are kept as runs of consecutive sequences, so a sweep
    moves whole groups of equal pieces at once."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    runs: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    opened = 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in runs:
                runs[gap] = []
                insort(sizes, gap)
            runs[gap].append((first, count))

    at = 0
    for length, waiting in zip(*(x[::-1].tolist() for x in np.unique(lengths, return_counts=True))):
        while waiting:
            successor = bisect_left(sizes, length)
            if successor < len(sizes):
                gap = sizes[successor]
                first, count = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], sizes[successor]
            else:
                gap, first, count = capacity, opened, -(-waiting // (capacity // length))
                opened += count
            each = gap // length
            full = min(count, waiting // each)
            part = waiting - full * each if full < count else 0
            for start, many, take in ((first, full, each), (first + full, int(part > 0), part)):
                if many:
                    rows = order[at : at + many * take]
                    sequence[rows] = np.repeat(np.arange(start, start + many), take)
                    offset[rows] = capacity - gap + np.tile(np.arange(take) * length, many)
                    at, waiting = at + many * take, waiting - many * take
                    leave(gap - take * length, start, many)
            taken = full + (part > 0)
            leave(gap, first + taken, count - taken)
    return sequence, offset


def _placer(capacity: int, spare: float):
    """The function that packs one shard; done marks the sequences that are full enough to stay."""

    def place(shard: pd.DataFrame) -> pd.DataFrame:
        number = int(shard.pop("shard").iloc[0])
        sequence, offset = best_fit(shard["length"].to_numpy(np.int64), capacity)
        filled = np.bincount(sequence, shard["length"])
        return shard.assign(
            sequence_id=(number << 28) + sequence,
            offset=offset,
            done=(filled >= capacity * (1 - spare))[sequence],
        )

    return place


def pack(pieces: DataFrame, capacity: int, shard_rows: int = 100_000, spare: float = 0.01) -> DataFrame:
    """Place pieces (a column ``length`` from 1 to ``capacity``) in sequences.

    Adds sequence_id and offset; a sequence's pieces follow each other without a
    gap from offset 0.  A shard holds about ``shard_rows`` pieces.  Sequences with more than ``spare`` of their
    room left are packed again until one shard holds all of them, or until that saves no more than
    the share ``spare`` of them: pieces that fit no gap would otherwise be dealt out for ever."""
    columns = pieces.columns
    placed_schema = pieces.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.lit(True).alias("done")).schema
    finished, waiting, level, used_shards, before = [], pieces, 0, 0, math.inf
    while True:
        rows = waiting.count()
        shards = max(1, -(-rows // shard_rows))

        # Shards are numbered on from round to round, so that no two sequences share an id.
        dealt = waiting.withColumn("shard", F.pmod(F.xxhash64(*columns, F.lit(level)), F.lit(shards)) + F.lit(used_shards))
        placed = saved(dealt.groupBy("shard").applyInPandas(_placer(capacity, spare), placed_schema), "packed")
        if shards == 1 or placed.filter("offset = 0").count() >= before * (1 - spare):
            finished.append(placed.drop("done"))
            break
        finished.append(placed.filter("done").drop("done"))
        before = placed.filter("offset = 0 AND NOT done").count()
        waiting, level, used_shards = placed.filter("NOT done").select(*columns), level + 1, used_shards + shards
    result = finished[0]
    for more in finished[1:]:
        result = result.unionByName(more)
    return result


def pack_documents(documents: DataFrame, tokenizer_json: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and pack all of them.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset.  Other columns are ignored; an empty table gives an empty result."""
    return pack(saved(token_pieces(documents, tokenizer_json, capacity, end_id), "pieces"), capacity)
