"""Find near-duplicate documents by the similarity of their word shingles.

1. Each document's set of five-word shingles gives a MinHash signature of 24
   values of 32 bits.  Documents with equal sets become one representative.
2. Signatures that differ in at most 15 values are found by a multi-index join:
   of eight chunks of three values, at least one then has at most one error, so
   two documents share one of the chunk's three pairs of values.
3. Each document first meets the smallest one that it shares many value pairs
   with, which connects most near copies at a cost in proportion to their number.
4. Of the documents that share a value pair, only those not yet connected are
   candidates.  Candidates form clusters, and each cluster compares the full
   shingle sets of its unconnected members in blocks.  Only links that reach the
   wanted similarity survive, and they give the groups.

A pair at the least similarity of 0.75 exceeds the signature distance with a
probability of about 2 in 100,000; more similar pairs far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repograph.llm.components import connected_components
from repograph.llm.tables import saved, text_chunks, whole_groups

SHINGLE_WORDS = 5
CHUNKS, CHUNK_VALUES = 8, 3
SIGNATURE = CHUNKS * CHUNK_VALUES
#: The largest distance that leaves one chunk with at most one error.
DISTANCE = 2 * CHUNKS - 1
#: Of 24 value pairs, documents with a similarity of 0.75 share 13 on average, and at least this many nearly always.
MANY_KEYS = 6
#: Documents and shingles that one block of a hot group holds.
BLOCK_ROWS, BLOCK_SHINGLES = 512, 400_000

_draw = np.random.default_rng(20240229)
_BYTE = _draw.integers(1, 2**63, 256, np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_POWER = np.uint64(0x5851F42D4C957F2D)
_PLACE = _draw.integers(1, 2**63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_TURN = _draw.integers(1, 2**63, SIGNATURE, np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts and the number of its text.

    Words are split at ASCII white space and A-Z are lower-cased."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    sizes = np.array([len(text) + 1 for text in encoded])
    gap = _SPACE[data]
    begins = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
    ends = np.flatnonzero(gap & ~np.r_[True, gap[:-1]])
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # A word's hash depends on its bytes and their places in it.
    place = np.arange(len(data)) - np.repeat(np.r_[0, begins], np.diff(np.r_[0, begins, len(data)]))
    widest = int((ends - begins).max())
    powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(widest, _POWER)])
    value = _BYTE[data] * powers[np.minimum(place, widest)]
    value[gap] = 0
    word = _mixed(np.add.reduceat(value, begins) + (ends - begins).astype(np.uint64))
    return word, np.searchsorted(np.cumsum(sizes), begins, "right")


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, text after text and sorted, and
    how many each has.

    A text with fewer than five words has one shingle, all of its words; one without
    words has none."""
    word, owner = word_hashes(texts)
    if not len(word):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    words = np.bincount(owner, minlength=len(texts))
    total = np.zeros(len(word), np.uint64)
    for i in range(min(SHINGLE_WORDS, len(word))):
        total[: len(word) - i] += word[i:] * _PLACE[i]
    first = np.cumsum(words) - words
    inside = np.arange(len(word)) - first[owner]
    whole = inside <= words[owner] - SHINGLE_WORDS
    for text in np.flatnonzero((words > 0) & (words < SHINGLE_WORDS)):
        own = slice(first[text], first[text] + words[text])
        total[own.start] = (word[own] * _PLACE[: words[text]]).sum(dtype=np.uint64) + np.uint64(words[text])
        whole[own.start] = True
    shingle, owner = _mixed(total[whole]), owner[whole]
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    new = np.r_[True, (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])]
    return shingle[new], np.bincount(owner[new], minlength=len(texts))


def _sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Set size, set identity and signature of every text."""
    for frame in frames:
        parts = []
        for _, texts in text_chunks(frame["text"].tolist()):
            shingle, counts = shingle_sets(texts)
            full = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[full]
            set_id, signature = np.zeros(len(texts), np.uint64), np.zeros((len(texts), SIGNATURE), np.uint32)
            if len(full):
                set_id[full] = np.add.reduceat(_mixed(shingle ^ _TURN[0]), starts)
                for k, turn in enumerate(_TURN):
                    turned = ((shingle ^ (shingle >> np.uint64(29))) * turn) >> np.uint64(32)
                    signature[full, k] = np.minimum.reduceat(turned.astype(np.uint32), starts)
            parts.append((counts, set_id.view(np.int64), signature.view(np.int32)))
        sizes, ids, signatures = (np.concatenate(x) for x in zip(*parts)) if parts else ([], [], np.zeros((0, 1)))
        yield pd.DataFrame({"doc_id": frame["doc_id"], "n_shingles": sizes, "set_id": ids, "signature": list(signatures)})


def _blocks(rows: Column, weight: Column) -> Column:
    """Into how many blocks so many documents with so many shingles are cut."""
    return F.greatest(F.ceil(rows / BLOCK_ROWS), F.ceil(weight / BLOCK_SHINGLES))


def _in_block_pairs(rows: DataFrame, key: str) -> DataFrame:
    """Deal the rows (``key``, doc_id, connected, weight) of each key into pairs of blocks, so
    that every two rows that are not ``connected`` to the same document meet in one pair.

    The key's largest connected set needs no comparison within itself: its blocks meet those of
    the other rows only.  A key whose rows are all connected is left out."""
    sets = rows.groupBy(key, "connected").agg(F.count("*").alias("rows"), F.sum("weight").alias("weight"))
    sizes = sets.groupBy(key).agg(
        F.max(F.struct("rows", "weight", "connected")).alias("most"), F.sum("rows").alias("rows"), F.sum("weight").alias("weight")
    )
    single = _blocks(F.col("rows"), F.col("weight")) <= 1
    others = _blocks(F.col("rows") - F.col("most.rows"), F.col("weight") - F.col("most.weight"))
    dealt = saved(
        sizes.filter("rows > most.rows").select(
            key,
            F.when(~single, F.col("most.connected")).alias("largest"),
            F.when(single, 0).otherwise(_blocks(F.col("most.rows"), F.col("most.weight"))).alias("largest_blocks"),
            F.when(single, 1).otherwise(others).alias("other_blocks"),
        ),
        "blocks",
    )
    # The blocks of the other rows come first.
    place, largest = F.xxhash64("doc_id"), F.coalesce(F.col("connected") == F.col("largest"), F.lit(False))
    own = F.when(largest, F.col("other_blocks") + F.pmod(place, F.greatest("largest_blocks", F.lit(1)))).otherwise(F.pmod(place, "other_blocks"))
    meets = F.col("other_blocks") + F.when(largest, 0).otherwise(F.col("largest_blocks"))
    return (
        rows.join(dealt, key)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), meets - 1)))
        .select(key, "doc_id", "connected", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def _least_linked(rows: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least row that each row reaches over the links a-b."""
    label = np.arange(rows)
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _similar_signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within each group of documents that share a value pair, join those that are not yet
    connected and whose signatures are near: one row per document that is not its cluster's first."""
    keys = ["key", "low", "high"]
    for frame in whole_groups(frames, keys):
        signature, connected = np.stack(frame["signature"].to_numpy()), frame["connected"].to_numpy()
        change = np.flatnonzero((frame[keys].to_numpy()[1:] != frame[keys].to_numpy()[:-1]).any(axis=1)) + 1
        bounds = np.r_[0, change, len(frame)]
        last = np.repeat(bounds[1:], np.diff(bounds))
        at, step, found = np.arange(len(frame)), 0, []
        while True:
            step += 1
            at = at[at + step < last[at]]
            if not len(at):
                break
            open_ = at[connected[at] != connected[at + step]]
            open_ = open_[(signature[open_] == signature[open_ + step]).sum(axis=1) >= SIGNATURE - DISTANCE]
            found.append((open_, open_ + step))
        if found:
            label = _least_linked(len(frame), *(np.concatenate(x) for x in zip(*found)))
            more = np.flatnonzero(label != np.arange(len(frame)))
            ids = frame["doc_id"].to_numpy()
            yield pd.DataFrame({"a": ids[more], "b": ids[label[more]]})


def _similar_sets(similarity: float):
    """Compare the shingle sets of each cluster's block pair; links as above."""
    hundredths = round(100 * similarity)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["component_id", "low", "high"]):
            for _, group in frame.groupby(["component_id", "low", "high"], sort=False):
                shingle, counts = shingle_sets(group["text"].tolist())
                _, column, times = np.unique(shingle, return_inverse=True, return_counts=True)
                shared = times[column] > 1
                row, column = np.repeat(np.arange(len(group)), counts)[shared], column[shared]
                order = np.argsort(column, kind="stable")
                row, column = row[order], np.cumsum(np.r_[0, np.diff(column[order]) > 0]) if shared.any() else column
                common = np.zeros((len(group), len(group)), np.float32)
                for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
                    part = slice(*np.searchsorted(column, [start, start + 4096]))
                    there = np.zeros((len(group), 4096), np.float32)
                    there[row[part], column[part] - start] = 1
                    common += there @ there.T
                union = counts[:, None] + counts[None, :] - common
                a, b = np.nonzero(np.triu(100 * common >= hundredths * union, 1))
                label = _least_linked(len(group), a, b)
                more = np.flatnonzero(label != np.arange(len(group)))
                ids = group["doc_id"].to_numpy()
                yield pd.DataFrame({"a": ids[more], "b": ids[label[more]]})

    return compare


def _with_first(keyed: DataFrame) -> DataFrame:
    """Blocks (component_id, doc_id, low, high) in which each document of ``keyed`` (doc_id,
    weight, key) meets the smallest document of the keys that it shares with it, if there are
    many; of several such documents, the one with most shared keys."""
    first = saved(keyed.groupBy("key").agg(F.count("*").alias("rows"), F.min("doc_id").alias("first")).filter("rows > 1").drop("rows"), "first")
    nearest = (
        keyed.join(first, "key")
        .filter("doc_id <> first")
        .groupBy("doc_id", "weight", "first")
        .agg(F.count("*").alias("keys"))
        .groupBy("doc_id", "weight")
        .agg(F.max(F.struct("keys", "first")).alias("best"))
        .filter(F.col("best.keys") >= MANY_KEYS)
        .select("doc_id", "weight", F.col("best.first").alias("component_id"))
    )
    nearest = saved(nearest, "nearest")
    sizes = nearest.groupBy("component_id").agg(_blocks(F.count("*"), F.sum("weight")).alias("blocks"))
    sizes = saved(sizes, "blocks")
    others = nearest.join(sizes, "component_id").select("component_id", "doc_id", F.pmod(F.xxhash64("doc_id"), "blocks").alias("low"))
    itself = sizes.select("component_id", F.col("component_id").alias("doc_id"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("low"))
    return others.unionByName(itself).withColumn("high", F.col("low"))


def near_duplicate_groups(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Group the documents (doc_id, text) whose shingle sets have a Jaccard similarity of
    at least ``similarity`` (0.75 or more), directly or through others.

    One row per input row: doc_id, n_shingles, component_id (the smallest doc_id of
    the group) and kept (whether doc_id is that one).  Texts without words, null ones
    included, stand alone.  Rows that share an id are one document.  A row without id
    stands alone and is kept, with a null component_id."""
    if similarity < 0.75:
        raise ValueError("the signature distance covers similarities of 0.75 and more only")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = saved(
        texts.mapInPandas(_sketch, "doc_id long, n_shingles long, set_id long, signature array<int>"), "sketches"
    )
    full = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = full.groupBy("n_shingles", "set_id").agg(F.min("doc_id").alias("first_id"))
    # Any document of an equal set has the same signature.
    chosen = full.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    chosen = saved(chosen.select("doc_id", F.col("n_shingles").alias("weight"), "signature"), "chosen")

    def links(placed: DataFrame) -> DataFrame:
        """Links between documents that are similar enough and share a block pair."""
        compared = placed.select("component_id", "doc_id", "low", "high").join(texts, "doc_id").repartition("component_id", "low", "high")
        return saved(compared.sortWithinPartitions("component_id", "low", "high").mapInPandas(_similar_sets(similarity), "a long, b long"), "links")

    pairs = [(chunk * CHUNK_VALUES + i, chunk * CHUNK_VALUES + j) for chunk in range(CHUNKS) for i, j in ((0, 1), (0, 2), (1, 2))]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("signature")[i], F.col("signature")[j]) for k, (i, j) in enumerate(pairs)])
    early = connected_components(links(_with_first(chosen.select("doc_id", "weight", F.explode(keys).alias("key")))))

    chosen = chosen.join(early, F.col("id") == F.col("doc_id"), "left").withColumn("connected", F.coalesce("component_id", "doc_id"))
    chosen = saved(chosen.drop("id", "component_id"), "chosen")
    members = _in_block_pairs(chosen.select("doc_id", "connected", F.lit(0).alias("weight"), F.explode(keys).alias("key")), "key")
    candidates = (
        members.join(chosen.select("doc_id", "signature"), "doc_id")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
        .mapInPandas(_similar_signatures, "a long, b long")
    )
    clusters = connected_components(candidates).join(chosen, F.col("id") == F.col("doc_id"))
    late = links(_in_block_pairs(clusters.select("component_id", "doc_id", "connected", "weight"), "component_id"))
    groups = connected_components(late.unionByName(early.select(F.col("id").alias("a"), F.col("component_id").alias("b"))))

    reached = first.join(groups, F.col("first_id") == F.col("id"), "left").select(
        "n_shingles", "set_id", F.coalesce("component_id", "first_id").alias("component_id")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_id")
        .join(reached, ["n_shingles", "set_id"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
