"""Exact BM25 search over an inverted index, with block-max pruning.

The documents are read in shards, each with its own inverted index but scored with the
statistics of the whole corpus, so that the shards' best matches merge exactly.  Documents are never copied or
shuffled: queries go to them in blocks of bounded size.  In a shard, a query's terms are read from the rarest on.  Once the terms left cannot lift a new
document over the worst of the best matches so far, only blocks of documents whose
upper bound still reaches it are looked at, and the rest are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repograph.llm.near_duplicates import word_hashes
from repograph.llm.tables import saved, text_chunks

K1, B = 1.2, 0.75
#: Documents in a block that shares one upper bound per term.
BLOCK = 64
#: Documents of a shard, and their terms, from which on the next one starts.
SHARD_ROWS, SHARD_TERMS = 8_192, 6_000_000
#: Postings that a query reads between two looks at the worst of its best matches, about.
GROUP_POSTINGS = 65_536
#: Terms of the queries that are sent out together, about.
QUERY_TERMS = 1_000_000
#: Scores are whole multiples of one part of this, so their sums don't depend on the order of the terms.
SCORE_PARTS = 2.0**30


def _terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct terms of every text as packed 64-bit hashes, and how often each occurs."""
    for frame in frames:
        terms, times, lengths = [], [], []
        for _, texts in text_chunks(frame["text"].tolist()):
            word, owner = word_hashes(texts)
            order = np.lexsort((word, owner))
            word, owner = word[order], owner[order]
            new = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])]) if len(word) else np.zeros(0, np.int64)
            count = np.diff(np.r_[new, len(word)]).astype(np.int32)
            cuts = np.searchsorted(owner[new], np.arange(len(texts) + 1))
            for a, b in zip(cuts, cuts[1:]):
                terms.append(word[new[a:b]].tobytes())
                times.append(count[a:b].tobytes())
                lengths.append(int(count[a:b].sum()))
        yield pd.DataFrame({"doc_id": frame["doc_id"], "terms": terms, "times": times, "words": lengths})


def _places(bounds: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """The places of all entries of some lists, of which list i lies at bounds[i] to bounds[i + 1]."""
    sizes = bounds[lists + 1] - bounds[lists]
    ends = np.cumsum(sizes)
    return np.arange(sizes.sum()) + np.repeat(bounds[lists] - ends + sizes, sizes)


def _places_among(asked: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The place of each term in the sorted ``asked`` ones, -1 if it is none of them."""
    place = np.minimum(np.searchsorted(asked, terms), len(asked) - 1)
    return np.where(asked[place] == terms, place, -1).astype(np.int32)


class Shard:
    """Postings of one shard: for each term its documents and their scores, and the best
    score in each block of documents."""

    def __init__(self, ids: np.ndarray, terms: list[np.ndarray], times: list[np.ndarray], idf: dict, mean_words: float):
        words = np.array([count.sum() for count in times], np.float64)
        document = np.repeat(np.arange(len(ids), dtype=np.int32), [len(x) for x in terms])
        # Terms are held by their place among the asked ones, in half the memory; others are dropped at once.
        place = np.concatenate([_places_among(idf["term"], x) for x in terms])
        known = place >= 0
        order = np.flatnonzero(known)
        order = order[np.argsort(place[order], kind="stable")]
        place, count = place[order], np.concatenate(times)[order]
        self.ids, self.document = ids, document[order]
        del document, known, order
        at, starts = np.unique(place, return_index=True)
        self.term, self.bounds = idf["term"][at], np.r_[starts, len(place)]
        self.score = idf["idf"][place] * count * (K1 + 1) / (count + K1 * (1 - B + B * words[self.document] / max(mean_words, 1e-9)))
        del place, count
        self.score *= SCORE_PARTS
        np.rint(self.score, out=self.score)
        self.score /= SCORE_PARTS
        cell = np.repeat(np.arange(len(self.term)), np.diff(self.bounds)) * (1 + len(ids) // BLOCK) + self.document // BLOCK
        new = np.flatnonzero(np.r_[True, np.diff(cell) > 0]) if len(cell) else np.zeros(0, np.int64)
        self.block_best = np.maximum.reduceat(self.score, new) if len(new) else self.score
        self.block = self.document[new] // BLOCK
        self.block_bounds = np.searchsorted(new, self.bounds)
        self.best = np.maximum.reduceat(self.score, starts) if len(starts) else self.score

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents for the query's distinct terms, ties to the smallest id."""
        at = np.searchsorted(self.term, query)
        at = at[np.r_[self.term, 0][at] == query] if len(self.term) else at[:0]
        at = np.unique(at[at < len(self.term)])
        at = at[np.argsort(-self.best[at], kind="stable")]
        rest = np.r_[np.cumsum(self.best[at][::-1])[::-1], 0.0]
        # Terms are read in groups of about as many postings, so many rare ones at once.
        group = np.cumsum(self.bounds[at + 1] - self.bounds[at]) // GROUP_POSTINGS
        groups = np.split(at, np.flatnonzero(np.diff(group)) + 1)
        total, floor, n = np.zeros(len(self.ids)), 0.0, 0
        for read, terms in enumerate(groups):
            if n and len(total) > k:
                floor = np.partition(total, -k)[-k]
                if rest[n] < floor:
                    break
            own = _places(self.bounds, terms)
            total += np.bincount(self.document[own], self.score[own], len(total))
            n += len(terms)
        if n < len(at):
            # No new document can enter; look only at blocks whose bound reaches the floor.
            blocks = np.maximum.reduceat(total, np.arange(0, len(total), BLOCK))
            own = _places(self.block_bounds, at[n:])
            blocks += np.bincount(self.block[own], self.block_best[own], len(blocks))
            live = np.repeat(blocks >= floor - 1e-9, BLOCK)[: len(total)] & (total + rest[n] >= floor - 1e-9)
            for terms in groups[read:]:
                own = _places(self.bounds, terms)
                own = own[live[self.document[own]]]
                total += np.bincount(self.document[own], self.score[own], len(total))
            total[~live] = 0
        found = np.flatnonzero(total > 0)
        if len(found) > k:
            found = found[total[found] >= np.partition(total[found], -k)[-k]]
        found = found[np.lexsort((self.ids[found], -total[found]))][:k]
        return self.ids[found], total[found]


def top_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest BM25 score for each whole text of ``queries``.

    Words are split at ASCII white space and A-Z lower-cased.  Returns query_id, rank (from 1),
    doc_id and score; equal scores go to the smaller doc_id.  A query that shares no
    word with any document has no row, as has one without text; rows without id are left out."""
    spark = documents.sparkSession
    layout = "doc_id long, terms binary, times binary, words long"
    texts = lambda rows: rows.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = saved(texts(documents).mapInPandas(_terms, layout), "terms")
    asked = saved(texts(queries).mapInPandas(_terms, layout).filter("words > 0"), "queries")
    size, mean_words = index.agg(F.count("*"), F.avg("words")).first()

    def unpacked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            terms, times = np.unique(np.frombuffer(b"".join(frame["terms"]), np.int64), return_counts=True)
            yield pd.DataFrame({"term": terms, "found": times})

    counts = index.select("terms").mapInPandas(unpacked, "term long, found long").groupBy("term").agg(F.sum("found").alias("found"))
    wanted = asked.select("terms").mapInPandas(unpacked, "term long, found long").select("term").distinct()
    # Each query carries the corpus counts of its own terms.
    query_terms = asked.select("doc_id", "terms").mapInPandas(_one_per_term, "query_id long, term long")
    weighted = saved(
        query_terms.join(counts.join(wanted, "term", "left_semi"), "term")
        .groupBy("query_id").agg(F.collect_list(F.struct("term", "found")).alias("terms"))
        .select("query_id", F.size("terms").alias("n"), F.col("terms.term").alias("terms"), F.col("terms.found").alias("found"))
        .mapInPandas(_packed, "query_id long, n long, terms binary, found binary"),
        "weighted",
    )
    blocks = -(-(weighted.agg(F.sum("n")).first()[0] or 0) // QUERY_TERMS)
    own_block = F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(max(blocks, 1)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    result = spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    for block in range(blocks):
        rows = weighted.where(own_block == block).select("query_id", "terms", "found").collect()
        if not rows:
            continue
        queries_sent = spark.sparkContext.broadcast([tuple(row) for row in rows])
        found = index.mapInPandas(_searcher(queries_sent, size, mean_words, k), "query_id long, doc_id long, score double")
        best = found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
        result = result.unionByName(saved(best, "best-matches"))
        queries_sent.unpersist()
    return result


def _packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for name in ("terms", "found"):
            frame[name] = [np.asarray(values, np.int64).tobytes() for values in frame[name]]
        yield frame


def _searcher(queries, size: int, mean_words: float, k: int):
    """Search the documents of a task for all ``queries`` (a broadcast of id, terms and their corpus counts)."""

    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, rows, terms = [], 0, 0
        for frame in frames:
            # One batch may hold very long texts, so it is cut by its number of terms.
            numbers = (np.cumsum(frame["terms"].map(len)) // (8 * SHARD_TERMS)).to_numpy()
            for _, part in frame.groupby(numbers):
                waiting.append(part)
                rows, terms = rows + len(part), terms + int(part["terms"].map(len).sum()) // 8
                if rows >= SHARD_ROWS or terms >= SHARD_TERMS:
                    yield pd.concat(waiting)
                    waiting, rows, terms = [], 0, 0
        if waiting:
            yield pd.concat(waiting)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = [(query, np.frombuffer(terms, np.int64), np.frombuffer(found, np.int64)) for query, terms, found in queries.value]
        term, first = np.unique(np.concatenate([terms for _, terms, _ in asked]), return_index=True)
        found = np.concatenate([found for _, _, found in asked])[first]
        idf = {"term": term, "idf": np.log(1 + (size - found + 0.5) / (found + 0.5))}
        for shard in shards(frames):
            shard = shard.sort_values("doc_id")
            unpack = lambda name, kind: [np.frombuffer(x, kind) for x in shard[name]]
            own = Shard(shard["doc_id"].to_numpy(), unpack("terms", np.int64), unpack("times", np.int32), idf, mean_words)
            rows = [(query, *own.search(terms, k)) for query, terms, _ in asked]
            yield pd.DataFrame({
                "query_id": np.repeat([query for query, _, _ in rows], [len(ids) for _, ids, _ in rows]),
                "doc_id": np.concatenate([ids for _, ids, _ in rows]),
                "score": np.concatenate([scores for _, _, scores in rows]),
            })

    return search


def _one_per_term(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        terms = [np.frombuffer(x, np.int64) for x in frame["terms"]]
        yield pd.DataFrame({"query_id": np.repeat(frame["doc_id"].to_numpy(), [len(x) for x in terms]), "term": np.concatenate(terms) if terms else []})
