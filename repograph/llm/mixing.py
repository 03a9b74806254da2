"""Mix the sources of a corpus to target weights, in words.

A source whose target is a fraction of its size takes some of its documents, one
above its size repeats some.  Every document starts with the same number of
copies, a whole part and a fraction.  The fractions are rounded by pivotal
sampling: of two documents, the larger becomes whole at random, fairly, and passes the words
that this adds or takes to the smaller one.  Pairs run from the largest document to the smallest, so
what a large one leaves is made up for by the smaller ones.  This runs in blocks; the smallest
document of each stays open, with the words still owed, and goes up a tree until one per source remains.
A source so misses its target by about one of its smallest documents, unless these can't make up for a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repograph.llm.tables import WORD_PATTERN, saved

#: Documents that one node of the tree rounds.
BLOCK = 64
WHOLE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Target words of each source of ``sizes`` (source, size).

    Sources in code-point order, null last, take the weights in turn and share the
    total size by them.  A target stops at ``most`` times the source's size, and the
    others share the excess by weight."""
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    by_limit = Window.orderBy("limit_share", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(by_limit), F.lit(0.0))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("documents"))
        .withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn])
        .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
        .withColumn("limit_share", F.col("limit") / F.col("weight"))
        # What one unit of weight gets if this source and all with a higher limit stay below theirs.
        .withColumn("share", (F.sum("source_size").over(everything) - before("limit")) / (F.sum("weight").over(everything) - before("weight")))
        .withColumn("share", F.max(F.when(F.col("share") <= F.col("limit_share"), F.col("share"))).over(everything))
        .select("source", "source_size", "documents", F.least("limit", F.coalesce(F.col("share") * F.col("weight"), "limit")).alias("target"))
    )


def _whole_copies(document: Column, due: Column, most: float) -> Column:
    """Copies whose expected number is what is ``due`` to a document, within 0 and ``most`` in all."""
    copies = F.floor(due + document["chance"]).cast("double")
    return F.greatest(-document["whole"].cast("double"), F.least(copies, F.lit(float(int(most))) - document["whole"]))


def _pivot(members: Column, most: float) -> Column:
    """Round the fractions of a block, largest document first; the last one stays open.

    ``owed`` are words that larger documents of the source were due beyond what they took."""

    def rounded(state: Column, document: Column) -> Column:
        # What is due to this document: its own fraction and all that was passed on to it.
        due = state["owed"] + document["owed"] + document["share"] * document["size"]
        taken = _whole_copies(document, due / document["size"], most)
        done = document.withField("share", taken).withField("owed", F.lit(0.0)).withField("open", F.lit(False))
        return F.struct((due - taken * document["size"]).alias("owed"), F.array_append(state["done"], done).alias("done"))

    start = F.struct(F.lit(0.0).alias("owed"), F.filter(members, lambda d: F.lit(False)).alias("done"))
    last = F.element_at(members, -1)
    return F.aggregate(
        F.slice(members, 1, F.size(members) - 1),
        start,
        rounded,
        lambda state: F.array_append(state["done"], last.withField("owed", last["owed"] + state["owed"])),
    )


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Decide how often a weighted mix takes each document of ``documents`` (doc_id, text, source).

    One row per input row: doc_id, size (words of the text; 0 for null), source_size,
    target (of its source), copies and taken (copies times size).  No document is
    taken more than ``most`` times.  A text without words has no copies to round:
    it gets the whole part.  The same rows always give the same result; rows that
    share an id may differ."""
    sized = saved(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = saved(source_targets(sized, weights, most).withColumnRenamed("source", "of"), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", F.floor(ratio + WHOLE))
        .withColumn("share", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
        .withColumn("share", F.when((F.col("size") == 0) | (F.col("share") < WHOLE), 0.0).otherwise(F.col("share")))
        .withColumn("order", F.xxhash64("doc_id", "size"))
        .withColumn("chance", F.pmod(F.xxhash64("order", F.lit(7)), F.lit(1 << 40)) / float(1 << 40))
        .withColumn("open", F.col("share") > 0)
        .withColumn("owed", F.lit(0.0))
        .select("source", "documents", "order", "doc_id", "size", "source_size", "target", "whole", "share", "chance", "open", "owed")
    )
    parts, waiting = [shares.filter("NOT open")], shares.filter("open")
    left = targets.agg(F.max("documents")).first()[0] or 0
    document = F.struct("size", *[c for c in shares.columns if c not in ("source", "documents", "size")])
    while left > 1:
        blocks = F.ceil(F.col("documents") / BLOCK)
        rounded = saved(
            waiting.withColumn("documents", blocks)
            .groupBy("source", "documents", F.pmod(F.xxhash64("order", F.lit(left)), "documents").alias("block"))
            .agg(F.sort_array(F.collect_list(document), asc=False).alias("members"))
            .select("source", "documents", F.inline(_pivot(F.col("members"), most))),
            "rounded",
        )
        parts.append(rounded.filter("NOT open"))
        waiting, left = rounded.filter("open"), -(-left // BLOCK)
    last = F.struct("chance", "whole")
    result = waiting.withColumn("share", _whole_copies(last, F.col("share") + F.col("owed") / F.col("size"), most))
    for part in parts:
        result = result.unionByName(part)
    copies = (F.col("whole") + F.col("share")).cast("long")
    return result.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
