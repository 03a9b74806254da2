"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, as a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repograph.llm import exact_duplicates, jobs, language, mixing, near_duplicates, packing
from repograph.llm.tables import read_documents, saved


def _told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with distinct values of doc_id, and the given ones as _given_id.

    Distinct ids stay as they are.  If some are missing or repeat, all rows get new numbers."""
    given = docs.withColumn("_given_id", F.col("doc_id"))
    if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return given
    return saved(given.withColumn("doc_id", F.monotonically_increasing_id()), "numbered")


def _as_given(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("doc_id", F.col("_given_id")).select(columns)


def _kept(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents whose id is in ``decisions`` (doc_id)."""
    return docs.join(decisions.select(F.col("doc_id").alias("_chosen")), F.col("doc_id") == F.col("_chosen"), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and those without letters."""
    model = language.train_language_model(docs.filter(~language.held_out_rows()))
    apart = _told_apart(docs)
    found = language.identify_languages(apart, model)
    return _as_given(_kept(apart, found.filter(F.col("lang_pred") != language.UNKNOWN)), docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text.  Different texts stay, also if they share an id or have none."""
    chosen = exact_duplicates.exact_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_chosen"), F.col("text_sha256").alias("_chosen_text"))
    digested = docs.withColumn("_text", exact_duplicates.sha256(F.coalesce("text", F.lit(""))))
    same = F.col("doc_id").eqNullSafe(F.col("_chosen")) & (F.col("_text") == F.col("_chosen_text"))
    return digested.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    apart = _told_apart(docs)
    return _as_given(_kept(apart, near_duplicates.near_duplicate_groups(apart).filter("kept")), docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that the sources reach their target weights."""
    apart = _told_apart(docs)
    mix = mixing.mix_sources(apart, jobs.SOURCE_WEIGHTS, jobs.MOST_COPIES).filter("copies > 0")
    joined = apart.join(mix.select(F.col("doc_id").alias("_chosen"), F.col("copies").alias("_copies")), F.col("doc_id") == F.col("_chosen"))
    repeats = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy")
    return _as_given(joined.select("*", repeats), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed_sources),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
