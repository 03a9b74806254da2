"""The corpus operators as jobs over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from repograph.llm import (
    exact_duplicates,
    language,
    main_text,
    mixing,
    near_duplicates,
    packing,
    privacy,
    search,
    secret_scan,
    token_counts,
    url_filter,
    whitening,
)
from repograph.llm.tables import read_documents

SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training sequences of 2048 tokens."""
    return packing.pack_documents(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(read_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of all sources at given weights takes each document."""
    return mixing.mix_sources(read_documents(spark, folder), SOURCE_WEIGHTS, MOST_COPIES)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all documents for every twentieth one."""
    documents = read_documents(spark, folder)
    return search.top_documents(documents, documents.filter("doc_id % 20 = 0"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text."""
    return exact_duplicates.exact_duplicates(read_documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data, and terms that reveal it, in all documents."""
    return privacy.find_personal_data(read_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    documents = read_documents(spark, folder)
    held_out = language.held_out_rows()
    model = language.train_language_model(documents.filter(~held_out))
    found = language.identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page is allowed or blocked, by its address."""
    return url_filter.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed 4096."""
    return token_counts.count_tokens(read_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"), 4096)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Key-like strings in all documents, and which of them are secrets."""
    return secret_scan.scan_secrets(read_documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding, in steps of a 64th."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return whitening.whiten(whitening.whole_number_vectors(embeddings, 64, 1_000_000), 16)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return main_text.extract_main_text(pages, main_text.train_extractor(pages))
