"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from repograph.session import fresh_folder

#: A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back, so that later steps
    start from stored rows, which also survive a lost executor."""
    spark = frame.sparkSession
    folder = fresh_folder(spark, name)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup a partition that is sorted by ``keys`` so that no group spans two frames."""
    rest = None
    for frame in frames:
        if frame.empty:
            continue
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        same = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(frame) - int(same[::-1].argmin() or (len(frame) if same.all() else 0))
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        rest = frame.iloc[cut:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest


def text_chunks(texts: list[str | None], characters: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Cut a batch into runs of whole texts of about ``characters``; null counts as
    empty.  Yields each run with the index of its first text."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if run and size + len(text) > characters:
            yield first, run
            first, run, size = i, [], 0
        run.append(text)
        size += len(text)
    if run:
        yield first, run
