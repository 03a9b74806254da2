"""Relations that the graph does not store: repositories with developers in common,
and repository names that a mistyped name probably meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repograph.sources.graph import Graph

BOT_ENDING = "[bot]"


def repos_by_shared_developers(graph: Graph) -> DataFrame:
    """Pairs of repositories that a developer works on both of: ``id_a, id_b, shared_developers``.

    A developer works on every repository that one of their edges points at.  Bots,
    told by the ending of their login, touch unrelated repositories and don't count."""
    people = graph.actors.where(~F.lower("actor_login").endswith(BOT_ENDING)).select(F.col("id").alias("src"))
    repos = graph.repos.select(F.col("id").alias("dst"))
    edges = graph.relationships.select("src", "dst")
    work = edges.join(people, "src", "left_semi").join(repos, "dst", "left_semi").distinct()
    a = work.select("src", F.col("dst").alias("id_a"))
    b = work.select("src", F.col("dst").alias("id_b"))
    return (
        a.join(b, "src")
        .where(F.col("id_a") < F.col("id_b"))
        .groupBy("id_a", "id_b")
        .agg(F.count(F.lit(1)).alias("shared_developers"))
    )


def _compared(name: str) -> Column:
    return F.lower(F.trim(F.col(name)))


def _shortened(text: Column) -> Column:
    """Hashes of a text and of all texts that lack one of its characters."""
    without = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))),
    )
    return F.array_distinct(F.array_append(without, F.xxhash64(text)))


def name_suggestions(requests: DataFrame, repos: DataFrame) -> DataFrame:
    """Repository names close to requested names that no repository bears:
    ``center, suggestion, distance, requests``.

    Letter case and outer spaces don't count; beyond that, names may differ by one
    inserted, deleted or replaced character.  Two such names are equal once at most one
    character is taken out of each, so they meet in an ordinary join on those
    shortened forms and only the pairs that meet are compared."""
    names = repos.select(F.col("repo_name").alias("suggestion")).distinct()
    missed = (
        requests.where(F.col("kind").isin("repo", "developer"))
        .select(F.concat("owner", F.lit("/"), "repo").alias("center"), "request_id")
        .where("center IS NOT NULL")
        .groupBy("center")
        .agg(F.countDistinct("request_id").alias("requests"))
        .join(names, F.col("center") == F.col("suggestion"), "left_anti")
    )
    asked = missed.withColumn("a", _compared("center")).withColumn("form", F.explode(_shortened(F.col("a"))))
    known = names.withColumn("b", _compared("suggestion")).withColumn("form", F.explode(_shortened(F.col("b"))))
    return (
        asked.join(known, "form")
        .withColumn("distance", F.levenshtein("a", "b"))
        .where("distance <= 1")
        .select("center", "suggestion", "distance", "requests")
        .distinct()
    )
