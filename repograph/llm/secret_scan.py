"""Find secrets in texts and drop false positives with a random forest.

Every long run of key-like characters is a candidate, and so is any value assigned to a secret's name.  The forest judges it by its
length and character transitions, by how much of it dictionary trigrams cover, by the
source it comes from and by the words around it.  It learns from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repograph.llm.tables import saved

CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
#: Public formats of issued keys, which are certain findings.
KNOWN_KEYS = r"^(AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]+|AIza[A-Za-z0-9_-]{35}|sk_live_[A-Za-z0-9]{24,})$"
#: Names that are given to secrets where they are assigned.
SECRET_NAMES = r"(?i)(token|secret|password|passwd|api_?key|access_?key)[\"']?\s*[:=]\s*[\"']?$"
#: The same names where they start a match, with what leads up to the value.
ASSIGNMENT = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]*?(?i:token|secret|password|passwd|api_?key|access_?key)[\"']?\s*[:=]\s*"
#: A value reaches to its closing quote, or else to white space, without punctuation at its end.
VALUE = r"(?:\"[^\"\r\n]+(?=\")|'[^'\r\n]+(?=')|[\"']?[^\s\"']*[^\s\"',;.)\]}])"
#: A candidate of letters alone, or one word or number repeated with dashes, is text.
PLAIN = r"^([A-Za-z]+|[-_=+/]+|[a-z]+([-/_][a-z]+)+|[0-9]+([-/][0-9]+)*)$"
AROUND = 60
NUMBERS = ["length", "transitions", "digits", "capitals", "coverage", "source_code"]


def candidates(documents: DataFrame) -> DataFrame:
    """Every candidate in every whole text of ``documents`` (doc_id, text, source).

    Returns doc_id, source, start (code points), finding, and up to 60 characters
    before and after it.  Null texts have none."""
    wanted = f"{ASSIGNMENT}{VALUE}|{CANDIDATE}"
    matches = F.regexp_extract_all("text", F.lit(f"({wanted})"))
    gaps = F.transform(F.split("text", wanted, -1), lambda gap: F.struct(F.length(gap).alias("length"), F.left(gap, F.lit(AROUND)).alias("head"), F.right(gap, F.lit(AROUND)).alias("tail")))
    found = documents.select("doc_id", "source", matches.alias("matches"), gaps.alias("gaps")).filter(F.size("matches") > 0)
    starts = F.aggregate(
        F.arrays_zip("matches", F.slice("gaps", 1, F.size("matches")).alias("gaps")),
        F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts")),
        lambda state, item: F.struct(
            (state["end"] + item["gaps"]["length"] + F.length(item["matches"])).alias("end"),
            F.array_append(state["starts"], state["end"] + item["gaps"]["length"]).alias("starts"),
        ),
        lambda state: state["starts"],
    )
    each = found.withColumn("starts", starts).select("doc_id", "source", "gaps", F.posexplode("matches").alias("at", "match"), "starts")
    # The name belongs to the words before the finding.
    name = F.regexp_extract("match", f"^{ASSIGNMENT}[\"']?(?=[^\"'])", 0)
    return each.withColumn("name", name).select(
        "doc_id", "source", (F.col("starts")[F.col("at")] + F.length("name")).alias("start"), F.expr("substring(match, length(name) + 1)").alias("finding"),
        F.right(F.concat(F.col("gaps")[F.col("at")]["tail"], "name"), F.lit(AROUND)).alias("before"), F.col("gaps")[F.col("at") + 1]["head"].alias("after"),
    )


def labelled_by_format(findings: DataFrame) -> DataFrame:
    """Label the findings that are beyond doubt: known key formats and values assigned to a
    secret's name are secrets (1), plain words and numbers are not (0).  Shorter or otherwise
    unusual values are never beyond doubt."""
    certain = F.col("finding").rlike(KNOWN_KEYS) | (F.col("before").rlike(SECRET_NAMES) & F.col("finding").rlike("[0-9]"))
    return findings.withColumn("label", F.when(certain, 1.0).when(F.col("finding").rlike(PLAIN), 0.0)).filter(F.col("label").isNotNull() & F.col("finding").rlike(f"^{CANDIDATE}$"))


def _share(pattern: str) -> Column:
    return F.regexp_count("finding", F.lit(pattern)) / F.length("finding")


def _trigrams(text: Column) -> Column:
    low = F.lower(text)
    return F.filter(F.transform(F.sequence(F.lit(1), F.greatest(F.length(low) - 2, F.lit(1))), lambda i: F.substring(low, i, F.lit(3))), lambda t: t.rlike("^[a-z]{3}$"))


def _described(findings: DataFrame) -> DataFrame:
    """Add what the forest looks at."""
    words = F.concat_ws(" ", "before", "after")
    # The dictionary holds at most 26 ** 3 trigrams, those of three or more words around findings.
    dictionary = (
        findings.select(F.explode(_trigrams(words)).alias("trigram")).groupBy("trigram").count().filter("count >= 3").select("trigram")
    )
    covered = (
        findings.select("finding").distinct()
        .select("finding", F.explode(_trigrams(F.col("finding"))).alias("trigram"))
        .join(F.broadcast(dictionary), "trigram")
        .groupBy(F.col("finding").alias("known"))
        .agg(F.count("*").alias("hits"))
    )
    near = lambda column, prefix, at: F.transform(F.slice(F.filter(F.split(F.lower(column), r"[^\p{L}\p{N}_]+"), lambda w: w != ""), at, 2), lambda w: F.concat(F.lit(prefix), w))
    last = F.greatest(F.size(F.filter(F.split(F.lower("before"), r"[^\p{L}\p{N}_]+"), lambda w: w != "")) - 1, F.lit(1))
    return findings.join(covered, F.col("finding") == F.col("known"), "left").select(
        *findings.columns,
        F.length("finding").cast("double").alias("length"),
        _share("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+").alias("transitions"),
        _share("[0-9]").alias("digits"),
        _share("[A-Z]").alias("capitals"),
        (F.coalesce("hits", F.lit(0)) / F.length("finding")).alias("coverage"),
        F.pmod(F.hash(F.coalesce("source", F.lit(""))), F.lit(16)).cast("double").alias("source_code"),
        F.concat(near("before", "<", last), near("after", ">", F.lit(1))).alias("words"),
    )


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None, training_rows: int = 20_000, trees: int = 20) -> DataFrame:
    """Judge every candidate in ``documents`` (doc_id, text, source).

    ``labelled`` has known findings with the columns of :func:`candidates` and a label of 0 or 1; without it,
    findings whose format leaves no doubt teach the forest.  About ``training_rows``
    of each label are used.  Returns doc_id, start, finding, probability and
    is_secret.  If there are not examples of both labels, nothing can be
    ruled out: all candidates stay, with a null probability."""
    found = saved(_described(saved(candidates(documents), "candidates")), "described")
    examples = labelled_by_format(found) if labelled is None else _described(labelled)
    counts = {label: n for label, n in examples.groupBy("label").count().collect()}
    result = ["doc_id", "start", "finding", "probability", "is_secret"]
    if not (counts.get(0.0) and counts.get(1.0)):
        return found.withColumn("probability", F.lit(None).cast("double")).withColumn("is_secret", F.lit(True)).select(result)
    share = F.when(F.col("label") == 1, training_rows / counts[1.0]).otherwise(training_rows / counts[0.0])
    chosen = examples.filter(F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 << 30)) < share * (1 << 30)).repartition(4)
    model = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=64),
        VectorAssembler(inputCols=[*NUMBERS, "word_counts"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=6, seed=5, featureSubsetStrategy="onethird"),
    ]).fit(chosen)
    judged = model.transform(found.withColumn("label", F.lit(0.0))).withColumn("chance", vector_to_array("probability")[1]).drop("probability")
    return judged.withColumn("probability", F.col("chance")).withColumn("is_secret", F.col("chance") >= 0.5).select(result)
