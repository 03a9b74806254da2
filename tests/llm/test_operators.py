"""The corpus operators on small tables with odd rows: nulls, empty and very long texts,
repeated rows, ties, and extra columns with clashing names."""

import collections
import itertools
import math
import random
import re
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from repograph.llm.exact_duplicates import exact_duplicates
from repograph.llm.jobs import URL_RULES, tokenizer_file
from repograph.llm.language import identify_languages, train_language_model
from repograph.llm.mixing import mix_sources
from repograph.llm.near_duplicates import near_duplicate_groups
from repograph.llm.packing import pack, pack_documents
from repograph.llm.privacy import find_personal_data, sanitise
from repograph.llm import near_duplicates, search
from repograph.llm.search import Shard, top_documents
from repograph.llm.secret_scan import candidates, scan_secrets
from repograph.llm.tables import saved
from repograph.llm.token_counts import count_tokens
from repograph.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, component_id long, copies long, length string"


@pytest.fixture(scope="module")
def texts():
    # Made-up texts; most are copies or near copies of each other.
    base = " ".join(f"word{i % 37}x{i}" for i in range(120))
    rows = {1: None, 2: "", 3: " \n ", 4: "one two", 5: "One  two", 6: "...", 7: base, 8: base, 9: base.replace("x60 ", "y60 "), 10: base.upper()}
    rows[11] = " ".join(f"long{i}" for i in range(30_000))
    rows[12] = 'Das ist der Text und hier steht api_key = "a8f3e9c07b5d4e21" von heute'
    rows[13] = "Write to someone@example.org or call +1 (555) 555-0100, Zorblat"
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "de" if i == 12 else "en" if i % 2 else None, ["a", "b", None][i % 3], 5, 7, "x") for i, text in texts.items()]
    return spark.createDataFrame([*rows, rows[6], (None, "no id here", None, "b", 1, 1, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(documents):
    return documents.filter("false")


def test_exact_duplicates(documents, texts):
    # A digest of one letter makes different texts collide.
    for digest in ({}, {"digest": lambda text: F.substring(F.sha2(text, 256), 1, 1)}):
        found = {row.doc_id: row for row in exact_duplicates(documents, **digest).collect()}
        assert found[7].keep_id == 8 and not found[7].kept and found[8].kept and found[7].group_size == 3
        assert found[1].keep_id == 2 and found[9].keep_id == 9 and found[None].kept
    assert exact_duplicates(documents.filter("false")).count() == 0


def test_near_duplicates(documents, empty):
    found = {row.doc_id: row for row in near_duplicate_groups(documents).collect()}
    assert [found[i].component_id for i in (7, 8, 9, 10)] == [7] * 4
    assert found[5].component_id == 4 and found[4].n_shingles == 1
    assert all(found[i].kept and found[i].n_shingles == 0 for i in (1, 2, 3))
    assert found[None].kept and found[None].component_id is None
    assert near_duplicate_groups(empty).count() == 0


def every_group(texts):
    """The smallest id that each text (id: text) reaches, by comparing the shingle sets of all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda run: run[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
            least, other = sorted((group[a], group[b]))
            group = {i: least if of == other else of for i, of in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("block_rows", [512, 3])
def test_near_duplicates_equal_comparing_all_pairs(spark, monkeypatch, block_rows):
    # Made-up families: chains of texts that drift apart, and texts that share half of their words.
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    draw, texts = random.Random(3), {}
    for family in range(12):
        words = [f"w{draw.randrange(10**6)}" for _ in range(120)]
        for member in range(12):
            if family % 3:
                words = words[:]
                for _ in range(draw.choice([0, 1, 2, 4])):
                    words[draw.randrange(120)] = f"w{draw.randrange(10**6)}"
                own = words
            else:
                own = words[:70] + [f"w{draw.randrange(10**6)}" for _ in range(50)]
            texts[draw.randrange(10**9)] = " ".join(own)
    found = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == every_group(texts)
    assert len({row.component_id for row in found}) < len(texts) - 20


def test_near_duplicates_of_a_table_equal_comparing_all_pairs(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = {row.doc_id: row.text for row in documents.collect()}
    found = near_duplicate_groups(documents).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == every_group(texts)


def test_packing(documents, empty):
    model = tokenizer_file("word_bpe_49k.json")
    rows = pack_documents(documents, model, 256).collect()
    sequences = collections.defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert [row.length for row in rows if row.doc_id == 1] == [1]
    long = sorted((row.piece, row.start, row.length) for row in rows if row.doc_id == 11)
    assert all(start == 256 * piece for piece, start, _ in long) and len(long) > 100
    assert sum(row.doc_id == 7 and row.piece == 0 for row in rows) == 2
    assert pack_documents(empty, model).count() == 0


def test_packing_ends_when_no_piece_fits_a_gap(spark):
    pieces = spark.range(400).withColumn("length", F.when(F.col("id") < 390, 1500).otherwise(500).cast("long"))
    rows = pack(pieces, 2048, shard_rows=100).collect()
    filled = collections.Counter()
    for row in rows:
        filled[row.sequence_id] += row.length
    assert sorted(row.id for row in rows) == list(range(400))
    assert len(filled) == 390 and max(filled.values()) <= 2048


def test_mixing(spark, documents, empty):
    # Made-up corpus: one source holds most documents, one is too small for its target.
    rows = [(i, "w " * (1 + i * 7 % 90), "big" if i % 10 else "tiny" if i % 50 else None) for i in range(1500)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    for row in mixed.join(spark.createDataFrame(rows, "doc_id long, text string, source string").drop("text"), "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size"), F.max("copies").alias("copies")
    ).collect():
        assert abs(row.taken - row.target) <= 90 and row.target <= 3 * row.size and row.copies <= 3
    sizes = [row[0] for row in mixed.select("source_size").distinct().collect()]
    assert mixed.count() == 1500 and len(sizes) == 3
    odd = mix_sources(documents).collect()
    assert len(odd) == documents.count() and all(row.size or not row.taken for row in odd)
    assert mix_sources(empty).count() == 0


def test_search_does_not_depend_on_shards(spark, data_dir, monkeypatch):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(200)
    documents = documents.union(documents.selectExpr("doc_id + 100000", "text", *documents.columns[2:]))  # copies: equal scores
    asked = documents.where("doc_id % 20 = 0")
    whole = sorted(map(tuple, top_documents(documents, asked).collect()))
    monkeypatch.setattr(search, "QUERY_TERMS", 900)
    assert sorted(map(tuple, top_documents(documents.repartition(7), asked).collect())) == whole
    ties = [(a, b) for a, b in zip(whole, whole[1:]) if a[0] == b[0] and a[3] == b[3]]
    assert ties and all(a[2] < b[2] for a, b in ties)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_sources_come_near_their_targets(spark, data_dir, folder):
    documents = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    mixed = mix_sources(documents).join(documents.select("doc_id", "source"), "doc_id").toPandas()
    sizes = mixed.groupby("source", dropna=False)["size"].sum()
    # Targets filled up step by step: sources at three times their size stop, the rest share what is left.
    weights = dict(zip(sorted(sizes.index, key=lambda name: (name is None, name)), [5, 2, 1] * len(sizes)))
    targets, left, sharing = {}, float(sizes.sum()), set(sizes.index)
    while sharing:
        unit = left / sum(weights[name] for name in sharing)
        full = {name for name in sharing if unit * weights[name] > 3 * sizes[name]}
        for name in full or sharing:
            targets[name] = 3.0 * sizes[name] if full else unit * weights[name]
        left -= sum(targets[name] for name in full)
        sharing = sharing - full if full else set()
    for name, rows in mixed.groupby("source", dropna=False):
        assert abs(rows["target"].iloc[0] - targets[name]) < 1e-6 * targets[name]
        assert abs(rows["taken"].sum() - targets[name]) <= max(0.01 * targets[name], rows["size"].quantile(0.2)), name
        assert (rows["taken"] <= 3 * rows["size"]).all()


def test_sanitising_matches_rows(spark):
    # Made-up addresses; ids are null or shared by different texts.
    rows = [(None, "mail a@b.example now", 1), (None, "nothing", 2), (5, "mail longer.name@d.example", 3), (5, "c@d.example", 4), (5, "c@d.example", 5), (6, None, 6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans long")
    clean = {row.spans: row.text for row in sanitise(frame, find_personal_data(frame)).collect()}
    assert clean == {1: "mail <email> now", 2: "nothing", 3: "mail <email>", 4: "<email>", 5: "<email>", 6: None}
    assert sanitise(frame, find_personal_data(frame)).count() == len(rows)


def test_languages(spark, documents, empty):
    german, english = "der die und ist nicht mit ein schon", "the and of is not with this there"
    rows = [(i, (german if i % 2 else english)[i % 9 :], "de" if i % 2 else "en") for i in range(60)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = {row.doc_id: row for row in identify_languages(documents, model).collect()}
    assert found[12].lang_pred == "de" and [found[i].lang_pred for i in (1, 2, 3, 6)] == ["und"] * 4
    assert all(0 <= row.score <= 1 for row in found.values())
    nothing = train_language_model(empty)
    assert {row.lang_pred for row in identify_languages(documents, nothing).collect()} == {"und"}


def test_personal_data_and_revealing_terms(spark, documents, empty):
    # Made-up mentions: one rare name always stands by one address.
    rows = [(i, f"note {i} about item{i} Zorblat z@example.org and the rest{i} of it") for i in range(8)]
    rows += [(100 + i, "the note and it about of") for i in range(50)]
    found = {row.doc_id: row for row in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    start = rows[0][1].index("Zorblat")
    assert found[0].spans == f"email:{start + 8}:{start + 21},term:{start}:{start + 7}" and found[100].spans == ""
    odd = {row.doc_id: row for row in find_personal_data(documents).collect()}
    assert (odd[13].n_email, odd[13].n_phone, odd[1].spans) == (1, 1, "")
    assert find_personal_data(empty).count() == 0


def test_copies_do_not_hide_revealing_terms(spark):
    # Made-up mentions, each text many times; without ids, copies can only be told apart as rows.
    texts = [f"note {i} about item{i} Zorblat z@example.org, and the rest{i} of it" for i in range(3)] * 20
    texts += ["the note and it about of , "] * 100
    for ids in (range(160), [None] * 160):
        found = find_personal_data(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string"))
        start = texts[0].index("Zorblat")
        assert found.count() == 160 and found.filter(F.col("spans").contains(f"term:{start}:{start + 7}")).count() == 60


def test_revealing_terms_are_marked_everywhere(spark):
    # Made-up mentions: the name also stands far from the address, and in a text without it.
    rows = [(i, f"note {i} about item{i} Zorblat z@example.org and the rest{i} of it") for i in range(8)]
    rows += [(8, "\u00e9\U0001f600 it was zorblat who wrote"), (9, rows[0][1] + " and so on and on, said Zorblat")]
    rows += [(100 + i, "the note and it about of") for i in range(200)]
    found = {row.doc_id: row.spans for row in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[8] == "term:10:17" and found[100] == ""
    last = len(rows[9][1])
    assert found[9].endswith(f",term:{last - 7}:{last}") and found[9].count("term") == 2


def test_token_counts(documents, empty):
    found = {row.doc_id: row for row in count_tokens(documents, tokenizer_file("piece_bpe_32k.model")).collect()}
    assert (found[1].n_tokens, found[1].n_bytes, found[2].n_tokens) == (0, 0, 0) and found[11].over_limit
    assert count_tokens(empty, tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_search_equals_plain_scores(documents, texts):
    found = collections.defaultdict(list)
    for row in top_documents(documents.dropDuplicates(["doc_id"]), documents.filter("doc_id IN (4, 7, 12, 1)"), 3).orderBy("rank").collect():
        if row.doc_id not in found[row.query_id]:
            found[row.query_id].append(row.doc_id)
    words = {i: collections.Counter(re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())) for i, text in texts.items()}
    count = collections.Counter(word for own in words.values() for word in own)
    mean = sum(sum(own.values()) for own in words.values()) / len(words)

    def score(query, own):
        size = sum(own.values())
        return sum(math.log(1 + (len(words) - count[w] + 0.5) / (count[w] + 0.5)) * own[w] * 2.2 / (own[w] + 1.2 * (0.25 + 0.75 * size / mean)) for w in query if w in own)

    for query in (4, 7, 12):
        plain = sorted((-round(score(words[query], own), 9), i) for i, own in words.items())
        assert found[query] == [i for value, i in plain if value][:3]
    assert 1 not in found


def test_secrets(spark, documents, empty):
    # Made-up findings: hexadecimal keys by a secret's name, and long plain words.
    rows = [(i, f'set token = "{i * 7919:08x}{i * 104729:08x}" here', "a") for i in range(1, 60)]
    rows += [(i, "a counterrevolutionaries word", "a") for i in range(60, 120)]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 119 and all(row.is_secret == (row.doc_id < 60) for row in found)
    odd = {row.doc_id: row for row in scan_secrets(documents).filter("doc_id = 12").collect()}
    assert odd[12].finding == "a8f3e9c07b5d4e21" and odd[12].start == 43
    assert scan_secrets(empty).count() == 0


def test_any_value_of_a_secrets_name_is_a_candidate(spark):
    # Made-up credentials.
    texts = ['password = "Tr0ub4dor&3"', "so SOME_LONG_SERVICE_PASSWORD: 'two words' x", "my_password=a&b, and 0123456789abcdef0123", "a_long_name_of_a_token=", '{"token":"x","n":1}', "no secret here"]
    found = candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("a"))).collect()
    assert sorted((row.doc_id, row.finding) for row in found) == [
        (0, "Tr0ub4dor&3"), (1, "two words"), (2, "0123456789abcdef0123"), (2, "a&b"), (3, "a_long_name_of_a_token="), (4, "x"),
    ]
    assert all(texts[row.doc_id][row.start :].startswith(row.finding) for row in found)


def test_urls(spark):
    # Made-up addresses.
    urls = [None, "no address", "http://Example.COM/en/1?x#y", "http://www.example.com/en/", "http://a.net/fr/x", "http://com?q=/en/", "https://x.org/fr/", "http://x.org"]
    pages = spark.createDataFrame([(i, url, "h") for i, url in enumerate([*urls, *urls[2:5] * 30])], "page_id long, url string, host string")
    found = {row.page_id: row for row in judge_urls(pages, URL_RULES).collect()}
    assert [found[i].rule for i in range(8)] == [None, None, "example.com/en/", "www.example.com/en/", "net/fr/", None, None, None]
    assert (found[2].host, found[2].path, found[5].host, found[5].path) == ("example.com", "/en/1", "com", "") and found[6].verdict == "block"
    assert found[0].verdict == "allow" and len(found) == pages.count()
    assert judge_urls(pages.filter("false"), URL_RULES).count() == 0


def test_long_addresses_are_judged_in_seconds(spark):
    # Made-up addresses: 40 words that always come together, and 40 of which each address lacks one.
    words = ["word" + "".join(pair) for pair in itertools.product("abcdefgh", "klmnopqrst")]
    always, mostly = words[:40], words[40:]
    urls = [f"http://site{i}.net/{'fr' if i % 4 else 'it'}/" + "/".join(always) for i in range(200)]
    urls += [f"http://site{i}.com/" + "/".join(word for k, word in enumerate(mostly) if k != i % 40) for i in range(200)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://new.org/" + "/".join(always), "http://new.org/" + "/".join(mostly)])), "page_id long, url string")
    start = time.monotonic()
    found = {row.page_id: row for row in judge_urls(pages, URL_RULES).collect()}
    assert time.monotonic() - start < 60
    assert (found[400].verdict, found[401].verdict) == ("block", "allow") and found[401].confidence == 1


def test_mined_rules_equal_counting(spark):
    # Made-up addresses without words that come together: the best rule is found by trying all combinations.
    draw = random.Random(5)
    words = ["red", "tall", "old", "wet", "shy"]
    urls = [f"http://a{i % 7}.{ending}/{'fr' if ending == 'net' else 'x'}/" + "/".join(draw.sample(words, 2)) for i in range(150) for ending in ("net", "com")]
    urls += ["http://b.org/" + "/".join(pair) for pair in itertools.combinations(words, 2)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row.page_id: row for row in judge_urls(pages, URL_RULES, min_confidence=0.5).collect()}
    seen = [(set(re.findall("[a-z]+", url.split("/", 3)[3])), found[i].verdict) for i, url in enumerate(urls[:300])]
    for i in range(300, len(urls)):
        own = urls[i].split("/")[3:]
        best = 0
        for part in [own[:1], own[1:], own]:
            verdicts = [verdict for have, verdict in seen if have.issuperset(part)]
            if len(verdicts) >= 0.005 * len(seen):
                best = max(best, *(verdicts.count(verdict) / len(verdicts) for verdict in ("allow", "block") if verdicts.count(verdict) >= 0.005 * len(seen)))
        assert found[i].confidence == pytest.approx(best)


def test_pipeline_keeps_different_texts_without_or_with_one_id(spark):
    # Made-up texts: 0 to 4 have no id, 5 to 9 share one, and each comes twice.
    texts = [" ".join(f"the{i}word{j}" for j in range(30)) for i in range(10)]
    rows = [(None if i < 5 else 7, text, "en", "a") for i, text in enumerate(texts)] * 2
    rows += [(8, texts[0], "en", "a"), (9, texts[9] + " more", "en", "a"), (None, " ... ", "en", "a"), (7, None, "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.known_language, corpus_pipeline.without_near_copies, corpus_pipeline.mixed_sources):
        docs = saved(stage(spark, docs, ""), "stage")
        found = [(row.doc_id, row.text) for row in docs.collect()]
        if stage is corpus_pipeline.without_copies:
            assert len(found) == 13 and (8, texts[0]) in found
        if stage is corpus_pipeline.known_language:
            assert len(found) == 11
    assert len(found) == 10 and {text.removesuffix(" more") for _, text in found} == set(texts)
    assert {i for i, _ in found} <= {None, 7, 8, 9}


def test_search_shard_drops_terms_nobody_asks_for_early():
    # Made-up documents of 2000 terms each, of which every fourth is asked for.
    documents = [np.arange(i, 8000 + i, 4, dtype=np.int64) * 1_000_003 for i in range(200)]
    times = [np.ones(2000, np.int32)] * 200
    asked = np.arange(0, 9000, 4, dtype=np.int64) * 1_000_003
    tracemalloc.start()
    shard = Shard(np.arange(200), documents, times, {"term": asked, "idf": np.ones(len(asked))}, 2000.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(shard.document) == 100_000
    assert peak < 20 * 400_000
