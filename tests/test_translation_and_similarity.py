"""Translation merge and back end, similarity joins and sampling, against brute force."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsloom.operators import similarity as SIM
from newsloom.operators import translation as TR
from newsloom.operators.sketches import sample_per_group
from newsloom.plans.jobs import translate_columns

T0 = dt.datetime(2024, 1, 1)


def memory(spark, rows):
    return spark.createDataFrame(rows, "entry_id bigint, text string, source_lang string, target_lang string, "
                                       "translated string, engine string, created_at timestamp")


def test_upsert_is_idempotent_and_never_takes_failures(spark):
    existing = memory(spark, [(1, "a", None, "en", "A1", "e", T0), (2, "b", None, "en", "B1", "e", T0)])
    batch = memory(spark, [(3, "a", None, "en", "A2", "n", T0), (4, "b", None, "en", None, "n", T0 + dt.timedelta(1)),
                           (5, "c", None, "en", "C1", "n", T0)])
    once = TR.upsert_memory(existing, batch)
    twice = TR.upsert_memory(once.withColumn("source_lang", F.lit(None).cast("string"))
                             .withColumn("engine", F.lit("x")), batch)

    def as_set(df):
        return {(r.text, r.translated) for r in df.collect()}
    assert as_set(once) == {("a", "A2"), ("b", "B1"), ("c", "C1")}
    assert as_set(twice) == as_set(once)


def test_backend_sees_each_missing_text_once(spark):
    texts = spark.createDataFrame([("x",), ("x",), ("y",), ("",), (None,), ("known",)], "text string")
    lookup = spark.createDataFrame([("known", "K")], "text string, translated string")
    missing = TR.missing_texts(texts, lookup)
    out = TR.call_backend(missing, lambda batch, lang: [f"[{lang}] {t}" for t in batch]).collect()
    assert sorted((r.text, r.translated) for r in out) == [("x", "[en] x"), ("y", "[en] y")]


def brute_pairs(items, threshold):
    sets = {u: set(zip(ws, ws[1:], ws[2:])) for u, ws in ((u, t.lower().split()) for u, t in items)}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = sets[a], sets[b]
        if sa and sb and len(sa & sb) / len(sa | sb) >= threshold:
            out[(a, b)] = round(len(sa & sb) / len(sa | sb), 9)
    return out


def test_near_duplicates_match_brute_force(spark):
    base = "the river flood closed the old bridge near the city market today"
    items = [("u1", base), ("u2", base), ("u3", base + " again"), ("u4", "the river flood closed the old road"),
             ("u5", "completely different words in this short text here"), ("u6", base.upper()),
             ("u7", base.replace("today", "yesterday"))]
    df = spark.createDataFrame(items, "url string, text string")
    got = {(r.url_a, r.url_b): round(r.sim, 9) for r in SIM.near_duplicate_pairs(df).collect()}
    assert got == brute_pairs(items, 0.8)


def test_story_clusters_match_brute_force_components(spark):
    titles = {"a": "flood hits the northern river towns", "b": "flood hits the northern river town",
              "c": "flood hits northern river town again", "d": "cricket team wins the final match",
              "e": "cricket team wins final match", "f": "short one", "g": "flood hits the northern river towns"}
    df = spark.createDataFrame(list(titles.items()), "url string, title string")
    got = {r.url: (r.cluster, r.size) for r in SIM.story_clusters(df).collect()}
    words = {u: {w for w in t.lower().split() if len(w) >= 2} for u, t in titles.items()}
    parent = {u: u for u in titles}

    def find(u):
        while parent[u] != u:
            u = parent[u]
        return u
    for a, b in itertools.combinations(titles, 2):
        wa, wb = words[a], words[b]
        if len(wa) >= 4 and len(wb) >= 4 and len(wa & wb) / len(wa | wb) >= 0.6:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for u in titles:
        comps.setdefault(find(u), []).append(u)
    expected = {u: (min(m), len(m)) for m in comps.values() for u in m}
    assert got == expected


def test_sample_per_group_counts_and_reproducibility(spark):
    rows = [("big", i) for i in range(500)] + [("small", 1000 + i) for i in range(5)]
    df = spark.createDataFrame(rows, "host string, fetch_id bigint")
    first = sample_per_group(df, "host", "fetch_id", k=20, seed=3).collect()
    again = sample_per_group(df.repartition(7), "host", "fetch_id", k=20, seed=3).collect()
    per_host = {}
    for r in first:
        per_host.setdefault(r.host, set()).add(r.fetch_id)
    assert {h: len(v) for h, v in per_host.items()} == {"big": 20, "small": 5}
    assert len(first) == 25 and {r.fetch_id for r in first} == {r.fetch_id for r in again}


def test_translate_columns_uses_the_answers_of_a_backend(spark, odd_dir):
    def shout(batch, lang):  # stands in for a translation service
        return [text.upper() for text in batch]
    known = {r.fetch_id: r for r in translate_columns(spark, odd_dir).collect()}
    rows = translate_columns(spark, odd_dir, shout).collect()
    assert len(rows) == len(known) > 0
    assert any(r.translated_title is None for r in known.values() if r.title)
    for r in rows:
        before = known[r.fetch_id].translated_title
        assert r.translated_title == (before if before is not None or r.title is None else r.title.upper())


def made_up_titles(count, words, seed):
    """Titles of frequent words only, some of them variants of others; made up for the test."""
    rng = random.Random(seed)
    titles = []
    for _ in range(count):
        title = rng.sample(range(words), rng.randint(4, 9)) if rng.random() < 0.8 or not titles else rng.choice(titles)[1:] + [words]
        titles.append(title)
    return [[f"w{w}" for w in t] for t in titles if len(set(t)) >= 4]


@pytest.mark.parametrize("num, den, least", [(3, 5, 4), (3, 5, 1), (4, 5, 1), (1, 3, 1)])
def test_similar_sets_match_brute_force_when_all_words_are_frequent(spark, num, den, least):
    sets = {tuple(sorted(set(t))) for t in made_up_titles(500, 25, num)} | ({("w1",), ("w1", "w2"), ("w1", "w2", "w3")} if least == 1 else set())
    rows = [(f"u{i}", list(t)) for i, t in enumerate(sorted(sets))]
    expected = {}
    for (a, x), (b, y) in itertools.combinations(rows, 2):
        common, union = len(set(x) & set(y)), len(set(x) | set(y))
        if common * den >= union * num:
            expected[min(a, b), max(a, b)] = common / union
    found = SIM.similar_set_pairs(spark.createDataFrame(rows, "rep string, tokens array<string>"), num, den, least).collect()
    assert expected and len(found) == len(expected)
    assert {(r.rep_a, r.rep_b): r.sim for r in found} == pytest.approx(expected)


def test_few_sets_meet_under_a_key_when_all_words_are_frequent(spark):
    titles = made_up_titles(3000, 60, 5)
    often = Counter(w for t in titles for w in set(t))
    ranked = [(i, sorted((often[w], int(w[1:])) for w in set(t))) for i, t in enumerate(titles)]
    rows = spark.createDataFrame(ranked, "id long, words array<struct<df: long, id: long>>")
    n = F.size("words")
    spare = (n - F.ceil(n * 3 / 5)).cast("int")
    keys = SIM.meeting_keys(F.col("words"), spare, len(titles), 3)
    groups = rows.select("id", F.explode(keys).alias("key")).groupBy("key").count()
    meetings = groups.select(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]
    by_one_word = sum(n * (n - 1) / 2 for n in Counter(w for _, t in ranked for w in t[:len(t) - -(-3 * len(t) // 5) + 1]).values())
    assert meetings < by_one_word / 4
