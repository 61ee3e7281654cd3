"""Licence notices in texts, by a positional index of licence words."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.common import read_table
from newsloom.llm.licence_notices import NOTICES

#: Phrases whose mere presence gives a label.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _phrase_starts(hits: Column, phrase: str) -> Column:
    """Word positions at which the words of `phrase` stand one after the other."""
    words = phrase.split()

    def starts(hit: Column, i: Column) -> Column:
        held = hit["word"] == words[0]
        for k, word in enumerate(words[1:], 1):
            follower = F.get(hits, i + k)
            held = held & F.coalesce((follower["word"] == word) & (follower["at"] == hit["at"] + k), F.lit(False))
        return held

    return F.transform(F.filter(hits, starts), lambda hit: hit["at"])


def _rarest_first() -> list[str]:
    """Words of the notices, those of the fewest licences first; numbers are left out."""
    licences = Counter(w for _, w in {(label, w) for label, notice, _ in NOTICES for w in notice.split()})
    return sorted((w for w in licences if not w.isdigit()), key=lambda w: (licences[w], w))


def _rules(phrases: list[str]) -> Column:
    """What is known of each mandatory phrase: its words, its licence, and the notices with the phrase's place in each."""
    def rule(phrase: str) -> Column:
        notices = [(label, notice) for label, notice, key in NOTICES if key == phrase]
        return F.struct(F.split(F.lit(phrase), " ").alias("phrase"), F.lit(notices[0][0]).alias("label"), F.array(*(
            F.struct(F.split(F.lit(notice), " ").alias("words"),
                     F.lit(f" {notice} ".split(f" {phrase} ")[0].count(" ")).alias("place"))
            for _, notice in notices)).alias("notices"))

    return F.array(*map(rule, phrases))


def _postings(phrases: list[str], ranks: dict[str, int]) -> dict[str, list[tuple[int, int, int]]]:
    """Positional index: for each word that is one of a phrase's two rarest, (phrase, place in it, words to be met)."""
    found = defaultdict(list)
    for number, phrase in enumerate(phrases):
        places = sorted(enumerate(phrase.split()), key=lambda p: (ranks.get(p[1], len(ranks)), p[0]))[:2]
        for place, word in places:
            found[word].append((number, place, len(places)))
    return found


def scan_licences(docs: DataFrame, rarest: int = 3, least: float = 0.6) -> DataFrame:
    """Licence labels of each row of `docs` (doc_id, text).

    An index knows the two rarest licence words of each notice's mandatory phrase and their places.
    A text looks up the rare words that it holds; where both words of a phrase point to the same
    start, the whole phrase is verified, and the passage that the notice would fill is compared with
    it: of the passage's own `rarest` licence words, at least the share `least` must stand where the
    notice has them. Of phrases that start at the same word, the longest counts. Rarity comes from
    the notices alone, so what is found in a text doesn't depend on the other texts.

    Returns doc_id, n_words, n_base, first_word and last_word (of the phrases in PHRASES),
    base_labels, labels and score (the best share found; 1 for a base label). Null texts count
    as empty; texts without a notice have empty labels. One row per input row.
    """
    ranked = _rarest_first()
    rarity = F.map_from_arrays(F.split(F.lit(" ".join(ranked)), " "), F.sequence(F.lit(1), F.lit(len(ranked))))
    phrases = sorted({key for _, _, key in NOTICES}, key=lambda p: (-len(p.split()), p))
    postings = _postings(phrases, {w: rank for rank, w in enumerate(ranked)})
    index = F.create_map(*(part for word, found in postings.items() for part in (F.lit(word), F.array(*(
        F.struct(*(F.lit(v).alias(name) for name, v in zip(("phrase", "place", "needed"), posting))) for posting in found)))))
    rules = _rules(phrases)
    words = F.col("words")

    def share(at: Column, notice: Column) -> Column:
        start = at - notice["place"]
        cut = F.greatest(-start, F.lit(0))  # words of the notice before the text begins
        passage = F.slice(words, start + cut + 1, F.size(notice["words"]) - cut)
        held = F.slice(F.array_sort(F.array_distinct(F.array_compact(F.transform(passage, lambda w: rarity[w])))), 1, rarest)
        placed = F.transform(passage, lambda w, i: F.when(w == F.get(notice["words"], i + cut), rarity[w]))
        return F.size(F.array_intersect(held, placed)) / F.size(held)

    def starts_at(word: Column, at: Column) -> Column:
        return F.when(word.isin(list(postings)), F.transform(index[word], lambda p: F.struct(
            (at - p["place"]).alias("at"), p["phrase"].alias("phrase"), p["needed"].alias("needed"))))

    def all_met(start: Column, i: Column) -> Column:
        return (start["needed"] == 1) | F.coalesce(F.get(F.col("starts"), i + 1) == start, F.lit(False))

    def verified(start: Column) -> Column:
        phrase = F.get(rules, start["phrase"])["phrase"]
        return (start["at"] >= 0) & (F.slice(words, F.greatest(start["at"], F.lit(0)) + 1, F.size(phrase)) == phrase)

    def longest(start: Column, i: Column) -> Column:
        return (i == 0) | (F.get(F.col("held"), i - 1)["at"] != start["at"])

    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    vocabulary = sorted({w for phrase in PHRASES.values() for w in phrase.split()})
    hits = F.filter(F.transform(words, lambda w, i: F.when(w.isin(vocabulary), F.struct(
        i.cast("long").alias("at"), w.alias("word")))), lambda h: h.isNotNull())
    # Sorted, both words of a phrase at one start are neighbours, and longer phrases come first.
    starting = F.array_sort(F.flatten(F.array_compact(F.transform(words, starts_at))))
    shares = F.transform(F.filter("held", longest), lambda h: F.struct(
        F.get(rules, h["phrase"])["label"].alias("label"), F.array_max(F.transform(
            F.get(rules, h["phrase"])["notices"], lambda notice: share(h["at"], notice))).alias("share")))
    starts = {label: _phrase_starts(F.col("hits"), phrase) for label, phrase in PHRASES.items()}
    base = F.array_sort(F.array_compact(F.array(*(F.when(F.size(s) > 0, F.lit(label)) for label, s in starts.items()))))
    return (docs.select("doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
            .select("doc_id", "words", hits.alias("hits"), starting.alias("starts"))
            .select("doc_id", "words", "hits", F.filter(F.filter("starts", all_met), verified).alias("held"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), F.concat(*starts.values()).alias("places"),
                    base.alias("base"), F.filter(shares, lambda s: s["share"] >= least).alias("found"))
            .select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                    F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
                    F.array_join("base", ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union("base", F.col("found")["label"])), ",").alias("labels"),
                    F.when(F.size("base") > 0, 1.0).otherwise(
                        F.coalesce(F.array_max(F.col("found")["share"]), F.lit(0.0))).alias("score")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licences(read_table(spark, data_dir, "documents"))
