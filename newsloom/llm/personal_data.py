"""Personal data in texts: patterns, word lists and context vote, and a classifier learns from the votes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.common import read_table, stored

# A match may only start where its first run of characters starts, or right after the match before.
# That finds the same matches and keeps long runs from being tried at each of their characters.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Further candidates: written-out addresses, account and identity numbers, and phone numbers without a country.
MORE = {
    "address": r"(?<![\w.])[A-Za-z0-9._-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:[\[(] ?dot ?[\])]|\.) ?[A-Za-z]{2,12})++",
    "iban": r"(?<![\w+.@-])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\w@-])",
    "ssn": r"(?<![\w+.@-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w@-])",
    "local_phone": r"(?<![\w+.@-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w@-])",
}
#: What a text must hold for a pattern to be tried.
NEEDS = {"email": "@", "ip": ".", "phone": "+", "address": "at", "ssn": "-"}
KINDS = [*BASE, *MORE]

#: Top-level domains in wide use, besides those of countries (two letters).
DOMAINS = "app biz blog cloud com dev edu email eu gov info int io mil mobi museum name net news online org pro shop site store tech tel xyz"
#: Lengths of account numbers by country.
ACCOUNTS = """AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27
GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 MC27 MD24 ME22 MK19
MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20"""
#: First digits of card issuers, and of phone numbers by the zones of country codes.
ISSUERS = r"^(?:4|5[0-8]|2[2-7]|3[0-9]|6)"
ZONES = r"^(?:1[2-9]|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|(?:2[1-689]|3[578]|42|5[09]|6[789]|8[058]|9[679])[0-9])"
#: Words before personal data of each kind, in the languages of the corpus.
CONTEXT = {
    "email": "e-?mail|mail|contact|write|courriel|correo|schreib|kontakt|adresse|address|reach",
    "ip": "ip|host|server|login|adresse|address|client|from",
    "card": "card|karte|carte|tarjeta|visa|mastercard|payment|credit|kredit",
    "phone": "call|phone|tel|telefon|téléphone|teléfono|fax|mobile|handy|contact|reach|whatsapp",
    "iban": "iban|account|konto|compte|cuenta|bank|transfer|überweis",
    "ssn": "ssn|social security|security number|tax id|identity|id",
}
CONTEXT |= {"address": CONTEXT["email"], "local_phone": CONTEXT["phone"]}


def _any_of(found: Column, members: str) -> Column:
    return found.isin(members.split())


def _well_formed(kind: str, found: Column) -> Column:
    """The labeler of patterns: whether a candidate keeps the rules of its kind beyond its shape."""
    if kind in ("email", "address"):
        return F.regexp_extract(found, "([A-Za-z]+)$", 1).rlike("^[A-Za-z]{2,12}$") & ~found.rlike(r"^[.-]|\.\.|\. ")
    if kind == "ip":
        return ~found.rlike(r"^0|\.0[0-9]")
    if kind == "iban":
        clean = F.replace(found, F.lit(" "), F.lit(""))
        symbols = F.split(F.concat(F.substring(clean, 5, 40), F.substring(clean, 1, 4)), "")
        digit = lambda c: F.when(c.rlike("[0-9]"), c.try_cast("int")).otherwise(F.ascii(c) - 55)
        return F.aggregate(symbols, F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(
            (rest * F.when(c.rlike("[0-9]"), 10).otherwise(100) + digit(c)) % 97)) == 1
    if kind == "ssn":
        return found.rlike("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)")
    if kind == "local_phone":
        return found.rlike(r"^\(?[2-9][0-9]{2}\)?[ .-][2-9]") & (found.rlike(r"^\(") == found.rlike(r"\)"))
    return F.lit(True)  # cards and phones are checked before


def _listed(kind: str, found: Column) -> Column:
    """The labeler of word lists: whether a candidate's domain, country, issuer or area is a known one."""
    if kind in ("email", "address"):
        last = F.lower(F.regexp_extract(found, "([A-Za-z]+)$", 1))
        return (F.length(last) == 2) | _any_of(last, DOMAINS)
    if kind == "iban":
        clean = F.replace(found, F.lit(" "), F.lit(""))
        return _any_of(F.concat(F.substring(clean, 1, 2), F.length(clean).cast("string")), ACCOUNTS)
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return ~found.rlike(r"^(?:0|255|22[4-9]|23[0-9])\.")
    if kind == "ssn":
        return F.substring(digits, 1, 3).between("001", "772")  # areas that were given out by region
    if kind == "local_phone":
        return digits.rlike("^[2-9][0-8]") & ~digits.rlike("^.11")
    return digits.rlike(ISSUERS if kind == "card" else ZONES)


def _surroundings(char: Column) -> Column:
    """Class of the character beside a span: 0 none, 1 white space, 2 colon or bracket, 3 other marks, 4 letter or digit."""
    return (F.when(F.coalesce(char, F.lit("")) == "", 0).when(char.rlike(r"\s"), 1).when(char.rlike("[:<>()\\[\\]\"']"), 2)
            .when(char.rlike(r"[\p{L}\p{N}]"), 4).otherwise(3))


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike(
            r"^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """(start, kind's rank, kind, end, votes, features) of the valid matches of a kind, in code points."""
    pattern = {**BASE, **MORE}[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:long,rank:int,kind:string,end:long,votes:int,features:array<int>>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        before = F.substring(pair["gap"], -32, 32)
        told = before.rlike(rf"(?i)\b(?:{CONTEXT[kind]})[^\n]{{0,16}}$")
        votes = (F.when(_well_formed(kind, pair["found"]), 4).otherwise(0) + F.when(_listed(kind, pair["found"]), 2).otherwise(0)
                 + F.when(told, 1).otherwise(0))
        features = F.array(_surroundings(F.substring(pair["gap"], -1, 1)), _surroundings(F.substring(pair["next"], 1, 1)),
                           F.least(F.length(pair["found"]) / 4, F.lit(9)).cast("int"))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), votes.cast("int").alias("votes"), features.alias("features"))
        kept = F.when(_valid(kind, pair["found"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    pairs = F.filter(F.arrays_zip(between.alias("gap"), matches.alias("found"), F.slice(between, 2, 2 ** 31 - 1).alias("next")),
                     lambda p: p["found"].isNotNull())
    found = F.aggregate(pairs, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
    wanted = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike("[0-9][ .-]?[0-9]")
    return F.when(wanted, found).otherwise(empty)


def vote_reliability(counts: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """Chance that a span is personal data for each pattern of three votes, by expectation-maximisation.

    `counts` has the number of spans by pattern (4: pattern labeler, 2: word lists, 1: context).
    Labelers are taken as independent; each starts as right in four of five cases.
    """
    hit, false, prior = [0.8] * 3, [0.2] * 3, 0.5
    chance = {}
    for _ in range(rounds):
        for votes in range(8):
            odds = math.log(prior / (1 - prior))
            for k in range(3):
                yes = votes >> k & 1
                odds += math.log((hit[k] if yes else 1 - hit[k]) / (false[k] if yes else 1 - false[k]))
            chance[votes] = 1 / (1 + math.exp(-odds))
        true = sum(n * chance[v] for v, n in counts.items()) + 1
        rest = sum(n * (1 - chance[v]) for v, n in counts.items()) + 1
        prior = true / (true + rest)
        for k in range(3):
            hit[k] = (sum(n * chance[v] for v, n in counts.items() if v >> k & 1) + 0.8) / (true + 0.6)
            false[k] = (sum(n * (1 - chance[v]) for v, n in counts.items() if v >> k & 1) + 0.2) / (rest + 0.6)
            hit[k], false[k] = min(hit[k], 0.999), max(min(false[k], 0.999), 0.001)
    return chance


def span_classifier(cells: list[tuple[int, list[int], int]], chance: dict[int, float]) -> tuple[list[float], list[list[float]]]:
    """Log odds of each pattern of votes, and what each value of each feature adds to them.

    `cells` has (votes, features, spans). The features of a span and its surroundings are learned from all
    spans, weighted by the aggregated votes. A value seen rarely says little, whichever side it was seen on.
    """
    true = sum(n * chance[v] for v, _, n in cells)
    rest = sum(n * (1 - chance[v]) for v, _, n in cells)
    added = []
    for place in range(3):
        values = []
        for value in range(10):
            own = [(v, n) for v, features, n in cells if features[place] == value]
            yes, no = sum(n * chance[v] for v, n in own), sum(n * (1 - chance[v]) for v, n in own)
            share = (yes + no + 0.1) / (true + rest + 1)
            values.append(math.log((yes + 10 * share) / (true + 10)) - math.log((no + 10 * share) / (rest + 10)))
        added.append(values)
    return [math.log(max(chance[v], 1e-9) / max(1 - chance[v], 1e-9)) for v in range(8)], added


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Spans of personal data in each row of `docs` (doc_id, text).

    Valid e-mail and IP addresses, card and phone numbers always count. Written-out addresses, account and
    identity numbers and local phone numbers that don't overlap them count if the classifier gives at least
    `least`. Patterns, word lists and context vote on every candidate; expectation-maximisation over all
    documents tells how reliable they are, and the classifier learns from the votes so weighted.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the base spans as
    kind:start:end) and spans. Null texts count as empty. One row per input row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spans = F.array_sort(F.concat(*(_spans(F.col("body"), kind) for kind in KINDS)))
    is_base = lambda s: s["kind"].isin(list(BASE))
    alone = lambda s: is_base(s) | ~F.exists(F.filter("found", is_base), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    found = stored(docs.select("doc_id", text.alias("body")).select("doc_id", spans.alias("found")).select(
        "doc_id", F.filter("found", alone).alias("found")), "spans")
    cells = [tuple(r) for r in found.select(F.explode("found").alias("s")).groupBy("s.votes", "s.features").count().collect()]
    counts: dict[int, int] = {}
    for votes, _, n in cells:
        counts[votes] = counts.get(votes, 0) + n
    by_votes, added = span_classifier(cells, vote_reliability(counts))
    look_up = lambda values, at: F.get(F.array(*map(F.lit, values)), at)
    odds = lambda s: sum((look_up(values, s["features"][i]) for i, values in enumerate(added)), look_up(by_votes, s["votes"]))
    base = F.filter("found", is_base)
    kept = F.filter("found", lambda s: is_base(s) | (odds(s) >= math.log(least / (1 - least))))
    return found.select(
        "doc_id", *(_count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(kept).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
