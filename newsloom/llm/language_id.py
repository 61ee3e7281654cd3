"""Language identification: the family first, then the language within it."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.config import ship_code
from newsloom.llm.common import labelled_sample, read_table

#: Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": "da de en is nl no nb nn sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
}
BUCKETS = 1 << 13
_NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Bytes counted at a time, which bounds memory on very long texts.
SLICE = 1 << 20


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members.split()), language)


def letter_profile(text: str | None) -> np.ndarray | None:
    """Scaled counts of hashed runs of 1 to 3 bytes in the words of a text; None without a letter."""
    words = _NOT_LETTERS.sub(" ", text or "").strip().lower()
    if not any(map(str.isalpha, words)):  # such as fractions and Roman numeral signs
        return None
    data = np.frombuffer(f" {words} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS)
    for start in range(0, len(data), SLICE):
        part = data[start:start + SLICE + 2]
        pair = part[:-1] + (part[1:] << 8)
        triple = pair[:-1] + (part[2:] << 16) if len(part) > 2 else pair[:0]
        for run, salt in ((part, 1), (pair, 2), (triple, 3)):
            counts += np.bincount(((run + np.uint32(salt << 24)) * np.uint32(2654435761)) >> np.uint32(19),
                                  minlength=BUCKETS)
    scaled = np.sqrt(counts)
    return (scaled / np.linalg.norm(scaled)).astype(np.float32)


def linear_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, rounds: int = 150) -> np.ndarray:
    """Weights of a squared-hinge support vector machine, the bias last, by accelerated gradient descent."""
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for k in range(rounds):
        pull = share * y * np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1]))
        step = ahead - 0.25 * (penalty * ahead - 2 * np.append(pull @ x, pull.sum()))
        w, ahead = step, step + np.float32(k / (k + 3)) * (step - w)
    return w


class LanguageModel:
    """One machine per pair of families, and per pair of languages within a family."""

    def __init__(self, profiles: np.ndarray, languages: np.ndarray) -> None:
        families = np.array([family(x) for x in languages])
        self.families = self._pairs(profiles, families)
        self.within = {f: self._pairs(profiles[families == f], languages[families == f]) for f in np.unique(families)}

    @staticmethod
    def _pairs(x: np.ndarray, labels: np.ndarray) -> tuple[list[str], list]:
        names = sorted(set(labels))
        machines = []
        for a, b in combinations(range(len(names)), 2):
            rows = np.isin(labels, [names[a], names[b]])
            machines.append((a, b, linear_svm(x[rows].astype(np.float32), labels[rows] == names[a])))
        return names, machines

    @staticmethod
    def _vote(group: tuple[list[str], list], profile: np.ndarray) -> tuple[str, float]:
        names, machines = group
        votes = np.zeros(len(names))
        for a, b, w in machines:
            chance = 1 / (1 + np.exp(-4 * (profile @ w[:-1] + w[-1])))
            votes[a] += chance
            votes[b] += 1 - chance
        best = int(np.argmax(votes))
        return names[best], float(votes[best] / max(1, len(names) - 1)) if machines else 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        profile = letter_profile(text)
        if profile is None or not self.families[0]:
            return "und", 0.0
        group, sure = self._vote(self.families, profile)
        language, within = self._vote(self.within[group], profile)
        return language, sure * within


def train_language_model(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fit on at most about `per_language` texts of each language of `docs` (doc_id, text, lang).

    Their profiles reach the driver as half-precision numbers, 16 kB a text.
    """
    ship_code(docs.sparkSession)
    sample = labelled_sample(docs.select("doc_id", "text", "lang"), "lang", "doc_id", per_language)

    def profiles(frames):
        for frame in frames:
            found = [(lang, p.astype(np.float16).tobytes()) for lang, text in zip(frame["lang"], frame["text"])
                     if (p := letter_profile(text)) is not None]
            yield pd.DataFrame(found, columns=["lang", "profile"])

    rows = sample.select("lang", "text").mapInPandas(profiles, "lang string, profile binary").toPandas()
    languages = rows["lang"].to_numpy(str)
    x = np.frombuffer(b"".join(rows.pop("profile")), np.float16).reshape(len(languages), BUCKETS)
    return LanguageModel(x, languages)


def predicted_language(model: LanguageModel, spark: SparkSession) -> callable:
    """A column function from text to (lang_pred, score); `und` for null texts and those without a letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out.

    Returns doc_id, held_out, lang_pred and score. Repeated rows are returned as often as they occur.
    """
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    predict = predicted_language(model, spark)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict("text").alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")
