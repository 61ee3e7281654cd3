"""Models over article text, trained and applied with Spark ML.

Training and scoring are distributed: words are hashed per row, and the models
aggregate per label or per topic across executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import LDA
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_url_length(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows have a URL of even length, test rows an odd one."""
    odd = (F.length("url") % 2) == 1
    return examples.where(~odd), examples.where(odd)


def telling_words(words: DataFrame, least_deviation: float) -> DataFrame:
    """Words that some label's titles hold clearly more often than chance: (word).

    ``words`` has label and the distinct words of each title. A word stays if, for a label
    that has it twice or more, its count lies ``least_deviation`` standard deviations above
    what the label's share of all titles would give.
    """
    shares = words.groupBy("label").agg((F.count("*") / max(1, words.count())).alias("share"))
    met = words.select("label", F.explode("words").alias("word")).groupBy("word", "label").agg(F.count("*").alias("met"))
    uses = met.groupBy("word").agg(F.sum("met").alias("uses"))
    expected = F.col("uses") * F.col("share")
    return (met.where("met >= 2").join(uses, "word").join(shares, "label")
            .where(F.col("met") - expected >= least_deviation * F.sqrt(expected * (1 - F.col("share")) + 0.5))
            .select("word").distinct())


def predict_categories(train: DataFrame, test: DataFrame, least_deviation: float = 3.0,
                       penalty: float = 1e-3) -> DataFrame:
    """url, label and predicted label for each test row, learned from the titles of the training rows.

    Both tables have url (unique), title and label. A regularised multinomial logistic regression
    weighs the telling words of a title; words, labels and weights come from the training rows
    only. Titles without a telling word get the label most likely without one.
    """
    def split(rows: DataFrame) -> DataFrame:
        words = F.split(F.lower(F.regexp_replace(F.coalesce("title", F.lit("")), '"', " ")), r"\s+")
        return rows.select("url", "label", F.array_distinct(F.array_remove(words, "")).alias("words"))

    train, test = split(train), split(test)
    telling = telling_words(train, least_deviation).checkpoint(eager=True)

    def with_telling_words(rows: DataFrame) -> DataFrame:
        found = (rows.select("url", F.explode("words").alias("word")).join(telling, "word")
                 .groupBy("url").agg(F.collect_list("word").alias("telling")))
        # Every title has the empty word, so there is a feature even without telling words.
        return rows.join(found, "url", "left").select(
            "url", "label", F.concat(F.array(F.lit("")), F.coalesce("telling", F.array().cast("array<string>")))
            .alias("telling"))

    indexer = StringIndexer(inputCol="label", outputCol="label_idx")
    terms = CountVectorizer(inputCol="telling", outputCol="features", vocabSize=telling.count() + 1, minDF=1.0,
                            binary=True)
    regression = LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                                    regParam=penalty, standardization=False)
    known = with_telling_words(train).checkpoint(eager=True)
    labels, words = indexer.fit(known), terms.fit(known)
    model = regression.fit(words.transform(labels.transform(known)))
    scored = model.transform(words.transform(with_telling_words(test)))
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels).transform(scored)
    return named.select("url", "label", "predicted")


def topic_clusters(docs: DataFrame, k: int = 8, top_terms: int = 6,
                   seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Topics of article texts with LDA; each document gets its most likely topic.

    ``docs`` has url and text. Returns url, topic, weight (that topic's share
    of the document) and the topic's most characteristic terms.
    """
    tokenizer = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{M}]+", toLowercase=True,
                               minTokenLength=3)
    terms = tokenizer.transform(docs).select(F.explode("tokens").alias("term")).agg(F.count_distinct("term")).first()[0]
    cv = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=max(1, terms), minDF=1.0)
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", featuresCol="features",
              topicDistributionCol="topics")
    model = Pipeline(stages=[tokenizer, cv, lda]).fit(docs)
    spark = docs.sparkSession
    vocab = spark.createDataFrame(list(enumerate(model.stages[1].vocabulary)), "term_index int, term string")
    described = model.stages[2].describeTopics(top_terms)
    ranked_terms = described.select(F.col("topic").cast("int").alias("topic"),
                                    F.posexplode("termIndices").alias("rank", "term_index"))
    terms = (ranked_terms.join(F.broadcast(vocab), "term_index")
             .groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("t"))
             .select("topic", F.transform("t", lambda x: x["term"]).alias("terms")))
    scored = model.transform(docs).select("url", vector_to_array("topics").alias("dist"))
    best = scored.select("url", F.array_max(F.transform("dist", lambda p, i: F.struct(p.alias("p"), i.alias("i"))))
                         .alias("b"))
    assigned = best.select("url", F.col("b.i").cast("int").alias("topic"), F.col("b.p").alias("weight"))
    return assigned.join(F.broadcast(terms), "topic").select("url", "topic", "weight", "terms")
