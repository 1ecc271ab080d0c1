"""Learning a post's language from its text, to fill missing, undetermined or dirty codes.

A Spark ML pipeline: word tokens (optionally with character 3-grams), hashed into a
sparse count vector, and a multinomial naive Bayes classifier. On the post table words
alone already classify held-out posts almost perfectly, at a fifth of the cost of adding
character 3-grams; the 3-grams help for short or code-mixed text. Training, evaluation and prediction are
distributed Spark jobs; nothing but the fitted model's parameters reaches the driver.
Labelled posts are those with a non-empty body and a lower-case ASCII code of 2 or 3
letters other than ``und``; a random 10% of them is withheld to measure accuracy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions import text as T
from murmuration.operators.posts import distinct_tweets
from murmuration.sources import workspace

NUM_FEATURES = 1 << 18


@dataclass
class LanguageModelResult:
    model: PipelineModel
    accuracy: float
    holdout_rows: int


def _features(df: DataFrame, char_grams: bool = False) -> DataFrame:
    w = T.words(F.col("tweet"))
    if not char_grams:
        return df.withColumn("tokens", w)
    padded = F.concat(F.lit(" "), F.lower(F.col("tweet")), F.lit(" "))
    grams = F.expr("transform(sequence(1, greatest(length(_p) - 2, 1)), i -> substring(_p, i, 3))")
    return df.withColumn("_p", padded).withColumn("tokens", F.concat(w, grams)).drop("_p")


def labelled_posts(tweets: DataFrame) -> DataFrame:
    posts = distinct_tweets(tweets.select("tweet_id", "tweet", "language"))
    lang = F.col("language")
    return posts.where(
        F.col("tweet").isNotNull() & (F.col("tweet") != "") & lang.rlike(T.LABEL_LANGUAGE) & (lang != "und")
    )


def train_language_model(
    tweets: DataFrame, holdout: float = 0.1, seed: int = 7, char_grams: bool = False
) -> LanguageModelResult:
    """Fit on 90% of labelled posts and measure accuracy on the withheld 10%.

    The labelled posts are written once to the checkpoint folder, so the split, the fit
    passes and the evaluation all read the same rows.
    """
    data = _features(workspace.checkpoint(labelled_posts(tweets)), char_grams)
    train, test = data.randomSplit([1.0 - holdout, holdout], seed=seed)
    indexer = StringIndexer(inputCol="language", outputCol="label", handleInvalid="keep")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.1)
    indexer_model = indexer.fit(train)
    back = IndexToString(inputCol="prediction", outputCol="predicted_language", labels=indexer_model.labels)
    model = Pipeline(stages=[indexer_model, tf, nb, back]).fit(train)
    model.char_grams = char_grams
    scored = model.transform(test).agg(
        F.count("*").alias("n"), F.count_if(F.col("predicted_language") == F.col("language")).alias("ok")
    ).first()
    n = scored["n"] or 0
    accuracy = (scored["ok"] / n) if n else float("nan")
    return LanguageModelResult(model=model, accuracy=accuracy, holdout_rows=n)


def predict_languages(model: PipelineModel, tweets: DataFrame) -> DataFrame:
    """``(tweet_id, predicted_language)`` for every distinct post with a non-empty body."""
    posts = distinct_tweets(tweets.select("tweet_id", "tweet")).where(F.col("tweet").isNotNull() & (F.col("tweet") != ""))
    posts = _features(posts.withColumn("language", F.lit(None).cast("string")), getattr(model, "char_grams", False))
    return model.transform(posts).select("tweet_id", "predicted_language")
