"""Learned views of the log: a query-to-category classifier and a click forecast."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmap.config import shift_day
from shelfmap.functions.columns import pt_date

FEATURE_BUCKETS = 1 << 16


def held_out(term_query) -> "F.Column":
    """Deterministic split: about one query in five is held out, by a hash of its text."""
    return F.pmod(F.xxhash64(term_query), F.lit(5)) == 0


def _pipeline(smoothing: float) -> Pipeline:
    unigram = HashingTF(inputCol="tokens", outputCol="tf1", numFeatures=FEATURE_BUCKETS)
    bigrams = NGram(n=2, inputCol="tokens", outputCol="pairs")
    bigram = HashingTF(inputCol="pairs", outputCol="tf2", numFeatures=FEATURE_BUCKETS)
    features = VectorAssembler(inputCols=["tf1", "tf2"], outputCol="features")
    label = StringIndexer(inputCol="cate1_key", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep")
    model = NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol="features", labelCol="label")
    return Pipeline(stages=[unigram, bigrams, bigram, features, label, model])


def _with_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", F.split("term_query", " "))


def classify_queries(labelled: DataFrame, queries: DataFrame, smoothing: float = 0.2) -> tuple[DataFrame, dict]:
    """Trains a multinomial naive Bayes model on term and term-pair counts.

    ``labelled`` is ``(term_query, cate1_id)``; ``queries`` is ``(term_query)``.
    Returns the predictions ``(term_query, cate1_id, probability)`` of a model
    trained on every labelled query, and the held-out quality of a model
    trained on the non-held-out part: ``accuracy``, ``majority_rate`` and
    ``labelled``. A held-out query whose category no other query has counts as
    a miss.
    """
    data = _with_tokens(labelled.withColumn("cate1_key", F.col("cate1_id").cast("string"))).persist()
    train = data.where(~held_out(F.col("term_query")))
    test = data.where(held_out(F.col("term_query")))
    trial = _pipeline(smoothing).fit(train)
    scored = trial.transform(test)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("hits")
    ).first()
    common = train.groupBy("cate1_key").count().orderBy(F.col("count").desc(), "cate1_key").first()
    majority_hits = test.where(F.col("cate1_key") == (common["cate1_key"] if common else None)).count()
    n = stats["n"] or 0
    quality = {
        "labelled": data.count(),
        "held_out": n,
        "accuracy": (stats["hits"] / n) if n else None,
        "majority_rate": (majority_hits / n) if n else None,
    }
    model = _pipeline(smoothing).fit(data)
    labels = model.stages[4].labels
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]), (F.col("prediction") + 1).cast("int"))
    predicted = model.transform(_with_tokens(queries).withColumn("cate1_key", F.lit(labels[0])))
    out = predicted.select(
        "term_query",
        label_of.cast("bigint").alias("cate1_id"),
        F.array_max(vector_to_array("probability")).alias("probability", metadata=quality),
    )
    data.unpersist()
    return out, quality


def daily_keyword_clicks(clicks: DataFrame) -> DataFrame:
    """``(key_word, pt, clicks)``: kept clicks per keyword and load day."""
    return clicks.groupBy("key_word", "pt").agg(F.count(F.lit(1)).alias("clicks"))


def forecast_next_day(
    daily: DataFrame, last_day: int, alpha: float = 0.3, horizon_days: int = 180, weekday_range: tuple[float, float] = (0.5, 2.0)
) -> DataFrame:
    """Next-day click forecast per keyword by exponential smoothing over the daily history.

    Days without clicks count as zero.  The smoothed level of a series with
    zeros is a weighted sum of its non-zero days, ``alpha * (1 - alpha)^age``
    for a day ``age`` days before ``last_day``, so it is
    one aggregation over the sparse (keyword, day) rows with no calendar
    fill.  A weekday factor from the last four weeks scales the level. It is held within
    ``weekday_range``, as four days of a rare keyword say little about the weekday.
    """
    age = F.datediff(pt_date(F.lit(last_day)), pt_date("pt"))
    rows = daily.withColumn("age", age).where((F.col("age") >= 0) & (F.col("age") < horizon_days))
    weight = F.lit(alpha) * F.pow(F.lit(1.0 - alpha), F.col("age"))
    next_weekday = F.dayofweek(F.date_add(pt_date(F.lit(last_day)), 1))
    same_weekday = (F.col("age") < 28) & (F.dayofweek(pt_date("pt")) == next_weekday)
    per_word = rows.groupBy("key_word").agg(
        F.sum(F.col("clicks") * weight).alias("level"),
        F.sum(F.when(F.col("age") < 28, F.col("clicks")).otherwise(0)).alias("last_28"),
        F.sum(F.when(same_weekday, F.col("clicks")).otherwise(0)).alias("same_weekday_28"),
        F.sum(F.when(F.col("age") < 7, F.col("clicks")).otherwise(0)).alias("last_7"),
        F.sum(F.when(F.col("age") == 0, F.col("clicks")).otherwise(0)).alias("last_day"),
    )
    weekday_factor = F.when(F.col("last_28") > 0, (F.col("same_weekday_28") / F.lit(4.0)) / (F.col("last_28") / F.lit(28.0))).otherwise(1.0)
    factor = F.least(F.greatest(weekday_factor, F.lit(weekday_range[0])), F.lit(weekday_range[1]))
    return per_word.select(
        "key_word",
        F.lit(last_day).cast("bigint").alias("last_pt"),
        F.col("last_day").cast("bigint").alias("last_day_clicks"),
        (F.col("last_7") / F.lit(7.0)).alias("mean_7d"),
        (F.col("level") * factor).alias("forecast_clicks"),
    )


def forecast_backtest(daily: DataFrame, last_day: int, alpha: float = 0.3) -> DataFrame:
    """One row: mean absolute error of the forecast for ``last_day`` made the day before, and of the naive forecast."""
    before = shift_day(last_day, -1)
    made = forecast_next_day(daily.where(F.col("pt") <= before), before, alpha)
    actual = daily.where(F.col("pt") == last_day).select("key_word", F.col("clicks").alias("actual"))
    both = made.join(actual, "key_word", "full")
    err = F.abs(F.coalesce("forecast_clicks", F.lit(0.0)) - F.coalesce("actual", F.lit(0)))
    naive = F.abs(F.coalesce("last_day_clicks", F.lit(0)) - F.coalesce("actual", F.lit(0)))
    return both.agg(F.avg(err).alias("mae"), F.avg(naive).alias("naive_mae"), F.count(F.lit(1)).alias("keywords"))

