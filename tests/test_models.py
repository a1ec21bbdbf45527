"""Learned views: held-out quality of the classifier and a sane forecast."""

from __future__ import annotations

from shelfmap.plans import queries as Q


def test_classifier_beats_the_majority_label(spark, large_dir):
    quality = Q.query_category_classifier_quality(spark, large_dir).first()
    assert quality.labelled >= 1000
    assert quality.accuracy >= 0.6
    assert quality.accuracy >= quality.majority_rate + 0.2


def test_predictions_cover_every_searched_query(spark, small_dir):
    predictions = Q.query_category_classifier(spark, small_dir).toPandas()
    queries = Q.plan_for(spark, small_dir).query_dictionary_terms.where("term_query <> ''").select("term_query").distinct()
    assert set(predictions["term_query"]) == {r.term_query for r in queries.collect()}
    assert predictions["term_query"].is_unique
    assert ((predictions["probability"] > 0) & (predictions["probability"] <= 1)).all()


def test_forecast_is_non_negative(spark, small_dir):
    forecast = Q.keyword_click_forecast(spark, small_dir).toPandas()
    assert (forecast["forecast_clicks"] >= 0).all()
    assert forecast["key_word"].is_unique
