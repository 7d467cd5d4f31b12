"""The model comparison and timeline over the real tables obey their laws."""

from pyspark.sql import functions as F

from airlens.plans import forecasts


def test_comparison_ranks_five_models_per_pollutant(spark, small):
    rows = forecasts.forecast_model_comparison(spark, small).collect()
    models = {"decision_tree", "random_forest", "boosted_trees", "arima", "training_mean"}
    by_pollutant = {}
    for r in rows:
        by_pollutant.setdefault(r.pollutant, []).append(r)
        if r.rmse is not None:
            assert r.rmse >= r.mae >= 0
    assert set(by_pollutant) == {"NO2", "O3", "SO2", "CO"}
    for group in by_pollutant.values():
        assert {r.model for r in group} == models
        assert sorted(r["rank"] for r in group) == [1, 2, 3, 4, 5]
        ordered = sorted(group, key=lambda r: r["rank"])
        rmses = [r.rmse for r in ordered if r.rmse is not None]
        assert rmses == sorted(rmses)


def test_timeline_segments_line_up_with_scored_rows(spark, small):
    timeline = forecasts.forecast_timeline(spark, small).cache()
    counts = {(r.model, r.pollutant, r.segment): r["count"]
              for r in timeline.groupBy("model", "pollutant", "segment").count().collect()}
    for (model, pollutant, segment), n in counts.items():
        if segment == "test":
            assert counts[(model, pollutant, "predicted")] == n
    assert timeline.where("segment = 'train' AND year(date) > 2014").count() == 0
    assert timeline.where("model = 'arima' AND date > DATE'2016-12-31'").count() == 0
    trains = {k[1]: v for k, v in counts.items() if k[2] == "train"}
    assert all(v > 0 for v in trains.values())
    assert timeline.where(F.col("segment").isin("train", "test") & F.col("value").isNull()).count() == 0
