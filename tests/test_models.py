"""Model jobs on the small tables: laws that hold whatever the exact predictions are."""

import math

from pyspark.sql import functions as F

from wellcast.config import GRADIENT_BOOSTING, RANDOM_FOREST
from wellcast.functions.metrics import regression_metrics
from wellcast.plans import forecast_jobs


def test_candidates_beat_the_mean_on_test(spark, small_folder):
    table = {r.modelo: r for r in forecast_jobs.refit_and_test(spark, small_folder).collect()}
    assert set(table) == {RANDOM_FOREST, GRADIENT_BOOSTING, "persistencia", "media"}
    assert len({r.registros for r in table.values()}) == 1
    for name in (RANDOM_FOREST, GRADIENT_BOOSTING):
        assert table[name].mae < table["media"].mae


def test_backtests_agree_with_the_metrics_table(spark, small_folder):
    preds = forecast_jobs.random_forest_backtest(spark, small_folder)
    assert preds.columns == ["idpozo", "fecha", "real", "predicha"]
    assert preds.select("idpozo", "fecha").distinct().count() == preds.count()
    mae = regression_metrics(preds).first().mae
    table = {r.modelo: r for r in forecast_jobs.refit_and_test(spark, small_folder).collect()}
    assert math.isclose(mae, table[RANDOM_FOREST].mae, rel_tol=1e-12)


def test_selection_marks_one_trained_candidate(spark, small_folder):
    rows = forecast_jobs.select_model(spark, small_folder).collect()
    chosen = [r.modelo for r in rows if r.seleccionado]
    assert len(chosen) == 1 and chosen[0] in (RANDOM_FOREST, GRADIENT_BOOSTING)
    trained = {r.modelo: r.mae for r in rows if r.modelo in (RANDOM_FOREST, GRADIENT_BOOSTING)}
    assert trained[chosen[0]] == min(trained.values())


def test_importances_are_a_distribution(spark, small_folder):
    fitted = forecast_jobs.fitted(spark, small_folder, "dev", RANDOM_FOREST)
    imp = fitted.model.stages[-1].featureImportances.toArray()
    assert all(v >= 0 for v in imp) and math.isclose(sum(imp), 1.0, rel_tol=1e-9)
    top = forecast_jobs.feature_importance(spark, small_folder).collect()
    assert [r.posicion for r in top] == list(range(1, 16))
    assert all(a.importancia >= b.importancia for a, b in zip(top, top[1:]))


def test_bundle_reload_predicts_the_same(spark, small_folder):
    rows = forecast_jobs.model_bundle_roundtrip(spark, small_folder).collect()
    assert rows and all(r.antes == r.despues for r in rows)


def test_log_target_forest_stays_above_minus_one(spark, small_folder):
    out = forecast_jobs.log_target_forest(spark, small_folder)
    assert out.where(F.col("predicha") <= -1).count() == 0


def test_selection_reads_the_extract_for_its_key_at_most_twice(spark, small_folder, monkeypatch):
    calls, real = [], forecast_jobs.fingerprint
    monkeypatch.setattr(forecast_jobs, "fingerprint", lambda df: calls.append(1) or real(df))
    forecast_jobs.select_model(spark, small_folder)
    assert len(calls) <= 2
