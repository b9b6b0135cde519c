"""Model jobs over the training extract: features, candidates, selection, bundle, training.

Fitting a tree ensemble is the expensive step, so within one Spark
application the labelled panel (a written table) and each fitted pipeline are
kept per (content of the extract, rows, model) and reused by the jobs that need the
same fit; the fits are seeded, so reuse gives the same result as a refit.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.config import DEEP_BOOSTING, DEFAULT_SPEC, GRADIENT_BOOSTING, RANDOM_FOREST
from wellcast.operators import features, forecast, models, panel, scoring, splits
from wellcast.plans import bundle, training
from wellcast.plans.panel_jobs import extract
from wellcast.session import new_run_folder
from wellcast.sources.fingerprint import fingerprint
from wellcast.sources.tables import REQUESTS, read_table

SPEC = DEFAULT_SPEC
_PANELS: dict[tuple, tuple[DataFrame, dict]] = {}
_FITS: dict[tuple, models.FittedModel] = {}
_BUNDLES: dict[tuple, str] = {}


def _key(spark: SparkSession, folder: str) -> tuple:
    return (spark.sparkContext.applicationId, fingerprint(extract(spark, folder)).first()["huella"])


def labelled_panel(spark: SparkSession, folder: str, key: tuple | None = None) -> tuple[DataFrame, dict]:
    key = key or _key(spark, folder)
    if key not in _PANELS:
        prepared = panel.prepare_panel(extract(spark, folder), SPEC)
        _PANELS[key] = splits.label_splits(prepared, 3, 3, 3, SPEC)
    return _PANELS[key]


def _rows(labelled: DataFrame, which: str) -> DataFrame:
    if which == "train":
        return splits.rows_in(labelled, splits.TRAIN)
    return splits.development(labelled)


def fitted(spark: SparkSession, folder: str, which: str, name: str) -> models.FittedModel:
    """A candidate fitted on train ("train") or train plus validation ("dev")."""
    return _fit_fn(spark, folder)(which, name)


def _test(labelled: DataFrame) -> DataFrame:
    return splits.rows_in(labelled, splits.TEST)


def impute_fit(spark: SparkSession, folder: str) -> DataFrame:
    labelled, _ = labelled_panel(spark, folder)
    return features.impute_table(_rows(labelled, "train"), SPEC)


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    labelled, _ = labelled_panel(spark, folder)
    return features.category_index(_rows(labelled, "train"), SPEC)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot feature vector of every panel row, preparation fitted on train rows."""
    labelled, _ = labelled_panel(spark, folder)
    out = features.assemble_features(_rows(labelled, "train"), labelled, "onehot", SPEC)
    return out.select(SPEC.id_col, SPEC.date_col, "split", vector_to_array("features").alias("features"))


def _backtest(spark: SparkSession, folder: str, name: str) -> DataFrame:
    labelled, _ = labelled_panel(spark, folder)
    return models.predict(fitted(spark, folder, "dev", name).model, _test(labelled), SPEC)


def random_forest_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return _backtest(spark, folder, RANDOM_FOREST)


def gradient_boosting_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return _backtest(spark, folder, GRADIENT_BOOSTING)


def deep_boosting_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return _backtest(spark, folder, DEEP_BOOSTING)


def _fit_fn(spark: SparkSession, folder: str) -> models.FitFn:
    """Fits over the extract as it is now, whose content is read for its key only once."""
    key = _key(spark, folder)

    def fit(which: str, name: str) -> models.FittedModel:
        if (*key, which, name) not in _FITS:
            labelled, _ = labelled_panel(spark, folder, key)
            _FITS[(*key, which, name)] = models.fit_candidate(_rows(labelled, which), models.CANDIDATES[name], SPEC)
        return _FITS[(*key, which, name)]

    return fit


CANDIDATE_ORDER = (RANDOM_FOREST, GRADIENT_BOOSTING)


def select_model(spark: SparkSession, folder: str) -> DataFrame:
    labelled, _ = labelled_panel(spark, folder)
    table, _ = models.validation_table(labelled, _fit_fn(spark, folder), CANDIDATE_ORDER, SPEC)
    return table


def _winner(spark: SparkSession, folder: str) -> str:
    labelled, _ = labelled_panel(spark, folder)
    _, winner = models.validation_table(labelled, _fit_fn(spark, folder), CANDIDATE_ORDER, SPEC)
    return winner


def refit_and_test(spark: SparkSession, folder: str) -> DataFrame:
    labelled, _ = labelled_panel(spark, folder)
    return models.test_table(labelled, _fit_fn(spark, folder), CANDIDATE_ORDER, SPEC)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    top = models.feature_importance(fitted(spark, folder, "dev", RANDOM_FOREST), 15)
    return spark.createDataFrame(top, "posicion int, feature string, importancia double")


def _notebook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Producing rows with the positional previous value and both exploration splits."""
    lagged = panel.positional_lag(extract(spark, folder), SPEC).where(F.col(SPEC.target) > 0)
    with_month = lagged.withColumn(
        "conjunto", F.when(F.col(SPEC.month_col) <= 9, splits.TRAIN).otherwise(splits.TEST)
    )
    u = splits.unit_hash(42, SPEC.id_col, SPEC.year_col, SPEC.month_col, SPEC.target)
    return with_month.withColumn(
        "conjunto_aleatorio", F.when(u < 0.8, splits.TRAIN).otherwise(splits.TEST)
    )


def log_target_forest(spark: SparkSession, folder: str) -> DataFrame:
    return models.log_target_forest(_notebook_rows(spark, folder), SPEC, trees=100, seed=42)


def compare_experiments(spark: SparkSession, folder: str) -> DataFrame:
    return models.compare_experiments(_notebook_rows(spark, folder), SPEC)


def model_bundle_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    labelled, cutoffs = labelled_panel(spark, folder)
    winner = _winner(spark, folder)
    dataset = fingerprint(extract(spark, folder)).first()["huella"]
    path = new_run_folder(spark, "bundle")
    return training.bundle_roundtrip(
        spark, labelled, cutoffs, dataset, winner, fitted(spark, folder, "dev", winner), path, SPEC
    )


def train_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job; returns the test metrics with the selected model marked.

    The report, holdout predictions and bundle are written below a new run
    folder in the shared checkpoint folder.
    """
    labelled, cutoffs = labelled_panel(spark, folder)
    result = training.train(
        spark,
        extract(spark, folder),
        training.TrainConfig(),
        SPEC,
        labelled=labelled,
        cutoffs=cutoffs,
        fit=_fit_fn(spark, folder),
    )
    _BUNDLES[_key(spark, folder)] = result.bundle_path
    return result.metrics


def trained_bundle(spark: SparkSession, folder: str) -> bundle.Bundle:
    """The bundle of the training job, read back from storage; trains first if this application has not yet."""
    key = _key(spark, folder)
    if key not in _BUNDLES:
        train_forecast(spark, folder)
    return bundle.open_bundle(spark, _BUNDLES[key])


def score_requests_trained(spark: SparkSession, folder: str) -> DataFrame:
    """Every forecast request scored by the reloaded model, with the intervals calibrated for it."""
    saved = trained_bundle(spark, folder)
    scored = scoring.score_requests(read_table(spark, folder, REQUESTS), calibration=saved.calibration, model=saved.model)
    return scored.select("solicitud_id", "idpozo", "valido", "produccion_predicha", "inferior", "superior", "radio")


def forecast_next_month(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's oil of every well still reporting, by the reloaded model."""
    saved = trained_bundle(spark, folder)
    return forecast.forecast_next_month(extract(spark, folder), saved.model, saved.calibration, SPEC)


def boosting_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """How many boosting rounds the training months support."""
    labelled, _ = labelled_panel(spark, folder)
    return models.boosting_early_stopping(_rows(labelled, "train"), SPEC)


def shap_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean |SHAP| per encoded feature of the selected model, over 1,000 seeded test rows."""
    from wellcast.operators import explain

    labelled, _ = labelled_panel(spark, folder)
    winner = _winner(spark, folder)
    chosen = fitted(spark, folder, "dev", winner)
    sample = splits.bounded_sample(_test(labelled), [SPEC.id_col, SPEC.date_col], k=1000, seed=42)
    return explain.shap_importance(
        spark, chosen.model, chosen.feature_names, sample, average=(winner == RANDOM_FOREST)
    )
