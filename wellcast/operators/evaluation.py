"""Holdout evaluation: metrics overall and per segment, bands, baselines, audit.

Every metric table is one grouped aggregation (partial aggregates per task,
one shuffle of a few numbers per group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.config import DEFAULT_SPEC, MEAN, PERSISTENCE, RANDOM_FOREST, PanelSpec
from wellcast.functions.columns import notebook_band, report_band, round_cents
from wellcast.functions.metrics import finish_metrics, metric_partials, regression_metrics
from wellcast.operators.splits import LABELLED_PANEL_SQL, DEVELOPMENT, TEST, TRAIN, VALIDATION, rows_in


class AuditFailed(AssertionError):
    """Raised when a published metric does not match its evidence."""


def winner_rows(predictions: DataFrame, model: str = RANDOM_FOREST) -> DataFrame:
    return predictions.where(F.col("modelo") == model)


def metrics_by_model(predictions: DataFrame) -> DataFrame:
    return regression_metrics(predictions, by=["modelo"])


def metrics_by(predictions: DataFrame, key: str) -> DataFrame:
    """The metrics per distinct value of ``key``, NULL kept as its own group."""
    return regression_metrics(predictions, by=[key])


def metrics_by_band(predictions: DataFrame) -> DataFrame:
    banded = predictions.withColumn("rango_produccion", report_band("real"))
    return regression_metrics(banded, by=["rango_produccion"])


def metrics_by_month(predictions: DataFrame, date_col: str = "fecha") -> DataFrame:
    monthly = predictions.withColumn("mes", F.month(date_col).cast("int"))
    return regression_metrics(monthly, by=["mes"], rounded=True).orderBy("mes")


def error_by_band(predictions: DataFrame) -> DataFrame:
    """Rows, mean actual, mean predicted and MAE per five-way band of actual oil."""
    banded = predictions.withColumn("rango", notebook_band("real")).where(
        F.col("rango").isNotNull()
    )
    return banded.groupBy("rango").agg(
        F.count(F.lit(1)).alias("registros"),
        round_cents(F.avg("real")).alias("real_promedio"),
        round_cents(F.avg("predicha")).alias("predicha_promedio"),
        round_cents(F.avg(F.abs(F.col("real") - F.col("predicha")))).alias("mae"),
    )


def monthly_actual_vs_predicted(predictions: DataFrame, date_col: str = "fecha") -> DataFrame:
    return (
        predictions.groupBy(date_col)
        .agg(F.sum("real").alias("real_total"), F.sum("predicha").alias("predicha_total"))
        .orderBy(date_col)
    )


def evaluation_table(predictions: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Holdout rows with well status and production band."""
    return predictions.select(
        spec.date_col,
        spec.id_col,
        "provincia",
        "cuenca",
        "real",
        "predicha",
        "estado_pozo",
        report_band("real").alias("rango_produccion"),
    )


def recomputed_metrics(predictions: DataFrame, date_col: str = "fecha") -> DataFrame:
    """Per (model, month) and per model over all months (month NULL), rounded.

    One ``rollup`` pass yields both levels; the grand total it adds is dropped.
    """
    monthly = predictions.withColumn("mes", F.month(date_col).cast("int"))
    agg = monthly.rollup("modelo", "mes").agg(
        *metric_partials(F.col("real"), F.col("predicha")), F.grouping_id().alias("_gid")
    )
    agg = agg.where(F.col("_gid") < 3)
    return finish_metrics(agg, ["modelo", "mes"], rounded=True)


def audit_published_metrics(predictions: DataFrame, published: DataFrame) -> DataFrame:
    """Published holdout metrics side by side with metrics recomputed from predictions."""
    obs = recomputed_metrics(predictions).select(
        "modelo",
        "mes",
        F.col("registros").alias("obs_registros"),
        F.col("mae").alias("obs_mae"),
        F.col("rmse").alias("obs_rmse"),
        F.col("r2").alias("obs_r2"),
    ).alias("o")
    pub = published.select(
        "modelo",
        F.col("mes").cast("int").alias("mes"),
        F.col("registros").cast("long").alias("pub_registros"),
        F.col("mae").alias("pub_mae"),
        F.col("rmse").alias("pub_rmse"),
        F.col("r2").alias("pub_r2"),
    ).alias("p")
    cond = (F.col("o.modelo") == F.col("p.modelo")) & F.col("o.mes").eqNullSafe(F.col("p.mes"))
    joined = obs.join(pub, cond, "full_outer")

    def same(pub_c: str, obs_c: str):
        return F.coalesce(round_cents(F.col(pub_c)) == F.col(obs_c), F.lit(False))

    both = F.col("o.modelo").isNotNull() & F.col("p.modelo").isNotNull()
    coincide = (
        both
        & F.coalesce(F.col("pub_registros") == F.col("obs_registros"), F.lit(False))
        & same("pub_mae", "obs_mae")
        & same("pub_rmse", "obs_rmse")
        & same("pub_r2", "obs_r2")
    )
    return joined.select(
        F.coalesce(F.col("o.modelo"), F.col("p.modelo")).alias("modelo"),
        F.when(F.col("o.modelo").isNotNull(), F.col("o.mes")).otherwise(F.col("p.mes")).alias("mes"),
        "pub_registros",
        "obs_registros",
        "pub_mae",
        "obs_mae",
        "pub_rmse",
        "obs_rmse",
        "pub_r2",
        "obs_r2",
        coincide.alias("coincide"),
    )


def assert_audit_passes(audit: DataFrame) -> None:
    """Fail the audit run when any published metric disagrees with its evidence."""
    bad = audit.where(~F.col("coincide")).select("modelo", "mes").limit(20).collect()
    if bad:
        shown = ", ".join(f"{r['modelo']}/{r['mes']}" for r in bad)
        raise AuditFailed(f"published metrics do not match the predictions: {shown}")


# ---- baselines -------------------------------------------------------------


def persistence_baseline(labelled: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Predict last month's value; metrics on validation and test."""
    rows = rows_in(labelled, VALIDATION, TEST).select(
        "split", F.col(spec.target).alias("real"), F.col(spec.target_lag).alias("predicha")
    )
    return regression_metrics(rows, by=["split"]).select(
        F.lit(PERSISTENCE).alias("modelo"), "split", "registros", "mae", "rmse", "r2"
    )


def mean_baseline(labelled: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Predict the train mean on validation and the development mean on test.

    Both means come from one aggregate and enter the scoring as literals.
    """
    y = F.col(spec.target)
    means = labelled.agg(
        F.avg(F.when(F.col("split") == TRAIN, y)).alias("m_val"),
        F.avg(F.when(F.col("split").isin(*DEVELOPMENT), y)).alias("m_test"),
    ).first()
    rows = rows_in(labelled, VALIDATION, TEST).select(
        "split",
        y.alias("real"),
        F.when(F.col("split") == VALIDATION, F.lit(means["m_val"]))
        .otherwise(F.lit(means["m_test"]))
        .cast("double")
        .alias("predicha"),
    )
    metrics = regression_metrics(rows, by=["split"])
    consts = rows.groupBy("split").agg(F.first("predicha").alias("prediccion"))
    return metrics.join(consts, "split").select(
        F.lit(MEAN).alias("modelo"), "split", "prediccion", "registros", "mae", "rmse", "r2"
    )


# ---- reference SQL (DuckDB) ------------------------------------------------


def _metrics_sql(source: str, keys: str = "", rounded: bool = False, actual: str = "real",
                 predicted: str = "predicha") -> str:
    """Regression metrics per ``keys`` over ``source`` (R² rules as in the operator)."""
    e = f"({actual} - {predicted})"
    r2 = (
        f"CASE WHEN COUNT(*) < 2 THEN NULL "
        f"WHEN MIN({actual}) = MAX({actual}) THEN CASE WHEN MAX(abs({e})) = 0 THEN 1.0 ELSE 0.0 END "
        f"ELSE 1 - SUM({e} * {e}) / (VAR_POP({actual}) * COUNT(*)) END"
    )
    mae, rmse = f"AVG(abs({e}))", f"sqrt(AVG({e} * {e}))"
    if rounded:
        mae, rmse, r2 = (f"floor(({x}) * 100 + 0.5) / 100" for x in (mae, rmse, r2))
    select = f"{keys}, " if keys else ""
    group = f" GROUP BY {keys}" if keys else ""
    return (
        f"SELECT {select}COUNT(*) AS registros, {mae} AS mae, {rmse} AS rmse, {r2} AS r2 "
        f"FROM {source}{group}"
    )


_WINNER = "(SELECT * FROM predicciones_holdout WHERE modelo = 'random_forest')"
_BAND = (
    "CASE WHEN real <= 10 THEN '0–10' WHEN real <= 100 THEN '10–100' "
    "WHEN real <= 500 THEN '100–500' ELSE '>500' END"
)

REGRESSION_METRICS_SQL = _metrics_sql(_WINNER)
METRICS_BY_MODEL_SQL = _metrics_sql("predicciones_holdout", "modelo")
METRICS_BY_PROVINCE_SQL = _metrics_sql(_WINNER, "provincia")
METRICS_BY_BASIN_SQL = _metrics_sql(_WINNER, "cuenca")
METRICS_NEW_VS_KNOWN_SQL = _metrics_sql(_WINNER, "estado_pozo")
METRICS_BY_BAND_SQL = _metrics_sql(
    f"(SELECT *, CASE WHEN real IS NOT NULL THEN {_BAND} END AS rango_produccion FROM {_WINNER})",
    "rango_produccion",
)
METRICS_BY_MONTH_SQL = (
    _metrics_sql(f"(SELECT *, CAST(month(fecha) AS INTEGER) AS mes FROM {_WINNER})", "mes", rounded=True)
    + " ORDER BY mes"
)
ERROR_BY_BAND_SQL = f"""
SELECT rango, COUNT(*) AS registros,
       floor(AVG(real) * 100 + 0.5) / 100 AS real_promedio,
       floor(AVG(predicha) * 100 + 0.5) / 100 AS predicha_promedio,
       floor(AVG(abs(real - predicha)) * 100 + 0.5) / 100 AS mae
FROM (SELECT *, CASE WHEN real < 0 THEN NULL WHEN real <= 100 THEN '0-100' WHEN real <= 500 THEN '100-500'
                     WHEN real <= 1000 THEN '500-1000' WHEN real <= 5000 THEN '1000-5000' ELSE '>5000' END AS rango
      FROM {_WINNER})
WHERE rango IS NOT NULL GROUP BY rango"""
MONTHLY_ACTUAL_VS_PREDICTED_SQL = f"""
SELECT fecha, SUM(real) AS real_total, SUM(predicha) AS predicha_total FROM {_WINNER}
GROUP BY fecha ORDER BY fecha"""
HOLDOUT_EVALUATION_TABLE_SQL = f"""
SELECT fecha, idpozo, provincia, cuenca, real, predicha, estado_pozo,
       CASE WHEN real IS NOT NULL THEN {_BAND} END AS rango_produccion
FROM {_WINNER}"""

_OBSERVED_SQL = (
    "SELECT modelo, mes, registros, "
    "floor(mae * 100 + 0.5) / 100 AS mae, floor(rmse * 100 + 0.5) / 100 AS rmse, "
    "floor(r2 * 100 + 0.5) / 100 AS r2 FROM ("
    + _metrics_sql("(SELECT *, CAST(month(fecha) AS INTEGER) AS mes FROM predicciones_holdout)", "modelo, mes")
    + " UNION ALL "
    + "SELECT modelo, CAST(NULL AS INTEGER) AS mes, registros, mae, rmse, r2 FROM ("
    + _metrics_sql("predicciones_holdout", "modelo")
    + "))"
)
AUDIT_PUBLISHED_METRICS_SQL = f"""
WITH o AS ({_OBSERVED_SQL}),
p AS (SELECT modelo, CAST(mes AS INTEGER) AS mes, CAST(registros AS BIGINT) AS registros, mae, rmse, r2
      FROM metricas_publicadas)
SELECT coalesce(o.modelo, p.modelo) AS modelo, CASE WHEN o.modelo IS NOT NULL THEN o.mes ELSE p.mes END AS mes,
       p.registros AS pub_registros, o.registros AS obs_registros, p.mae AS pub_mae, o.mae AS obs_mae,
       p.rmse AS pub_rmse, o.rmse AS obs_rmse, p.r2 AS pub_r2, o.r2 AS obs_r2,
       (o.modelo IS NOT NULL AND p.modelo IS NOT NULL
        AND coalesce(p.registros = o.registros, false)
        AND coalesce(floor(p.mae * 100 + 0.5) / 100 = o.mae, false)
        AND coalesce(floor(p.rmse * 100 + 0.5) / 100 = o.rmse, false)
        AND coalesce(floor(p.r2 * 100 + 0.5) / 100 = o.r2, false)) AS coincide
FROM o FULL OUTER JOIN p ON o.modelo = p.modelo AND o.mes IS NOT DISTINCT FROM p.mes"""

PERSISTENCE_BASELINE_SQL = (
    "SELECT 'persistencia' AS modelo, split, registros, mae, rmse, r2 FROM ("
    + _metrics_sql(
        f"(SELECT split, prod_pet AS real, prod_pet_lag1 AS predicha FROM ({LABELLED_PANEL_SQL}) "
        "WHERE split IN ('validation', 'test'))",
        "split",
    )
    + ")"
)
MEAN_BASELINE_SQL = f"""
WITH l AS ({LABELLED_PANEL_SQL}),
m AS (SELECT AVG(prod_pet) FILTER (WHERE split = 'train') AS mv,
             AVG(prod_pet) FILTER (WHERE split IN ('train', 'validation')) AS mt FROM l),
r AS (SELECT split, prod_pet AS real, CASE WHEN split = 'validation' THEN mv ELSE mt END AS predicha
      FROM l, m WHERE split IN ('validation', 'test'))
SELECT 'media' AS modelo, split, MAX(predicha) AS prediccion, registros, mae, rmse, r2
FROM (SELECT * FROM r) r2s JOIN ({_metrics_sql("r", "split")}) USING (split)
GROUP BY split, registros, mae, rmse, r2"""
