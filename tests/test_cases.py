"""Cases of the forecasting workflow and edge cases, on small rows built here."""

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from wellcast.config import PanelSpec
from wellcast.functions.columns import notebook_band, report_band, round_cents
from wellcast.functions.metrics import regression_metrics
from wellcast.functions.order_stats import interpolated_quantiles
from wellcast.operators import  features, panel, quality, reports, splits
from wellcast.operators.panel import DuplicateKeys, EmptyPanel
from wellcast.operators.quality import MissingColumns, RuleViolation

from tests.helpers import TRAINING_SCHEMA, months, training_row

D = dt.date


def _panel(spark, rows):
    return panel.prepare_panel(spark.createDataFrame(rows, TRAINING_SCHEMA))


def test_lag_crosses_year_end_but_not_a_gap(spark):
    rows = [training_row("A", 2024, 12, 10.0), training_row("A", 2025, 1, 12.0), training_row("A", 2025, 3, 20.0)]
    out = _panel(spark, rows).collect()
    assert [(r.fecha, r.prod_pet_lag1) for r in out] == [(D(2025, 1, 1), 10.0)]


def test_repeated_well_month_fails(spark):
    rows = [training_row("A", 2024, 1, 10.0), training_row("A", 2024, 1, 11.0), training_row("A", 2024, 2, 11.0)]
    with pytest.raises(DuplicateKeys, match="'A'"):
        _panel(spark, rows)


def test_missing_training_columns_are_named_sorted(spark):
    df = spark.createDataFrame([training_row("A", 2024, 1, 1.0)], TRAINING_SCHEMA).drop("tef", "cuenca")
    with pytest.raises(MissingColumns, match="cuenca, tef"):
        panel.prepare_panel(df)


def test_negative_value_can_be_a_lag_and_null_makes_a_gap(spark):
    rows = [training_row("A", 2024, 1, 5.0), training_row("A", 2024, 2, -1.0), training_row("A", 2024, 3, 7.0)]
    out = _panel(spark, rows).collect()
    assert [(r.fecha, r.prod_pet_lag1) for r in out] == [(D(2024, 3, 1), -1.0)]
    rows = [training_row("B", 2024, 1, 5.0), training_row("B", 2024, 2, None), training_row("B", 2024, 3, 7.0)]
    with pytest.raises(EmptyPanel):
        _panel(spark, rows)


def test_invalid_months_are_dropped_not_errors(spark):
    rows = [
        training_row("A", 2024, 1, 5.0),
        training_row("A", 2024, 2, 6.0),
        training_row("A", 2024, 13, 7.0),
        training_row("A", None, 3, 8.0),
    ]
    out = _panel(spark, rows).collect()
    assert [r.fecha for r in out] == [D(2024, 2, 1)]


def test_holdout_cutoff(spark):
    df = spark.createDataFrame([(m, i) for i, m in enumerate(months(D(2024, 11, 1), 5))], "fecha date, value int")
    assert splits.holdout_cutoff(df, 2) == D(2025, 2, 1)


def test_four_way_cutoffs(spark):
    df = spark.createDataFrame([(m,) for m in months(D(2023, 1, 1), 13)], "fecha date")
    cut = splits.four_way_cutoffs(df, 2, 2, 2)
    assert cut == {
        "corte_validacion": D(2023, 8, 1),
        "corte_calibracion": D(2023, 10, 1),
        "corte_test": D(2023, 12, 1),
    }


def test_cutoffs_count_observed_months(spark):
    df = spark.createDataFrame([(D(2024, m, 1),) for m in (1, 2, 6, 12)], "fecha date")
    assert splits.holdout_cutoff(df, 2) == D(2024, 6, 1)
    with pytest.raises(splits.SplitError):
        splits.holdout_cutoff(df, 4)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(0, 50, 500).astype(float), rng.normal(size=300)])
    df = spark.createDataFrame([(float(v), "a" if i % 3 else "b") for i, v in enumerate(values)], "v double, g string")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = interpolated_quantiles(df, ["g"], "v", probs)
    for key in ("a", "b"):
        sub = np.array([v for i, v in enumerate(values) if (i % 3 != 0) == (key == "a")])
        for q in probs:
            assert math.isclose(got[(key,)][q], float(np.quantile(sub, q)), abs_tol=1e-9)


def test_exact_quantiles_when_brackets_are_narrowed_or_miss(spark, monkeypatch):
    from wellcast.functions import order_stats

    rng = np.random.default_rng(3)
    values = np.concatenate([rng.exponential(size=3000), np.full(1500, 0.5)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double").withColumn("g", F.lit(0))
    df = df.unionByName(spark.createDataFrame([(None, 0), (float("nan"), 0), (7.0, None)], "v double, g int"))
    probs = [0.25, 0.5, 0.9]

    def check():
        got = interpolated_quantiles(df, ["g"], "v", probs)
        assert got[(0,)]["n"] == 4500 and got[(None,)][0.5] == 7.0
        assert np.allclose([got[(0,)][q] for q in probs], np.quantile(values, probs), rtol=0, atol=1e-12)

    monkeypatch.setattr(order_stats, "BRACKET_VALUES", 10)
    check()
    around = order_stats._around
    monkeypatch.setattr(order_stats, "_around", lambda q, rank, n: (q[0], q[0], 1) if n == 4500 else around(q, rank, n))
    check()


def test_load_rules(spark):
    bad = spark.createDataFrame([(2024, 13, 5.0), (2024, 1, -1.0), (2024, 2, None), (None, None, 3.0)], "anio int, mes int, tef double")
    with pytest.raises(RuleViolation, match="mes: 1 rows, tef: 1 rows"):
        quality.check_constraints(bad)
    rows = quality.constraint_violations(
        bad.withColumn("idpozo", F.lit("A")).withColumn("fechaingreso", F.lit(None).cast("date"))
    ).collect()
    assert sorted(r.regla for r in rows) == ["mes", "tef"]


def test_quality_view_counts_duplicates(spark):
    df = spark.createDataFrame(
        [("A", 2024, 1, 10.0, 31.0), ("A", 2024, 1, 11.0, 31.0), ("B", None, 1, 1.0, 1.0), ("C", None, 1, 1.0, 40.0)],
        "idpozo string, anio int, mes int, prod_pet double, tef double",
    )
    got = {(r.anio, r.mes): r for r in reports.vw_calidad_datos_mensual(df).collect()}
    a = got[(2024, 1)]
    assert (a.cantidad_registros, a.cantidad_pozos, a.posibles_duplicados_pozo_mes) == (2, 1, 1)
    assert a.tef_fuera_de_rango == 0
    b = got[(None, 1)]
    assert (b.posibles_duplicados_pozo_mes, b.tef_fuera_de_rango) == (2, 1)


def test_bands_are_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in (-3.0, 0.0, 10.0, 10.01, 500.0, 501.0, None)], "real double")
    got = [r[0] for r in df.select(report_band("real")).collect()]
    assert got == ["0–10", "0–10", "0–10", "10–100", "100–500", ">500", None]
    got = [r[0] for r in df.select(notebook_band("real")).collect()]
    assert got == [None, "0-100", "0-100", "0-100", "100-500", "500-1000", None]


def test_rounding_half_up(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (54.916,), (None,)], "x double")
    assert [r[0] for r in df.select(round_cents("x")).collect()] == [0.13, 2.68, 54.92, None]


def test_r2_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 11.0), (2.0, 12.0), (3.0, 13.0)], "real double, predicha double")
    assert math.isclose(regression_metrics(df).first().r2, -149.0)
    one = spark.createDataFrame([(1.0, 2.0)], "real double, predicha double")
    assert regression_metrics(one).first().r2 is None
    flat = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "real double, predicha double")
    assert regression_metrics(flat).first().r2 == 0.0
    perfect = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "real double, predicha double")
    assert regression_metrics(perfect).first().r2 == 1.0


def test_imputation_and_encoding(spark):
    train = spark.createDataFrame(
        [(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)], "mes double, cuenca string"
    )
    fills = features.fit_fill_values(train, numeric=["mes"], categorical=["cuenca"])
    assert fills["mes"]["value"] == 2.5 and fills["cuenca"]["value"] == "a"
    fitted = features.fit_features(train, "ordinal", numeric=["mes"], categorical=["cuenca"])
    score = spark.createDataFrame([(None, None), (4.0, "z"), (4.0, "b")], "mes double, cuenca string")
    vecs = [list(r.features) for r in PipelineModel(stages=fitted.stages).transform(score).collect()]
    assert vecs == [[2.5, 0.0], [4.0, -1.0], [4.0, 1.0]]
    fitted = features.fit_features(train, "onehot", numeric=["mes"], categorical=["cuenca"])
    vecs = [list(r.features.toArray()) for r in PipelineModel(stages=fitted.stages).transform(score).collect()]
    assert vecs == [[2.5, 1.0, 0.0], [4.0, 0.0, 0.0], [4.0, 0.0, 1.0]]
    assert fitted.names == ["mes", "cuenca_a", "cuenca_b"]


# A made-up request that passes every check.
VALID = {
    "mes": 4, "prod_pet_lag1": 73.5, "tef_lag1": 28.5, "iny_agua_lag1": 12, "iny_gas_lag1": 0.5,
    "tipoextraccion": "Plunger", "tipoestado": "En prueba", "tipopozo": "Mixto",
    "provincia": "Mendoza", "cuenca": "CUYANA",
}


def _requests(spark, bodies):
    rows = [(i, f"P{i}", b if isinstance(b, str) else json.dumps(b, ensure_ascii=False)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "solicitud_id long, idpozo string, cuerpo string")


def test_random_split_is_stable(spark):
    rows = [(f"W{i % 50}", m) for i, m in enumerate(months(D(2020, 1, 1), 40) * 50)]
    df = spark.createDataFrame(rows, "idpozo string, fecha date").distinct()
    a = {(r.idpozo, r.fecha): r.conjunto for r in splits.random_split(df).collect()}
    b = {(r.idpozo, r.fecha): r.conjunto for r in splits.random_split(df.repartition(7).limit(1000)).collect()}
    assert all(a[k] == v for k, v in b.items())
    share = sum(v == "train" for v in a.values()) / len(a)
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / len(a))


def test_bounded_sample_equals_full_ordering(spark):
    df = spark.range(50000).withColumn("k", F.col("id").cast("string")).repartition(6)
    got = sorted(r.k for r in splits.bounded_sample(df, ["k"], 300, 42).collect())
    brute = df.withColumn("_u", splits.unit_hash(42, "k")).orderBy("_u", "k").limit(300)
    assert got == sorted(r.k for r in brute.collect())
    small = spark.range(10).withColumn("k", F.col("id").cast("string"))
    assert splits.bounded_sample(small, ["k"], 300, 42).count() == 10


def test_category_with_an_empty_name_gets_a_slot(spark):
    train = spark.createDataFrame([(1.0, ""), (2.0, "b")], "mes double, cuenca string")
    fitted = features.fit_features(train, "onehot", numeric=["mes"], categorical=["cuenca"])
    vecs = [list(r.features.toArray()) for r in PipelineModel(stages=fitted.stages).transform(train).collect()]
    assert fitted.names == ["mes", "cuenca_", "cuenca_b"] and vecs == [[1.0, 1.0, 0.0], [2.0, 0.0, 1.0]]


def test_rounding_keeps_large_values(spark):
    df = spark.createDataFrame([(1e20,), (2.675,), (-1.005,), (None,)], "v double")
    assert [r[0] for r in df.select(round_cents("v")).collect()] == [1e20, 2.68, -1.0, None]


def test_required_columns_follow_the_spec():
    spec = PanelSpec(id_col="machine", year_col="y", month_col="m", target="out", operational=("hours",), categorical=("site",))
    assert set(spec.required) == {"machine", "y", "m", "out", "hours", "site"}
