"""Changed months, monthly summaries and decline curves; small rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellcast.operators import decline
from wellcast.operators.decline import decline_curves, fit_decline
from wellcast.operators.profile import MEASURES
from wellcast.operators.sketches import merged_quantiles, summarize_months, yearly_quantiles
from wellcast.plans import monthly_jobs
from wellcast.sources import versions
from wellcast.sources.tables import PRODUCTION, read_table

from tests.helpers import assert_same_rows, duck

ROWS = "anio int, mes int, nota string, prod_pet double"
FIRST = [(2020, 1, "a", 1.0), (2020, 1, "a", 1.0), (2020, 2, None, 0.0), (None, 13, "x", None), (2020, 3, "b", 5.0)]


@pytest.mark.parametrize("name", ["small_folder", "odd_folder"])
def test_changed_months_against_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    got = monthly_jobs.changed_months(spark, folder)
    rel = duck(folder).execute(versions.CHANGED_MONTHS_SQL)
    assert got.columns == [d[0] for d in rel.description]
    assert_same_rows([tuple(r) for r in got.collect()], rel.fetchall(), False)


@pytest.mark.parametrize(
    "later,changed",
    [
        (FIRST[::-1], []),
        (FIRST + FIRST[:1], [(2020, 1, 2, 3, 3.0)]),
        (FIRST[1:], [(2020, 1, 2, 1, 1.0)]),
        (FIRST[:2] + [(2020, 2, "", 0.0)] + FIRST[3:], [(2020, 2, 1, 1, 0.0)]),
        (FIRST[:2] + [(2020, 2, None, None)] + FIRST[3:], [(2020, 2, 1, 1, None)]),
        (FIRST[:3] + [(None, 13, "y", None)] + FIRST[4:], [(None, 13, 1, 1, None)]),
        (FIRST[:4], [(2020, 3, 1, 0, None)]),
    ],
)
def test_one_change_marks_its_month_alone(spark, tmp_path, later, changed):
    old, new = spark.createDataFrame(FIRST, ROWS), spark.createDataFrame(later, ROWS)
    versions.store_version(old, f"{tmp_path}/1")
    versions.store_version(new, f"{tmp_path}/2", previous=f"{tmp_path}/1")
    assert [tuple(r) for r in versions.changed_totals(spark, f"{tmp_path}/1", f"{tmp_path}/2").collect()] == changed
    back = versions.changed_months(spark, f"{tmp_path}/2", f"{tmp_path}/1").collect()
    assert [tuple(r)[:2] for r in back] == [c[:2] for c in changed]
    totals = spark.read.parquet(f"{tmp_path}/2/totals")
    assert_same_rows([tuple(r) for r in totals.collect()], [tuple(r) for r in versions.month_totals(new).collect()], False)


def _off(values, row):
    """How far the share of values around ``row.valor`` is from its quantile."""
    return max((values < row.valor).mean() - row.cuantil, row.cuantil - (values <= row.valor).mean())


@pytest.mark.parametrize("name", ["small_folder", "odd_folder"])
def test_merged_quantiles_stay_within_their_bound(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = read_table(spark, folder, PRODUCTION).select("anio", *MEASURES).toPandas()
    got = monthly_jobs.monthly_quantile_sketches(spark, folder).orderBy("periodo", "medida", "cuantil").collect()
    expected = {(str(int(y)), m) for m in MEASURES for y in rows.anio[rows[m].notna()].dropna().unique()}
    assert {(r.periodo, r.medida) for r in got if r.periodo != "total"} == expected
    for r in got:
        values = rows[r.medida][(rows.anio == int(r.periodo)) if r.periodo != "total" else slice(None)].dropna()
        assert r.registros == len(values) and _off(values, r) <= 0.01
    same = [(a, b) for a, b in zip(got, got[1:]) if (a.periodo, a.medida) == (b.periodo, b.medida)]
    assert all(a.valor <= b.valor for a, b in same)


def test_a_month_added_later_joins_the_stored_summaries(spark, tmp_path):
    rows = spark.range(60_000).select(
        F.lit(2020).alias("anio"), (F.col("id") % 3 + 1).cast("int").alias("mes"), F.hash("id").cast("double").alias("v"))
    for months in ("mes < 3", "mes = 3"):
        summarize_months(rows.where(months), ["v"]).write.mode("append").parquet(f"{tmp_path}/summaries")
    stored = spark.read.parquet(f"{tmp_path}/summaries")
    values = rows.toPandas().v
    got = yearly_quantiles(stored).where("periodo = 'total'").collect()
    assert len(got) == 5 and all(r.registros == 60_000 and _off(values, r) <= 0.01 for r in got)
    spring = merged_quantiles(stored, F.when(F.col("mes") > 1, F.lit("spring")), [0.5]).collect()
    assert [r.registros for r in spring] == [40_000]


def _brute(t, y):
    least = np.inf
    for b in np.linspace(0, 1, 41):
        x = np.concatenate([np.linspace(0, 1, 1001), np.logspace(-5, 0, 1001)])[:, None] * t
        least = min(least, (y + (np.log1p(b * x) / b if b else x)).var(axis=1).min())
    return least


@pytest.mark.parametrize("di,b,noise", [(0.05, 0.5, 0.0), (0.3, 1.0, 0.1), (0.01, 0.0, 0.3), (0.9, 0.8, 0.05), (-0.02, 0.0, 0.1), (2.0, 1.0, 0.2)])
def test_fit_is_as_good_as_a_search_of_the_whole_range(di, b, noise):
    t = np.delete(np.arange(90.0), [3, 4, 50])
    oil = 700 * np.exp(-(np.log1p(b * di * t) / b if b else di * t) + noise * np.random.default_rng(5).normal(size=len(t)))
    qi, found, bend, error = fit_decline(t, oil)
    assert qi > 0 and 0 <= found <= 1 and 0 <= bend <= 1
    assert error <= 1.01 * _brute(t, np.log(oil)) + 1e-6
    curve = np.log(qi) - (np.log1p(bend * found * t) / bend if bend else found * t)
    assert np.isclose(((np.log(oil) - curve) ** 2).mean(), error, atol=1e-9)


def test_curve_starts_at_the_latest_best_month(spark):
    oil = [1.0, 9.0, 3.0, 9.0] + [8.0 * 0.9**k for k in range(12)]
    rows = [("a", 2020 + k // 12, k % 12 + 1, v) for k, v in enumerate(oil)] + [("b", 2020, m, 1.0 * m) for m in range(1, 13)]
    rows += [("a", 2020, 10, 0.0), ("c", 2020, 13, 1.0)]
    later = F.when((F.col("prod_pet") == 0), F.lit("2022-01-01")).otherwise(F.lit("2021-01-01")).cast("date")
    records = spark.createDataFrame(rows, "idpozo string, anio int, mes int, prod_pet double").select(
        "*", later.alias("fechaingreso"), later.alias("fecha_data"), F.lit("NO").alias("rectificado"))
    got = decline_curves(records).collect()
    assert [(r.idpozo, str(r.pico), r.meses) for r in got] == [("a", "2020-04-01", 12)]
    assert decline_curves(records.limit(0)).count() == 0


def test_a_fit_looks_only_where_a_better_curve_can_be(monkeypatch):
    t = np.arange(120.0)
    oil = 700 * np.exp(-0.03 * t + 0.2 * np.random.default_rng(5).normal(size=len(t)))
    fit_decline(t, oil)
    looked, fall = [], decline._log_fall
    monkeypatch.setattr(decline, "_log_fall", lambda t, di, b: looked.append(np.broadcast(t, di, b).size) or fall(t, di, b))
    fit_decline(t, oil)
    assert sum(looked) < 21 * 74 * len(t) * 3
