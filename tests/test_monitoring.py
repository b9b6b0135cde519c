"""Well history, alerts, reconciliation, request drift and early stopping on rows made up for the tests."""

import datetime as dt

import pytest
from wellcast.operators.history import history_features, production_alerts
from wellcast.operators.panel import DuplicateKeys
from wellcast.operators.reconcile import reconcile_extract

from tests.helpers import TRAINING_SCHEMA, months, training_row


def _wells(spark, series):
    """An extract with one row per (well, month, oil)."""
    return spark.createDataFrame([training_row(w, m.year, m.month, v) for w, m, v in series], TRAINING_SCHEMA)


def test_history_reaches_over_gaps_and_year_ends(spark):
    series = [("a", dt.date(2020, 10, 1), 4.0), ("a", dt.date(2020, 12, 1), -2.0), ("a", dt.date(2021, 1, 1), 7.0)]
    got = {r.fecha: tuple(r)[2:] for r in history_features(_wells(spark, series)).collect()}
    assert got == {
        dt.date(2020, 10, 1): (4.0, None, None, None, None, 0),
        dt.date(2021, 1, 1): (7.0, None, 4.0, 1.0, 1.0, 2),
    }
    with pytest.raises(DuplicateKeys):
        history_features(_wells(spark, series + series[:1]))


def test_alert_ends_at_a_gap_and_stays_open_at_the_latest_month(spark):
    when = months(dt.date(2020, 1, 1), 18)
    oil = [100.0] * 8 + [10.0] * 3 + [100.0] * 3 + [1.0] * 4
    falling = [("a", m, v) for m, v in zip(when, oil)]
    gap = [("b", m, 100.0 if i < 8 else 10.0) for i, m in enumerate(when[:13]) if i != 10]
    got = production_alerts(history_features(_wells(spark, falling + gap))).orderBy("idpozo", "desde").collect()
    assert [(r.idpozo, r.desde, r.hasta, r.sentido, r.meses, r.abierta) for r in got] == [
        ("a", when[8], when[10], "baja", 3, False),
        # Back at 100, the well is above a past year that includes its low months.
        ("a", when[11], when[13], "alta", 3, False),
        ("a", when[14], when[17], "baja", 4, True),
    ]


def test_reconciliation_names_each_disagreement(spark):
    day = dt.date(2024, 1, 1)
    published = [("same", 5.0, 1), ("same", 9.0, 0), ("other", 5.0, 0), ("new", 5.0, 0), ("twice", 5.0, 0), (" ", 5.0, 0)]
    records = spark.createDataFrame(
        [(w, 2024, 1, day + dt.timedelta(later), day, "NO", v) for w, v, later in published],
        "idpozo string, anio int, mes int, fechaingreso date, fecha_data date, rectificado string, prod_pet double",
    )
    extract = _wells(spark, [(w, day, v) for w, v in (("same", 5.0), ("other", 6.0), ("old", 1.0), ("twice", 5.0), ("twice", 5.0))])
    got = {r.idpozo: tuple(r)[3:] for r in reconcile_extract(extract, records).collect()}
    assert got == {
        "other": ("distinto", 5.0, 6.0, 1.0),
        "old": ("solo_extracto", None, 1.0, None),
        "new": ("solo_publicado", 5.0, None, None),
        "twice": ("repetido", 5.0, None, None),
    }
