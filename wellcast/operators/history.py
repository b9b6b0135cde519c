"""Longer history of each well, and alerts on wells that leave their own past behind.

Windows run over calendar months before the row's own month, so a gap in a
well's records leaves months out instead of reaching further back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcast.config import DEFAULT_SPEC, PanelSpec
from wellcast.operators.panel import PANEL_SQL, check_unique_months, complete_rows

#: Differences from a limit below this are rounding, not production.
TOLERANCE = 1e-6


def _month_number(date: str):
    return F.year(date) * 12 + F.month(date)


def history_features(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The target two and three months back, and its means over the 3 and 12 months before.

    One row per complete row with a target of at least 0; negative targets
    still count in the history of later months.  Missing months are left out
    of the means.  A repeated (id, month) fails the job, so a well has at most
    one row a month and one sort per well serves every window.
    """
    rows = complete_rows(df, spec).select(spec.id_col, spec.date_col, spec.target)
    check_unique_months(rows, spec)
    by_month = Window.partitionBy(spec.id_col).orderBy("_month")
    year = by_month.rangeBetween(-12, -1)
    back = {n: F.max(spec.target).over(by_month.rangeBetween(-n, -n)) for n in (2, 3)}
    return (
        rows.withColumn("_month", _month_number(spec.date_col))
        .select(
            *rows.columns,
            *[value.alias(f"{spec.target}_lag{n}") for n, value in back.items()],
            F.avg(spec.target).over(by_month.rangeBetween(-3, -1)).alias("media_3"),
            F.avg(spec.target).over(year).alias("media_12"),
            F.count(spec.target).over(year).cast("int").alias("meses_12"),
        )
        .where(F.col(spec.target) >= 0)
    )


def production_alerts(
    history: DataFrame,
    spec: PanelSpec = DEFAULT_SPEC,
    share: float = 0.25,
    min_history: int = 6,
    min_months: int = 3,
) -> DataFrame:
    """Episodes in which a well stays more than ``share`` below or above its mean of the past year.

    ``history`` is the result of ``history_features``.  An episode is a
    longest run of consecutive calendar months on the same side; it is open
    if it reaches the latest month of all wells.
    """
    latest = history.agg(F.max(spec.date_col)).first()[0]
    value, mean = F.col(spec.target), F.col("media_12")
    side = F.when((1 - share) * mean - value >= TOLERANCE, "baja").when(value - (1 + share) * mean >= TOLERANCE, "alta")
    judged = history.where((F.col("meses_12") >= min_history) & (mean > 0)).withColumn("sentido", side)
    # Within a run the month number and the row number grow together.
    in_order = Window.partitionBy(spec.id_col, "sentido").orderBy(spec.date_col)
    runs = judged.where("sentido IS NOT NULL").withColumn(
        "_run", _month_number(spec.date_col) - F.row_number().over(in_order)
    )
    return (
        runs.groupBy(spec.id_col, "sentido", "_run")
        .agg(
            F.min(spec.date_col).alias("desde"),
            F.max(spec.date_col).alias("hasta"),
            F.count("*").cast("int").alias("meses"),
            F.sum(value - mean).alias("desvio"),
        )
        .where(F.col("meses") >= min_months)
        .select(
            spec.id_col, "desde", "hasta", "sentido", "meses", "desvio", (F.col("hasta") == F.lit(latest)).alias("abierta")
        )
    )


# ---- reference SQL (DuckDB) ------------------------------------------------

HISTORY_FEATURES_SQL = f"""
WITH {PANEL_SQL.split('WITH', 1)[1].split('l AS (', 1)[0].rstrip().rstrip(',')}
SELECT a.idpozo, a.fecha, any_value(a.prod_pet) AS prod_pet,
       max(b.prod_pet) FILTER (WHERE b.fecha = a.fecha - INTERVAL 2 MONTH) AS prod_pet_lag2,
       max(b.prod_pet) FILTER (WHERE b.fecha = a.fecha - INTERVAL 3 MONTH) AS prod_pet_lag3,
       avg(b.prod_pet) FILTER (WHERE b.fecha >= a.fecha - INTERVAL 3 MONTH) AS media_3,
       avg(b.prod_pet) AS media_12, CAST(count(b.prod_pet) AS INTEGER) AS meses_12
FROM c a LEFT JOIN c b ON b.idpozo = a.idpozo AND b.fecha < a.fecha AND b.fecha >= a.fecha - INTERVAL 12 MONTH
WHERE a.prod_pet >= 0 GROUP BY a.idpozo, a.fecha"""

PRODUCTION_ALERTS_SQL = f"""
WITH h AS ({HISTORY_FEATURES_SQL}),
s AS (SELECT *, CASE WHEN meses_12 < 6 OR media_12 <= 0 THEN NULL
                     WHEN 0.75 * media_12 - prod_pet >= 1e-6 THEN 'baja'
                     WHEN prod_pet - 1.25 * media_12 >= 1e-6 THEN 'alta' END AS sentido FROM h),
b AS (SELECT *, CASE WHEN lag(sentido) OVER w = sentido AND lag(fecha) OVER w = fecha - INTERVAL 1 MONTH
                     THEN 0 ELSE 1 END AS inicio
      FROM s WINDOW w AS (PARTITION BY idpozo ORDER BY fecha)),
e AS (SELECT *, sum(inicio) OVER (PARTITION BY idpozo ORDER BY fecha) AS episodio FROM b)
SELECT idpozo, min(fecha) AS desde, max(fecha) AS hasta, any_value(sentido) AS sentido, CAST(count(*) AS INTEGER) AS meses,
       sum(prod_pet - media_12) AS desvio, max(fecha) = (SELECT max(fecha) FROM h) AS abierta
FROM e WHERE sentido IS NOT NULL GROUP BY idpozo, episodio HAVING count(*) >= 3"""
