"""Compare a training extract with the current published records, month by month of every well."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.streaming.current_records import CURRENT_PRODUCTION_SQL, KEY, reduce_records, rejection_reason


def reconcile_extract(extract: DataFrame, records: DataFrame) -> DataFrame:
    """Well-months on which the extract and the published records disagree.

    ``records`` may hold every revision; the current one counts.  Rows without
    oil, month or well id are left out on both sides.  ``estado`` says what is
    wrong: ``repetido`` (more than once in the extract), ``solo_extracto``,
    ``solo_publicado`` or ``distinto``.  Both sides are reduced to one row per
    well-month before they meet, so a month published or extracted very often
    costs one partial row per task.
    """
    published = (
        reduce_records(records.where(rejection_reason().isNull()))
        .select(*KEY, F.col("actual.prod_pet").alias("publicado"))
        .where("publicado IS NOT NULL")
    )
    extracted = (
        extract.where(rejection_reason().isNull() & F.col("prod_pet").isNotNull())
        .groupBy(*KEY)
        .agg(F.max("prod_pet").alias("_value"), F.count("*").alias("_times"))
    )
    state = (
        F.when(F.col("_times") > 1, "repetido")
        .when(F.col("publicado").isNull(), "solo_extracto")
        .when(F.col("_times").isNull(), "solo_publicado")
        .when(F.col("publicado") != F.col("_value"), "distinto")
    )
    return (
        published.join(extracted, list(KEY), "full")
        .select(*KEY, state.alias("estado"), "publicado", F.when(F.col("_times") == 1, F.col("_value")).alias("extracto"))
        .where("estado IS NOT NULL")
        .withColumn("diferencia", F.col("extracto") - F.col("publicado"))
    )


# ---- reference SQL (DuckDB) ------------------------------------------------

RECONCILE_EXTRACT_SQL = f"""
WITH p AS (SELECT idpozo, anio, mes, prod_pet FROM ({CURRENT_PRODUCTION_SQL}) WHERE prod_pet IS NOT NULL),
x AS (SELECT idpozo, anio, mes, prod_pet, count(*) OVER (PARTITION BY idpozo, anio, mes) AS veces FROM extracto_pozos
      WHERE prod_pet IS NOT NULL AND anio IS NOT NULL AND mes BETWEEN 1 AND 12 AND trim(idpozo) <> ''),
repeated AS (SELECT DISTINCT idpozo, anio, mes FROM x WHERE veces > 1),
once AS (SELECT * FROM x WHERE veces = 1)
SELECT r.*, 'repetido' AS estado, p.prod_pet AS publicado, NULL::DOUBLE AS extracto, NULL::DOUBLE AS diferencia
FROM repeated r LEFT JOIN p USING (idpozo, anio, mes)
UNION ALL
SELECT idpozo, anio, mes, 'solo_extracto', NULL, prod_pet, NULL FROM once ANTI JOIN p USING (idpozo, anio, mes)
UNION ALL
SELECT idpozo, anio, mes, 'solo_publicado', prod_pet, NULL, NULL FROM p ANTI JOIN x USING (idpozo, anio, mes)
UNION ALL
SELECT idpozo, anio, mes, 'distinto', p.prod_pet, once.prod_pet, once.prod_pet - p.prod_pet
FROM once JOIN p USING (idpozo, anio, mes) WHERE once.prod_pet <> p.prod_pet"""
