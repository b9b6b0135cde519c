"""The current record of every well and month, kept up to date from a stream of publications.

A later revision replaces an earlier record, whatever the order in which they
arrive.  Which record is current is a maximum, and the number of records a sum,
so each micro-batch is reduced by itself and stored as a part of the table; a
reader merges the parts.  A batch is part of the table once its line is in the
table's log.  After a restart, Spark repeats a batch that was not committed;
only one part per batch counts, so nothing is lost or counted twice.
``merge_parts`` replaces many small parts by one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KEY = ("idpozo", "anio", "mes")
#: What makes a record the current one: the latest entry, then the later publication, then the greater values.
ORDER = ("fechaingreso", "fecha_data", "rectificado", "prod_pet")
PART_SCHEMA = (
    "idpozo string, anio int, mes int, "
    "actual struct<fechaingreso:date,fecha_data:date,rectificado:string,prod_pet:double>, filas long"
)


def rejection_reason():
    """Why a record has no well and month to be kept under; NULL if it has."""
    return (
        F.when(F.col("anio").isNull(), "anio missing")
        .when(F.col("mes").isNull(), "mes missing")
        .when(~F.col("mes").between(1, 12), "mes outside 1-12")
        .when(F.col("idpozo").isNull() | (F.trim("idpozo") == ""), "idpozo missing or blank")
    )


def reduce_records(records: DataFrame) -> DataFrame:
    """One row per well and month: its current record (``actual``) and the number of records (``filas``)."""
    return records.groupBy(*KEY).agg(F.max(F.struct(*ORDER)).alias("actual"), F.count("*").alias("filas"))


def _log(spark: SparkSession, table: str) -> list[dict]:
    """Log entries that count: one per stream and batch, without those that were merged."""
    try:
        lines = [json.loads(r[0]) for r in spark.read.text(f"{table}/log").collect()]
    except AnalysisException:
        return []
    entries = {}
    for entry in sorted(lines, key=lambda x: x["part"]):
        entries.setdefault((entry["stream"], entry["batch"]), entry)
    merged = {part for entry in entries.values() for part in entry.get("merged", ())}
    return [entry for entry in entries.values() if entry["part"] not in merged]


def _append(spark: SparkSession, table: str, entry: dict) -> None:
    spark.createDataFrame([(json.dumps(entry),)], "value string").coalesce(1).write.mode("append").text(f"{table}/log")


def _store_batch(table: str, stream: str):
    def store(batch: DataFrame, number: int) -> None:
        part = uuid.uuid4().hex
        judged = batch.withColumn("motivo", rejection_reason())
        reduce_records(judged.where("motivo IS NULL")).write.parquet(f"{table}/records/{part}")
        judged.where("motivo IS NOT NULL").write.parquet(f"{table}/rejected/{part}")
        _append(batch.sparkSession, table, {"stream": stream, "batch": number, "part": part})

    return store


def follow_publications(
    spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Take in every file that has arrived in ``landing`` since the last run with this checkpoint, then stop."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landing).writeStream.foreachBatch(_store_batch(table, checkpoint))
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _merged(spark: SparkSession, table: str, entries: list[dict]) -> DataFrame:
    parts = spark.read.schema(PART_SCHEMA).parquet(*[f"{table}/records/{e['part']}" for e in entries])
    return parts.groupBy(*KEY).agg(F.max("actual").alias("actual"), F.sum("filas").alias("filas"))


def merge_parts(spark: SparkSession, table: str) -> None:
    """Replace the table's parts by one; what readers see stays the same, and no file is deleted."""
    entries = _log(spark, table)
    if len(entries) > 1:
        part = uuid.uuid4().hex
        _merged(spark, table, entries).write.parquet(f"{table}/records/{part}")
        _append(spark, table, {"stream": f"merge-{part}", "batch": 0, "part": part, "merged": [e["part"] for e in entries]})


def current_records(spark: SparkSession, table: str) -> DataFrame:
    """One row per well and month with its current record and the number of records received for it."""
    entries = _log(spark, table)
    rows = _merged(spark, table, entries) if entries else spark.createDataFrame([], PART_SCHEMA)
    return rows.select(*KEY, *[F.col("actual")[c].alias(c) for c in ORDER], "filas")


def rejected_records(spark: SparkSession, table: str) -> DataFrame:
    """The records set aside, whole, with the reason in ``motivo``."""
    log = spark.read.text(f"{table}/log").select(F.from_json("value", "stream string, batch long, part string").alias("e")).select("e.*")
    parts = log.where("NOT startswith(stream, 'merge-')").groupBy("stream", "batch").agg(F.min("part").alias("part")).collect()
    return spark.read.parquet(*[f"{table}/rejected/{r.part}" for r in parts])


# ---- reference SQL (DuckDB) ------------------------------------------------

CURRENT_PRODUCTION_SQL = """
SELECT idpozo, anio, mes, fechaingreso, fecha_data, rectificado, prod_pet, filas
FROM (SELECT *, count(*) OVER (PARTITION BY idpozo, anio, mes) AS filas,
             row_number() OVER (PARTITION BY idpozo, anio, mes ORDER BY fechaingreso DESC NULLS LAST,
               fecha_data DESC NULLS LAST, rectificado DESC NULLS LAST, prod_pet DESC NULLS LAST) AS puesto
      FROM produccion WHERE anio IS NOT NULL AND mes BETWEEN 1 AND 12 AND trim(idpozo) <> '')
WHERE puesto = 1"""
