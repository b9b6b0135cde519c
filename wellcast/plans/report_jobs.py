"""Report, view, profiling and record-quality jobs over the production table.

Every job takes (spark, folder) where ``folder`` holds the Parquet tables,
and returns a lazy DataFrame; only column pruning differs from the operator
call, and Spark pushes it into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellcast.operators import profile, quality, reports
from wellcast.sources.tables import PRODUCTION, read_table


def production(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCTION)


def total_oil(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_oil(production(spark, folder))


def total_gas(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_gas(production(spark, folder))


def total_water(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_water(production(spark, folder))


def oil_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.oil_by_year(production(spark, folder))


def gas_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gas_by_year(production(spark, folder))


def oil_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return reports.oil_by_province(production(spark, folder))


def oil_by_basin(spark: SparkSession, folder: str) -> DataFrame:
    return reports.oil_by_basin(production(spark, folder))


def gas_by_basin(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gas_by_basin(production(spark, folder))


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_companies(production(spark, folder))


def top_wells(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_wells(production(spark, folder))


def by_extraction_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.by_extraction_type(production(spark, folder))


def by_well_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.by_well_type(production(spark, folder))


def by_resource_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.by_resource_type(production(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend(production(spark, folder))


def avg_by_well(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_by_well(production(spark, folder))


def deepest_wells(spark: SparkSession, folder: str) -> DataFrame:
    return reports.deepest_wells(production(spark, folder))


def by_formation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.by_formation(production(spark, folder))


def injection_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.injection_totals(production(spark, folder))


def avg_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_by_province(production(spark, folder))


def wells_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return reports.wells_by_province(production(spark, folder))


def vw_produccion_mensual(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vw_produccion_mensual(production(spark, folder))


def vw_produccion_provincia(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vw_produccion_provincia(production(spark, folder))


def vw_produccion_cuenca(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vw_produccion_cuenca(production(spark, folder))


def vw_produccion_empresa(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vw_produccion_empresa(production(spark, folder))


def vw_tipo_extraccion(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vw_tipo_extraccion(production(spark, folder))


def vw_tipo_recurso(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vw_tipo_recurso(production(spark, folder))


def vw_produccion_pozo(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vw_produccion_pozo(production(spark, folder))


def vw_calidad_datos_mensual(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vw_calidad_datos_mensual(production(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_profile(production(spark, folder))


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_row_count(production(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_counts(production(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_summary(production(spark, folder))


def cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    return profile.cardinalities(production(spark, folder))


def observed_months(spark: SparkSession, folder: str) -> DataFrame:
    return profile.observed_months(production(spark, folder))


def top_provinces(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_provinces(production(spark, folder))


def oil_by_calendar_month(spark: SparkSession, folder: str) -> DataFrame:
    return profile.oil_by_calendar_month(production(spark, folder))


def rows_by_calendar_month(spark: SparkSession, folder: str) -> DataFrame:
    return profile.rows_by_calendar_month(production(spark, folder))


def well_history(spark: SparkSession, folder: str) -> DataFrame:
    return profile.well_history(production(spark, folder))


def history_length_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.history_length_summary(production(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_violations(production(spark, folder))


def duplicate_well_months(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_well_months(production(spark, folder))
