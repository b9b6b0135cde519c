"""Table names, schemas and readers for the well data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCTION = "produccion"
EXTRACT = "extracto_pozos"
REQUESTS = "solicitudes_pronostico"
HOLDOUT_PREDICTIONS = "predicciones_holdout"
INTERVAL_CALIBRATION = "calibracion_intervalos"
PUBLISHED_METRICS = "metricas_publicadas"

# The 38 columns of the published production export, in export order, with
# their declared types.
PRODUCTION_COLUMNS: list[tuple[str, T.DataType]] = [
    ("idempresa", T.StringType()),
    ("anio", T.IntegerType()),
    ("mes", T.IntegerType()),
    ("idpozo", T.StringType()),
    ("prod_pet", T.DoubleType()),
    ("prod_gas", T.DoubleType()),
    ("prod_agua", T.DoubleType()),
    ("iny_agua", T.DoubleType()),
    ("iny_gas", T.DoubleType()),
    ("iny_co2", T.DoubleType()),
    ("iny_otro", T.DoubleType()),
    ("tef", T.DoubleType()),
    ("vida_util", T.DoubleType()),
    ("tipoextraccion", T.StringType()),
    ("tipoestado", T.StringType()),
    ("tipopozo", T.StringType()),
    ("observaciones", T.StringType()),
    ("fechaingreso", T.DateType()),
    ("rectificado", T.StringType()),
    ("habilitado", T.StringType()),
    ("idusuario", T.StringType()),
    ("empresa", T.StringType()),
    ("sigla", T.StringType()),
    ("formprod", T.StringType()),
    ("profundidad", T.DoubleType()),
    ("formacion", T.StringType()),
    ("idareapermisoconcesion", T.StringType()),
    ("areapermisoconcesion", T.StringType()),
    ("idareayacimiento", T.StringType()),
    ("areayacimiento", T.StringType()),
    ("cuenca", T.StringType()),
    ("provincia", T.StringType()),
    ("tipo_de_recurso", T.StringType()),
    ("proyecto", T.StringType()),
    ("clasificacion", T.StringType()),
    ("subclasificacion", T.StringType()),
    ("sub_tipo_recurso", T.StringType()),
    ("fecha_data", T.DateType()),
]

PRODUCTION_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in PRODUCTION_COLUMNS]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder.

    Parquet keeps filters and projections pushed into the scan, so callers
    select only the columns they need.
    """
    return spark.read.parquet(table_path(folder, name))
