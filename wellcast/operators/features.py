"""Feature preparation fitted on training rows only: imputation and encodings.

Numeric gaps take the exact training median, categorical gaps the training
mode (ties to the smallest value in binary order).  Categories get slots in
binary order; an unseen category encodes as all-zero one-hot slots or as
ordinal -1.  Everything fitted is an MLlib stage, so a pipeline saves and
reloads with ``PipelineModel.write()`` / ``PipelineModel.load``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcast.config import DEFAULT_SPEC, PanelSpec
from wellcast.functions.order_stats import interpolated_quantiles


class FillValues(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replace NULLs with fitted per-column values (a savable MLlib stage)."""

    values = Param(
        Params._dummy(), "values", "JSON object of column -> fill value", TypeConverters.toString
    )

    @keyword_only
    def __init__(self, values: str = "{}"):
        super().__init__()
        self._setDefault(values="{}")
        self._set(**self._input_kwargs)

    def fill_values(self) -> dict:
        return json.loads(self.getOrDefault(self.values))

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.fill_values()
        cols = []
        for c in df.columns:
            if c in fills and fills[c] is not None:
                cols.append(F.coalesce(F.col(c), F.lit(fills[c]).cast(df.schema[c].dataType)).alias(c))
            else:
                cols.append(F.col(c))
        return df.select(*cols)


def decimal_text(x: float) -> str:
    """A float as a plain decimal number (no exponent)."""
    text = repr(float(x))
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
    return text


def fit_fill_values(
    train: DataFrame,
    spec: PanelSpec = DEFAULT_SPEC,
    numeric: Sequence[str] | None = None,
    categorical: Sequence[str] | None = None,
) -> dict[str, dict]:
    """Exact medians of the numeric features and modes of the categorical ones.

    Returns {feature: {"tipo": ..., "value": fill or None}}.  The medians use
    the bracketed exact rank selection; the modes count (feature, value)
    pairs in one aggregation.
    """
    numeric = list(numeric or spec.numeric_features)
    long_num = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).cast("double").alias("v")) for c in numeric])
        ).alias("e")
    ).select("e.f", "e.v")
    med = interpolated_quantiles(long_num, ["f"], "v", [0.5])
    out: dict[str, dict] = {}
    for c in numeric:
        out[c] = {"tipo": "numeric", "value": med.get((c,), {}).get(0.5)}
    cats = list(categorical or spec.categorical)
    long_cat = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).cast("string").alias("v")) for c in cats])
        ).alias("e")
    ).select("e.f", "e.v").where(F.col("v").isNotNull())
    counted = long_cat.groupBy("f", "v").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("f").orderBy(F.col("n").desc(), F.col("v").asc())
    modes = {
        r["f"]: r["v"]
        for r in counted.withColumn("_r", F.row_number().over(w)).where("_r = 1").collect()
    }
    for c in cats:
        out[c] = {"tipo": "categorical", "value": modes.get(c)}
    return out


def impute_table(train: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per feature: its kind and fill value as text (NULL when it has none)."""
    fills = fit_fill_values(train, spec)
    rows = []
    for feature in spec.features:
        entry = fills[feature]
        v = entry["value"]
        text = None if v is None else (decimal_text(v) if entry["tipo"] == "numeric" else str(v))
        rows.append((feature, entry["tipo"], text))
    return train.sparkSession.createDataFrame(rows, "feature string, tipo string, relleno string")


def filler(fills: dict[str, dict]) -> FillValues:
    return FillValues(values=json.dumps({k: v["value"] for k, v in fills.items()}))


@dataclass
class FittedFeatures:
    """Fitted preparation stages and the names of the assembled vector's slots."""

    stages: list
    names: list[str]
    categories: dict[str, list[str]]
    fills: dict[str, dict]


def _idx(c: str) -> str:
    return f"{c}__idx"


def fit_features(
    train: DataFrame,
    encoding: str = "onehot",
    spec: PanelSpec = DEFAULT_SPEC,
    numeric: Sequence[str] | None = None,
    categorical: Sequence[str] | None = None,
    output: str = "features",
) -> FittedFeatures:
    """Fit imputation and encoding on training rows; numeric block first.

    ``encoding`` is "onehot" (one slot per sorted category, unseen all zero)
    or "ordinal" (rank of the sorted category, unseen -1).  A feature with no
    training value is dropped.
    """
    numeric = list(numeric or spec.numeric_features)
    categorical = list(categorical or spec.categorical)
    fills = fit_fill_values(train, spec, numeric, categorical)
    keep_num = [c for c in numeric if fills[c]["value"] is not None]
    keep_cat = [c for c in categorical if fills[c]["value"] is not None]
    fill_stage = filler(fills)
    filled = fill_stage.transform(train)
    # MLlib names vector slots after categories and refuses empty names, so each gets a sign in front.
    signed = ", ".join(f"concat('=', `{c}`) AS `{c}__cat`" for c in keep_cat)
    sign = SQLTransformer(statement=f"SELECT *, {signed} FROM __THIS__" if signed else "SELECT * FROM __THIS__")
    filled = sign.transform(filled)
    indexer = StringIndexer(
        inputCols=[f"{c}__cat" for c in keep_cat],
        outputCols=[_idx(c) for c in keep_cat],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(filled)
    labels = {c: [v[1:] for v in found] for c, found in zip(keep_cat, indexer.labelsArray)}
    stages = [fill_stage, sign, indexer]
    names = list(keep_num)
    if encoding == "onehot":
        oh_cols = [f"{c}__oh" for c in keep_cat]
        # The indexer reserves index n for unseen values; dropping the last
        # slot makes that index the all-zero vector.
        encoder = OneHotEncoder(
            inputCols=[_idx(c) for c in keep_cat], outputCols=oh_cols, handleInvalid="error", dropLast=True
        ).fit(indexer.transform(filled))
        stages.append(encoder)
        cat_cols = oh_cols
        for c in keep_cat:
            names += [f"{c}_{v}" for v in labels[c]]
    elif encoding == "ordinal":
        cases = ", ".join(
            f"CASE WHEN `{_idx(c)}` >= {len(labels[c])} THEN -1.0 ELSE `{_idx(c)}` END AS `{c}__ord`"
            for c in keep_cat
        )
        stages.append(SQLTransformer(statement=f"SELECT *, {cases} FROM __THIS__"))
        cat_cols = [f"{c}__ord" for c in keep_cat]
        names += list(keep_cat)
    else:
        raise ValueError(f"unknown encoding {encoding!r}")
    stages.append(VectorAssembler(inputCols=keep_num + cat_cols, outputCol=output))
    return FittedFeatures(stages, names, {c: list(labels[c]) for c in keep_cat}, fills)


def category_index(train: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The category slots: per categorical feature, values in binary order numbered from 0."""
    fitted = fit_features(train, "ordinal", spec)
    rows = [
        (feature, value, i)
        for feature in spec.categorical
        for i, value in enumerate(fitted.categories.get(feature, []))
    ]
    return train.sparkSession.createDataFrame(rows, "feature string, categoria string, indice int")


def assemble_features(
    train: DataFrame, rows: DataFrame, encoding: str = "onehot", spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Feature vectors of ``rows`` from preparation fitted on ``train``."""
    from pyspark.ml import PipelineModel

    fitted = fit_features(train, encoding, spec)
    return PipelineModel(stages=fitted.stages).transform(rows)


# ---- reference SQL (DuckDB) ------------------------------------------------


def _impute_sql(spec: PanelSpec = DEFAULT_SPEC) -> str:
    from wellcast.operators.splits import LABELLED_PANEL_SQL

    parts = []
    for i, c in enumerate(spec.numeric_features):
        parts.append(
            f"SELECT {i} AS o, '{c}' AS feature, 'numeric' AS tipo, "
            f"CAST(quantile_cont({c}, 0.5) AS VARCHAR) AS relleno FROM t"
        )
    for j, c in enumerate(spec.categorical, start=len(spec.numeric_features)):
        parts.append(
            f"SELECT {j} AS o, '{c}' AS feature, 'categorical' AS tipo, "
            f"(SELECT v FROM (SELECT {c} AS v, COUNT(*) AS n FROM t WHERE {c} IS NOT NULL GROUP BY {c}) "
            f"ORDER BY n DESC, v LIMIT 1) AS relleno"
        )
    return (
        f"WITH t AS (SELECT * FROM ({LABELLED_PANEL_SQL}) WHERE split = 'train') "
        "SELECT feature, tipo, relleno FROM (" + " UNION ALL ".join(parts) + ") ORDER BY o"
    )


def _category_index_sql(spec: PanelSpec = DEFAULT_SPEC) -> str:
    from wellcast.operators.splits import LABELLED_PANEL_SQL

    parts = []
    for c in spec.categorical:
        mode = (
            f"(SELECT v FROM (SELECT {c} AS v, COUNT(*) AS n FROM t WHERE {c} IS NOT NULL GROUP BY {c}) "
            f"ORDER BY n DESC, v LIMIT 1)"
        )
        parts.append(
            f"SELECT '{c}' AS feature, categoria, CAST(row_number() OVER (ORDER BY categoria) - 1 AS INTEGER) "
            f"AS indice FROM (SELECT DISTINCT coalesce({c}, {mode}) AS categoria FROM t)"
        )
    return (
        f"WITH t AS (SELECT * FROM ({LABELLED_PANEL_SQL}) WHERE split = 'train') "
        + " UNION ALL ".join(f"SELECT * FROM ({p})" for p in parts)
    )


IMPUTE_FIT_SQL = _impute_sql()
CATEGORY_INDEX_SQL = _category_index_sql()
