"""Column roles and defaults of the monthly well panel."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PanelSpec:
    """Names the columns that the panel operators use.

    The defaults describe the well records; another entity-by-month table
    only needs a different spec.
    """

    id_col: str = "idpozo"
    year_col: str = "anio"
    month_col: str = "mes"
    date_col: str = "fecha"
    target: str = "prod_pet"
    operational: tuple[str, ...] = ("iny_agua", "iny_gas", "tef")
    categorical: tuple[str, ...] = (
        "tipoextraccion",
        "tipoestado",
        "tipopozo",
        "provincia",
        "cuenca",
    )
    lag_suffix: str = "_lag1"
    extra_numeric: tuple[str, ...] = ("mes",)
    coverage: float = 0.9
    min_group_rows: int = 100
    seed: int = 42

    @property
    def required(self) -> tuple[str, ...]:
        """Columns an extract must have."""
        return (self.year_col, self.month_col, self.id_col, self.target, *self.operational, *self.categorical)

    @property
    def target_lag(self) -> str:
        return self.target + self.lag_suffix

    @property
    def lagged_sources(self) -> tuple[str, ...]:
        """Columns whose previous-month value becomes a feature."""
        return (self.target, *self.operational)

    @property
    def lag_columns(self) -> tuple[str, ...]:
        return tuple(c + self.lag_suffix for c in self.lagged_sources)

    @property
    def numeric_features(self) -> tuple[str, ...]:
        """Numeric model inputs, in the order the feature vector uses."""
        ops = tuple(c + self.lag_suffix for c in self.operational)
        return (*self.extra_numeric, *ops, self.target_lag)

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric_features, *self.categorical)


DEFAULT_SPEC = PanelSpec()

# Names under which results and bundles refer to the models.
PERSISTENCE = "persistencia"
MEAN = "media"
RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "hist_gradient_boosting"
DEEP_BOOSTING = "xgboost"

# Method recorded with every interval calibration.
INTERVAL_METHOD = "mondrian_split_conformal_absolute_residual"
