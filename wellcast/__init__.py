"""wellcast: reporting and one-month-ahead forecasting of monthly per-well output on Spark.

The library works on any table with one row per entity and month.  Every
operator is a function from DataFrames to DataFrames; fitted objects are
MLlib stages, so they can be saved, reloaded and applied to batch or
streaming input.
"""

from wellcast.config import PanelSpec, DEFAULT_SPEC

__all__ = ["PanelSpec", "DEFAULT_SPEC"]
