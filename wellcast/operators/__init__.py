"""DataFrame-to-DataFrame operators: reports, profiling, quality, panel,
splits, metrics, drift, conformal intervals, scoring, features and models."""
