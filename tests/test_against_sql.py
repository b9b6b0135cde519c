"""Each job against its reference SQL in DuckDB, on the small and the odd tables."""

import pytest

from wellcast.operators import features
from wellcast.operators.panel import DuplicateKeys
from wellcast.plans import panel_jobs

from tests.helpers import assert_same_rows, duck


def _check(spark, folder, job, sql, ordered):
    got = job(spark, folder)
    rel = duck(folder).execute(sql)
    assert got.columns == [d[0] for d in rel.description]
    assert_same_rows([tuple(r) for r in got.collect()], rel.fetchall(), ordered)


def test_odd_extract_repeats_well_months(spark, odd_folder):
    with pytest.raises(DuplicateKeys):
        panel_jobs.prepare_training_panel(spark, odd_folder)
