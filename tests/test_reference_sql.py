"""Each query with reference SQL returns exactly what the SQL states, on clean and on dirty tables."""

from __future__ import annotations

import os

import pytest

import orderflow.plans.dashboard as dashboard
import orderflow.plans.insights as insights
import orderflow.plans.intake as intake
import orderflow.plans.outbox as outbox
import orderflow.plans.quality as quality
import orderflow.plans.search as search
import orderflow.plans.views as views
from orderflow.reference_sql import reference_sql

from helpers import duck_rows, spark_rows

JOBS = {}
for module in (dashboard, views, quality, intake, outbox, insights, search):
    for name in dir(module):
        if not name.startswith("_"):
            JOBS.setdefault(name, getattr(module, name))

SQL = reference_sql()


@pytest.mark.parametrize("folder_name", os.environ.get("ORDERFLOW_TEST_FOLDERS", "sf0.001,odd").split(","))
@pytest.mark.parametrize("query", sorted(SQL))
def test_matches_reference_sql(spark, query, folder_name):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    df = JOBS[query](spark, folder)
    cols, expected = duck_rows(folder, SQL[query])
    assert df.columns == cols
    assert spark_rows(df) == expected
