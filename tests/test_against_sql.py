"""Every job that has a plain-SQL statement of its result must agree with it.

The statements run in DuckDB over the same Parquet files, once on the small
scale and once on the folder of odd rows (nulls, repeats, repeated keys).
"""

import importlib
import os
import re

import pytest

from tests.oracle import assert_same

MODULES = ["fleetwise.plans.revenue", "fleetwise.plans.audits", "fleetwise.plans.reports", "fleetwise.plans.ingest", "fleetwise.plans.allocation", "fleetwise.plans.cascade", "fleetwise.plans.sql_functions", "fleetwise.plans.demand", "fleetwise.plans.ledger"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for name in dir(mod):
            if re.fullmatch(r"[a-z][a-z_0-9]*", name) and callable(getattr(mod, name)):
                if isinstance(getattr(mod, name.upper() + "_SQL", None), str):
                    out.append((m, name))
    return out


CASES = _cases()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql(spark, data_dir, module, name, folder):
    root = os.path.join(data_dir, folder)
    mod = importlib.import_module(module)
    df = getattr(mod, name)(spark, root)
    assert_same(df, root, getattr(mod, name.upper() + "_SQL"))
