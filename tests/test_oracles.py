"""Every job that has a DuckDB statement of its result matches it at sf0.01."""

from __future__ import annotations

import pytest

from stridelab.plans import classify, coaching, dashboard, samples, sync
from tests.oracle import assert_same

MODULES = [dashboard, samples, coaching, sync, classify]

# Results rounded half away from zero may round a value within 1e-9 of a
# halfway point either way, so they agree to one unit in the last place.
TOLERANCE = {"run_type_summary": 0.0100001}


def _cases():
    for module in MODULES:
        for attr in dir(module):
            if (attr.endswith("_SQL") and not attr.startswith("_")
                    and not attr.endswith("_TEMPLATE_SQL")):
                name = attr[:-4].lower()
                yield pytest.param(module, name, getattr(module, attr), id=name)


@pytest.mark.parametrize("module,name,sql", list(_cases()))
def test_matches_duckdb(spark, sf001, module, name, sql):
    job = getattr(module, name)
    assert_same(job(spark, sf001), sf001, sql, TOLERANCE.get(name, 1e-6))
