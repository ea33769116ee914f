"""Each query with a reference SQL statement returns exactly what DuckDB returns.

The statements sit beside the queries in the library (``<NAME>_SQL``); they
state each result independently of the Spark code, over views named after
the tables. Both the regular data and the small copy with NULLs, repeated
rows and repeated keys are checked.
"""

from __future__ import annotations

import pytest

from tallybook import jobs
from tallybook.plans import associations, audit, database, flights, promotions, quality, retail, sales
from tallybook.streaming import incremental
from tests.compare import check_against_sql
from tests.conftest import sf_dir

MODULES = (retail, promotions, flights, audit, quality, incremental, sales, database, associations)


def reference_pairs():
    pairs = []
    for module in MODULES:
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                pairs.append((name, getattr(jobs, name), getattr(module, attr)))
    return pairs


PAIRS = reference_pairs()


def test_every_reference_has_a_job():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference(spark, sf, name, job, sql):
    root = sf_dir(sf)
    check_against_sql(job(spark, root), sql, root)
