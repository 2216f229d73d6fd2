"""Every query with reference SQL equals it, on a regular and on an odd data set."""

import pytest

from starframe import jobs
from starframe.operators import reference_sql as snapshot_sql
from starframe.plans import reference_sql as refresh_sql
from starframe.sources import reference_sql as log_sql
from starframe.streaming import reference_sql as stream_sql

from frames import data_root, diff, duck

CASES = sorted(
    (name[:-4].lower(), getattr(mod, name))
    for mod in (snapshot_sql, log_sql, refresh_sql, stream_sql)
    for name in dir(mod)
    if name.endswith("_SQL") and name != "IN_USE_SQL"
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    root = data_root(request.param)
    return root, duck(root)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, query, sql):
    root, con = scale
    problem = diff(getattr(jobs, query)(spark, root), con, sql)
    assert problem is None, problem
