"""Each job that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables, on the regular and on the odd data set."""

import pytest

from sunscore.oracles import ORACLES
from sunscore.plans import jobs

from helpers import assert_same_rows, duck, spark_rows


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, base)
    con = duck(base)
    rel = con.sql(ORACLES[name])
    assert [c.lower() for c in got.columns] == [c.lower() for c in rel.columns]
    assert_same_rows(spark_rows(got), rel.fetchall())
