"""Each job with reference SQL returns exactly what its SQL states."""

import pytest

from paddock import jobs
from paddock.reference_sql import available, reference_sql
from tests.helpers import assert_same_bag, data_root, duckdb_for

CHECKED = [n for n in available() if not n.startswith("_") and hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, name, folder):
    root = data_root(folder)
    df = getattr(jobs, name)(spark, root)
    con = duckdb_for(root)
    res = con.execute(reference_sql(name))
    expected_cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert df.columns == expected_cols
    assert_same_bag(df.collect(), expected)
