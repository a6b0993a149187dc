"""Every exactly stated job against its reference SQL, on the small tables
and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from tests.conftest import assert_same_rows, data_root, duck, duck_rows, rows_of
from waferline import jobs
from waferline.oracle import REFERENCE_SQL

ROOTS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=ROOTS)
def root(request):
    return data_root(request.param)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, root, name):
    got = rows_of(getattr(jobs, name)(spark, root))
    want = duck_rows(duck(root), REFERENCE_SQL[name])
    assert_same_rows(got, want)
