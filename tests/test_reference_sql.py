"""Every job that has reference SQL returns exactly what the SQL returns,
on the regular tables and on the small tables with nulls, repeated rows and
repeated keys."""

import pytest

from tidemark import jobs
from tidemark.plans.oracles import available, reference_sql
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, tables):
    d = data_dir(tables)
    assert_same(getattr(jobs, name)(spark, d), d, reference_sql(name))
