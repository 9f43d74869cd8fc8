"""Every job that has a reference SQL statement returns the same rows as DuckDB."""

import pytest

from compare import assert_same
from conftest import duck
from syncframe.jobs import entries, quality, reports, sync

CASES = []
for module in (entries, quality, reports, sync):
    for attr in dir(module):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[: -len("_SQL")].lower()
            fn = getattr(module, name + "_job", None) or getattr(module, name, None)
            if callable(fn):
                CASES.append(pytest.param(fn, getattr(module, attr), id=name))


@pytest.mark.parametrize("job, sql", CASES)
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)
