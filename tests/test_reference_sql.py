"""Every query that has reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from hearthgrid import jobs
from hearthgrid.plans import sql as reference
from tests.oracle import compare, duck, oracle_rows

DATA_SETS = ["odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {name: duck(str(data_dir / name)) for name in DATA_SETS}


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", reference.names())
def test_query_matches_reference_sql(spark, data_dir, connections, data_set, name):
    raw = data_dir / data_set
    if not raw.exists():
        pytest.skip(f"no {data_set} tables")
    columns, rows = oracle_rows(connections[data_set], name)
    problems = compare(getattr(jobs, name)(spark, str(raw)), columns, rows)
    assert not problems, "\n".join(problems)
