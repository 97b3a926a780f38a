"""Each query agrees with its reference SQL run in DuckDB over the same files."""

import os

import pytest

from compare import assert_same_rows, data_root, duck
from reference_queries import PAIRS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    fn, sql = PAIRS[name]
    rows, cols = duck(sql, base)
    assert_same_rows(fn(spark, base), rows, cols)
