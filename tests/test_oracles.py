"""Every job that has a DuckDB statement of its result is compared with it on
the smallest scale and on the odd tables (nulls, repeats, repeated keys)."""

import pytest

from tidepool.plans import activity, anagrams, learn, links, matrices, posts

from .helpers import assert_same, data_dir, duck

HELPER_SQL = {"VALID_LINKS_SQL", "BAGS_SQL", "PAIRS_SQL", "POSTS_SQL", "ACTIVITY_ROWS_SQL", "VALID_EXAMPLES_SQL"}
MODULES = [links, anagrams, activity, posts, matrices, learn]

CASES = sorted(
    (mod.__name__.rsplit(".", 1)[1], name[:-4].lower())
    for mod in MODULES for name in dir(mod)
    if name.endswith("_SQL") and not name.startswith("_") and name not in HELPER_SQL)

BY_NAME = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    return request.param


@pytest.mark.parametrize("module,query", CASES)
def test_matches_duckdb(spark, scale, module, query):
    tables = data_dir(scale)
    mod = BY_NAME[module]
    df = getattr(mod, query)(spark, tables)
    assert_same(df, duck(tables), getattr(mod, query.upper() + "_SQL"))
