"""Every query that has a SQL statement of its result matches it in DuckDB.

Each ``plans`` module pairs a query function ``name`` with ``NAME_SQL``;
both run over the same stored tables (the small folder and the odd folder,
which carries nulls, NaN, repeated rows and repeated keys).
"""

import importlib
import pkgutil

import pytest

import citystream.plans as plans_pkg
from sql_results import assert_matches_sql


def _pairs():
    out = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"citystream.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{attr[:-4].lower()}"))
    return out


@pytest.mark.parametrize("fn,sql", _pairs())
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_query_matches_sql(spark, request, folder, fn, sql):
    base = request.getfixturevalue(folder)
    assert_matches_sql(fn(spark, base), base, sql)
