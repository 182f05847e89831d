"""Every job that has a reference SQL constant (``NAME_SQL`` beside function ``name``) must
return the same rows as that SQL run by DuckDB over the same tables, at sf0.01 and on the
odd tables (NULLs, copies and repeated keys)."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import vitrine.plans
from tests.compare import rows_match
from tests.conftest import duck, scale_dir


def _pairs():
    out = []
    for info in pkgutil.iter_modules(vitrine.plans.__path__):
        mod = importlib.import_module(f"vitrine.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


# Jobs whose fixed parameters match no row of the shared tables; built rows test them elsewhere.
MAY_BE_EMPTY = {"benefit_screening"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, folder, job, sql):
    base = scale_dir(folder)
    got = job(spark, base).collect()
    want = duck(base).sql(sql).fetchall()
    ok, msg = rows_match(got, want)
    assert ok, msg
    assert got or job.__name__ in MAY_BE_EMPTY, "empty result"
