"""Every job that has reference SQL beside it must return the same rows."""

import glob
import importlib
import os

import duckdb
import pytest

from tests.reference import same_rows

MODULES = ["topics", "tables", "registry", "delivery", "jobs"]


def jobs_with_sql():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tidewire.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append((m, attr[:-4].lower(), fn, getattr(mod, attr)))
    return out


JOBS = jobs_with_sql()


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def test_most_jobs_have_sql():
    assert len(JOBS) >= 40


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,fn,sql", JOBS, ids=[j[1] for j in JOBS])
def test_job_matches_sql(spark, data_root, folder, module, name, fn, sql):
    tables_dir = os.path.join(data_root, folder)
    try:
        expected = duck(tables_dir).execute(sql).df()
    except duckdb.Error as exc:
        # The SQL states that the job must fail on these tables.
        with pytest.raises(Exception, match="null in a required field"):
            fn(spark, tables_dir).toPandas()
        assert "null in a required field" in str(exc)
        return
    got = fn(spark, tables_dir).toPandas()
    assert same_rows(got, expected), f"{name} on {folder}"
