"""Every job with reference SQL returns what the SQL states, on the smallest tables and the odd ones."""

import os

import duckdb
import pytest

from hourwise.plans import reference_sql, reference_sql_names
from hourwise.plans.catalog import JOBS

from compare import assert_same

TABLES = ["load_readings", "weather_payloads", "operator_forecasts", "series_catalog", "holiday_calendar",
          "model_versions", "forecast_runs", "forecast_values", "daily_metrics"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = JOBS[name](spark, folder).toPandas()
    want = duck(folder).execute(reference_sql(name)).df()
    assert_same(got, want)
