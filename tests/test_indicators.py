from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tractwise import jobs


@pytest.fixture(scope="module")
def con(medium_dir):
    return duck(medium_dir)


def test_profile_has_every_county(spark, small_dir):
    prof = jobs.county_risk_profile(spark, small_dir)
    assert prof.count() == spark.read.parquet(f"{small_dir}/county_geo.parquet").count()


def test_rollup_scan_prunes_columns(spark, small_dir):
    plan = jobs.svi_county_rollup(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ep_pov150" not in plan
    assert F is not None
