import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of_spark
from tractwise import jobs
from tractwise.plans import checks, features as feat, quoting as qt


@pytest.fixture(scope="module")
def con(medium_dir):
    return duck(medium_dir)


@pytest.mark.parametrize("job,sql", [
    (jobs.check_extract_domains, checks.CHECK_EXTRACT_DOMAINS_SQL),
    (jobs.check_duplicate_keys, checks.CHECK_DUPLICATE_KEYS_SQL),
    (jobs.check_orphan_references, checks.CHECK_ORPHAN_REFERENCES_SQL),
])
def test_checks_match_reference_sql(spark, medium_dir, con, job, sql):
    assert_same(job(spark, medium_dir), con, sql)


def test_pivot_takes_latest_year_then_lowest(spark):
    places = spark.createDataFrame(
        [("t1", "DIABETES", 2024, None), ("t1", "DIABETES", 2023, 8.0),
         ("t1", "DIABETES", 2022, 7.0), ("t1", "OBESITY", 2023, 30.0),
         ("t1", "OBESITY", 2023, 29.0)],
        "tract_fips string, measure_id string, year smallint, data_value double")
    row = feat.pivot_tract_measures(places).first()
    assert row["diabetes"] == 8.0 and row["obesity"] == 29.0 and row["chd"] is None


def test_sentinels_and_nan_become_null(spark):
    svi = spark.createDataFrame(
        [("t1", "c", "n", 1, -999.0, float("nan")), ("t2", "c", "n", 1, 0.5, 3.5)],
        "tract_fips string, county_fips string, county_name string, total_pop bigint, "
        "rpl_themes double, ep_pov150 double")
    for c in ["ep_unemp", "ep_hburd", "ep_nohsdp", "ep_uninsur", "ep_age65", "ep_age17",
              "ep_crowd", "ep_noveh", "ep_noint", "ep_minrty", "ep_limeng", "ep_disabl",
              "ep_sngpnt"]:
        svi = svi.withColumn(c, F.lit(-999.0))
    rows = {r["tract_fips"]: r for r in feat.clean_svi_values(svi).collect()}
    assert rows["t1"]["rpl_themes"] is None and rows["t1"]["ep_pov150"] is None
    assert rows["t2"]["ep_pov150"] == 3.5 and rows["t2"]["ep_unemp"] is None


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(i, float(i)) for i in [1, 2, 3, 4]] + [], "k int, x double")
    got = sorted(round(r["x"], 4) for r in feat.standardize(df, ["x"]).collect())
    assert got == [-1.3416, -0.4472, 0.4472, 1.3416]


def test_constant_column_standardizes_to_zero(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "k int, x double")
    assert {r["x"] for r in feat.standardize(df, ["x"]).collect()} == {0.0}


def test_county_means_two_variants(spark):
    base = {c: 1.0 for c in feat.APPROVED_PREDICTORS}
    rows = []
    for tract, pov, dia in [("t1", 10.0, 9.0), ("t2", 30.0, None)]:
        r = dict(base, tract_fips=tract, county_fips="36001", county_name="A", ep_pov150=pov,
                 diabetes=dia)
        rows.append(r)
    cols = ["tract_fips", "county_fips", "county_name"] + feat.APPROVED_PREDICTORS + ["diabetes"]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                               ", ".join(f"{c} {'string' if c in cols[:3] else 'double'}"
                                         for c in cols))
    assert feat.county_means(df, targets=["diabetes"]).first()["ep_pov150"] == 10.0
    allm = feat.county_means(df, targets=["diabetes"], complete_only=False,
                             by=("county_fips", "county_name"))
    assert allm.first()["ep_pov150"] == 20.0


def test_histogram_counts_every_value_and_closes_last_bin(spark, medium_dir):
    hist = jobs.target_histogram(spark, medium_dir).collect()
    kept = jobs.complete_cases(spark, medium_dir).first()["kept"]
    assert len(hist) == 45 and sum(r["tracts"] for r in hist) == kept


def test_describe_matches_numpy(spark, medium_dir):
    import numpy as np
    values = [r["diabetes"] for r in feat.complete_cases(
        jobs.fair_feature_matrix(spark, medium_dir)).collect()]
    got = jobs.describe_target(spark, medium_dir).first()
    q = np.percentile(values, [25, 50, 75])
    assert got["count"] == len(values)
    assert got["q50"] == pytest.approx(round(q[1], 2), abs=0.006)
    assert got["std"] == pytest.approx(round(np.std(values, ddof=1), 2), abs=0.006)


def test_split_depends_only_on_key(spark, medium_dir):
    a = rows_of_spark(jobs.train_test_split(spark, medium_dir))
    b = rows_of_spark(feat.train_test_split(
        feat.complete_cases(jobs.fair_feature_matrix(spark, medium_dir)).repartition(3))
        .select("tract_fips", "is_test"))
    assert a == b
    share = sum(1 for r in a if r[1]) / len(a)
    assert 0.2 <= share <= 0.3


@pytest.mark.parametrize("dob,as_of,age", [
    (dt.date(2000, 2, 29), dt.date(2025, 2, 28), 24),
    (dt.date(2000, 2, 29), dt.date(2025, 3, 1), 25),
    (dt.date(1990, 7, 1), dt.date(2026, 7, 1), 36),
    (dt.date(1990, 7, 2), dt.date(2026, 7, 1), 35),
])
def test_completed_age(spark, dob, as_of, age):
    df = spark.createDataFrame([(dob,)], "dob date")
    assert df.select(qt.completed_age(F.col("dob"), as_of)).first()[0] == age


def test_premium_bands_and_tier_never_changes_price(spark):
    rows = [(i, dt.date(2026 - a, 1, 1)) for i, a in enumerate([25, 35, 45, 55, 65, 75])]
    df = spark.createDataFrame(rows, "application_id int, dob date")
    rated = qt.rate_applications(df, dt.date(2026, 7, 1)).orderBy("application_id").collect()
    assert [str(r["monthly_premium"]) for r in rated] == [
        "323.00", "380.00", "475.00", "608.00", "798.00", "798.00"]
    assert [r["decision"] for r in rated][-1] == "REFERRED"


def test_validation_reason_order(spark):
    # Applications below are made up for the test.
    rows = [(1, "", "B", "M", dt.date(1990, 1, 1), "10001", 1),
            (2, "A", "B", "M", dt.date(1990, 1, 1), "123456", 1),
            (3, "A", "B", "M", dt.date(1919, 12, 31), "10001", 1),
            (4, "A", "B", "m", dt.date(1990, 1, 1), "10001", 1),
            (5, "A", "B", "F", dt.date(1990, 1, 1), "10001", 99),
            (6, " ", "B", "U", dt.date(1990, 1, 1), "1001", 1)]
    apps = spark.createDataFrame(rows, "application_id bigint, first_name string, "
                                       "last_name string, sex string, dob date, zip5 string, "
                                       "plan_id int")
    plans = spark.createDataFrame([(1,)], "plan_id int")
    got = {r["application_id"]: r["reason"] for r in
           qt.validate_applications(apps, plans, dt.date(2026, 7, 1)).collect()}
    assert got == {1: "name", 2: "zip", 3: "dob", 4: "sex", 5: "plan", 6: None}
