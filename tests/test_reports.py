import json

from tests.oracle import assert_same, duck
from tractwise import jobs
from tractwise.plans import pipeline as pipe
from tractwise.plans import reports


def test_claim_costs_match_reference_sql(spark, small_dir):
    costs = jobs.county_claim_costs(spark, small_dir)
    assert_same(costs.drop("risk_tier"), duck(small_dir), reports.COUNTY_CLAIM_COSTS_SQL)
    assert costs.select("county_id", "risk_tier").distinct().count() == costs.select("county_id").distinct().count()


def test_condition_reports_match_reference_sql(spark, small_dir):
    con = duck(small_dir)
    assert_same(jobs.condition_claim_costs(spark, small_dir), con, reports.CONDITION_CLAIM_COSTS_SQL)
    assert_same(jobs.county_condition_burden(spark, small_dir), con, reports.COUNTY_CONDITION_BURDEN_SQL)


def test_prevalence_trends_match_reference_sql(spark, medium_dir):
    assert_same(jobs.county_prevalence_trends(spark, medium_dir), duck(medium_dir),
                reports.COUNTY_PREVALENCE_TRENDS_SQL)


def test_refused_rows_can_be_read_back(spark, small_dir):
    refused = jobs.quarantine_by_record(spark, small_dir).collect()
    patients = {tuple(r) for r in spark.read.parquet(f"{small_dir}/patient_extract.parquet")
                .selectExpr("synthea_id", "last_name", "sex", "cast(dob as string)").collect()}
    assert refused
    for r in refused:
        row = json.loads(r["record"])
        assert r["rule"] != "required" or row[r["column_name"]] is None
        if r["table_name"] == "patient_extract":
            assert (row["synthea_id"], row["last_name"], row["sex"], row["dob"]) in patients
    named = {(r["table_name"], r["record_id"], r["column_name"], r["rule"]) for r in refused}
    assert named <= {tuple(r) for r in jobs.check_extract_domains(spark, small_dir).collect()}


def test_loads_commit_refused_rows_and_year_partitions(spark, small_dir):
    load = jobs._Load(spark, small_dir)
    claims = load.claim.count()
    kept = load.store.read("quarantine", pipe.QUARANTINE_SCHEMA).groupBy("source_table").count().collect()
    refused = jobs.quarantine_by_record(spark, small_dir).where("table_name <> 'dx_code_extract'")
    assert {tuple(r) for r in kept} == {tuple(r) for r in refused.groupBy("table_name").count().collect()}
    assert claims and all("service_year=" in f for f in load.claim.inputFiles())
