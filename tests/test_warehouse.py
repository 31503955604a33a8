import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tractwise import jobs
from tractwise.plans import warehouse as wh
from tractwise.plans import warehouse_sql as W


@pytest.fixture(scope="module")
def con(medium_dir):
    return duck(medium_dir)


CASES = [
    (jobs.load_zip_codes, W.LOAD_ZIP_CODES_SQL),
    (jobs.load_members, W.LOAD_MEMBERS_SQL),
    (jobs.load_member_addresses, W.LOAD_MEMBER_ADDRESSES_SQL),
    (jobs.load_providers, W.LOAD_PROVIDERS_SQL),
    (jobs.load_diagnosis_codes, W.LOAD_DIAGNOSIS_CODES_SQL),
    (jobs.load_accounts, W.LOAD_ACCOUNTS_SQL),
    (jobs.load_account_members, W.LOAD_ACCOUNT_MEMBERS_SQL),
    (jobs.load_contracts, W.LOAD_CONTRACTS_SQL),
    (jobs.load_contract_parties, W.LOAD_CONTRACT_PARTIES_SQL),
    (jobs.load_claims, W.LOAD_CLAIMS_SQL),
    (jobs.load_claim_diagnoses, W.LOAD_CLAIM_DIAGNOSES_SQL),
    (jobs.member_counties, W.MEMBER_COUNTIES_SQL),
    (jobs.claim_load_losses, W.CLAIM_LOAD_LOSSES_SQL),
    (jobs.claim_number_collisions, W.CLAIM_NUMBER_COLLISIONS_SQL),
    (jobs.dedupe_patient_extract, W.DEDUPE_PATIENT_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, con, job, sql):
    assert_same(job(spark, medium_dir), con, sql)


def test_chronic_conditions_match_except_load_time(spark, medium_dir, con):
    df = jobs.load_chronic_conditions(spark, medium_dir).drop("asserted_at")
    assert_same(df, con, W.LOAD_CHRONIC_CONDITIONS_SQL)


def test_claim_losses_sum_to_extract_rows(spark, small_dir):
    losses = {r["reason"]: r["rows"] for r in jobs.claim_load_losses(spark, small_dir).collect()}
    total = spark.read.parquet(f"{small_dir}/claim_extract.parquet").count()
    assert sum(losses.values()) == total
    assert losses["loaded"] == jobs.load_claims(spark, small_dir).count()


def test_extract_rows_are_exchanged_once_per_load(spark):
    dx = spark.createDataFrame([("c1", 2024, "a", 1), ("c1", 2024, "a", 1), ("c2", 2024, "a", 1)],
                               "synthea_claim_id string, service_year smallint, code string, sequence_number smallint")
    claims = spark.createDataFrame([(7, "c1", 2024)], "claim_id bigint, claim_number string, service_year smallint")
    codes = F.broadcast(spark.createDataFrame([("a", 3)], "code string, diagnosis_code_id int"))
    extract = spark.createDataFrame([("c1", "p1", 2024), ("c2", "p2", 2024), ("c3", "p3", 2024)],
                                    "synthea_claim_id string, synthea_patient_id string, service_year smallint")
    extract = extract.withColumns({"claim_date": F.lit(dt.date(2024, 1, 1)), "status": F.lit("PAID")})
    members = spark.createDataFrame([(1, "p1"), (2, "p2")], "member_id bigint, legacy_customer_id string")
    contracts = spark.createDataFrame([(5, 1), (4, 1)], "contract_id bigint, member_id bigint")
    loaded = wh.load_claim_diagnoses(dx, claims, codes)
    fates = wh.classify_claims(extract, wh.known_patients(members, contracts))

    def exchanges(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert exchanges(loaded) == 2  # the diagnoses and the claims
    assert exchanges(fates) == 4  # members, contracts, patients and the extract
    assert [(r["claim_id"], r["diagnosis_code_id"]) for r in loaded.collect()] == [(7, 3)]
    assert {(r["synthea_claim_id"], r["fate"], r["contract_id"]) for r in fates.collect()} == {
        ("c1", "eligible", 4), ("c2", "no_contract", None), ("c3", "unknown_patient", None)}
