import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractwise.functions.numeric import coerce_double
from tractwise.operators.dedupe import insert_if_absent
from tractwise.operators.keys import assign_surrogate_keys
from tractwise.plans import quoting as qt
from tractwise.plans import reports as rep
from tractwise.plans import warehouse as wh
from tractwise.sources.tables import read_typed_csv


def test_csv_binds_by_header_keeps_leading_zeros_and_na(spark, tmp_path):
    path = tmp_path / "aqi.csv"
    path.write_text("median_aqi,county_fips,year\nNA,01001,2025\n42,36005,2025\n")
    schema = T.StructType([T.StructField("county_fips", T.StringType()),
                           T.StructField("year", T.IntegerType()),
                           T.StructField("median_aqi", T.IntegerType())])
    rows = {r["county_fips"]: r for r in read_typed_csv(spark, str(path), schema).collect()}
    assert rows["01001"]["median_aqi"] is None and rows["36005"]["median_aqi"] == 42
    assert rows["01001"]["year"] == 2025


def test_lenient_numbers(spark):
    df = spark.createDataFrame([("-999",), ("abc",), ("NaN",), ("3.5",)], "v string")
    got = [r[0] for r in df.select(coerce_double(F.col("v"))).collect()]
    assert got[1] is None and got[2] is None and got[3] == 3.5 and got[0] == -999.0


def test_null_keys_collide_only_when_null_safe(spark):
    target = spark.createDataFrame([("a", None)], "k1 string, k2 string")
    new = spark.createDataFrame([("a", None)], "k1 string, k2 string")
    assert insert_if_absent(target, new, ["k1", "k2"], null_safe=True).count() == 0
    assert insert_if_absent(target, new, ["k1", "k2"], null_safe=False).count() == 1


def test_ids_continue_and_never_truncate(spark):
    df = spark.createDataFrame([(i,) for i in [5, 3, 9]], "k int")
    got = [r["id"] for r in assign_surrogate_keys(df, ["k"], "id", start=123456789)
           .orderBy("k").collect()]
    assert got == [123456789, 123456790, 123456791]
    am = spark.createDataFrame([(1, 123456789)], "account_id bigint, member_id bigint")
    assert wh.load_contracts(am).first()["contract_number"] == "SYN-123456789"


@pytest.mark.parametrize("partitions", [None, 20, 2000])
def test_surrogate_keys_are_dense_and_ordered_over_any_partitions(spark, partitions):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"),
                                     F.when(F.col("id") % 10 == 0, None)
                                     .otherwise(F.col("id") % 3).alias("g"))
    numbered = assign_surrogate_keys(df, ["g", "k"], "id", partitions=partitions)
    rows = numbered.orderBy(F.col("g").asc_nulls_first(), "k").collect()
    assert [r["id"] for r in rows] == list(range(1, 1001))


def _claim_fixture(spark):
    # Extract rows below are made up for the test.
    members = spark.createDataFrame([(1, "p1")], "member_id bigint, legacy_customer_id string")
    contracts = spark.createDataFrame([(10, 1)], "contract_id bigint, member_id bigint")
    pe = spark.createDataFrame([("prov1", "0000000001")],
                               "synthea_provider_id string, npi string")
    providers = spark.createDataFrame([(7, "0000000001")], "provider_id bigint, npi string")
    base = "x" * 24
    rows = [(base + "B", "p1", "prov1", 2025, dt.date(2025, 1, 2), "PAID", Decimal("5.00")),
            (base + "A", "p1", "nobody", 2025, dt.date(2025, 1, 1), "PAID", Decimal("9.00")),
            ("c2", "ghost", "prov1", 2025, dt.date(2025, 1, 1), "PAID", Decimal("1.00"))]
    claims = spark.createDataFrame(
        rows, "synthea_claim_id string, synthea_patient_id string, synthea_provider_id string, "
              "service_year smallint, claim_date date, status string, billed_amount decimal(14,2)")
    claims = claims.withColumn("allowed_amount", F.lit(None).cast("decimal(14,2)")) \
        .withColumn("paid_amount", F.lit(None).cast("decimal(14,2)"))
    return claims, members, contracts, pe, providers


def test_claims_merge_on_prefix_and_keep_unknown_provider(spark):
    claims, members, contracts, pe, providers = _claim_fixture(spark)
    loaded = wh.load_claims(claims, members, contracts, pe, providers).collect()
    assert len(loaded) == 1
    row = loaded[0]
    assert row["billed_amount"] == Decimal("9.00") and row["provider_id"] is None
    dx = spark.createDataFrame(
        [("x" * 24 + "A", 2025, "C1", 1), ("x" * 24 + "B", 2025, "C2", 1)],
        "synthea_claim_id string, service_year smallint, code string, sequence_number smallint")
    codes = spark.createDataFrame([(1, "C1"), (2, "C2")], "diagnosis_code_id int, code string")
    attached = wh.load_claim_diagnoses(dx, wh.load_claims(claims, members, contracts, pe,
                                                          providers), codes).collect()
    assert sorted(r["diagnosis_code_id"] for r in attached) == [1, 2]
    losses = {r["reason"]: r["rows"] for r in
              wh.claim_load_losses(claims, members, contracts).collect()}
    assert losses == {"loaded": 1, "merged": 1, "unknown_patient": 1}


def test_exposure_weights_addresses_by_claims(spark):
    addresses = spark.createDataFrame([(1, 1), (2, 1)], "member_id bigint, zip_id int")
    zips = spark.createDataFrame([(1, 5)], "zip_id int, primary_county_id int")
    tiers = spark.createDataFrame([(5, 2, 10.0)], "county_id int, risk_tier int, diabetes double")
    claims = spark.createDataFrame([(1, 2025), (1, 2025), (1, 2025), (2, 2024)],
                                   "member_id bigint, service_year smallint")
    row = rep.tier_exposure(addresses, zips, tiers, claims).first()
    assert (row["members"], row["claims_2025"], row["avg_diabetes"]) == (2, 3, 10.0)
    tiers2 = spark.createDataFrame([(5, 2, 10.0), (6, 2, 14.0)],
                                   "county_id int, risk_tier int, diabetes double")
    zips2 = spark.createDataFrame([(1, 5), (2, 6)], "zip_id int, primary_county_id int")
    addr2 = spark.createDataFrame([(1, 1), (2, 2)], "member_id bigint, zip_id int")
    row2 = rep.tier_exposure(addr2, zips2, tiers2, claims).first()
    assert (row2["members"], row2["claims_2025"], row2["avg_diabetes"]) == (2, 3, 11.0)


def test_rider_flag_never_touches_price(spark):
    resolved = spark.createDataFrame([(1, 4), (2, None), (3, 2)],
                                     "application_id bigint, risk_tier int")
    flags = {r["application_id"]: r["rider_advised"] for r in qt.rider_advisory(resolved).collect()}
    assert flags == {1: True, 2: False, 3: False}
    assert "risk_tier" not in qt.rate_applications.__code__.co_varnames


def test_plan_listing_orders_by_name(spark):
    plans = spark.createDataFrame([(2, "Zeta"), (1, "Alpha")], "plan_id int, plan_name string")
    assert [r["plan_id"] for r in qt.list_plans(plans).collect()] == [1, 2]


def test_equal_values_score_zero_and_no_variance_has_no_r2(spark):
    from tractwise.plans import features
    means = spark.createDataFrame([("a", 0.1 + 0.2), ("b", 0.3)], "county string, x double")
    assert [r["x"] for r in features.standardize(means, ["x"]).collect()] == [0.0, 0.0]
    for rows in ([(2.0, 1.0)], [(0.1, 1.0), (0.1, 2.0), (0.1, 3.0)]):
        found = features.scoring_metrics(spark.createDataFrame(rows, "actual double, predicted double")).first()
        assert found["r2"] is None and found["mae"] > 0


def test_csv_export_keeps_blanks(spark, tmp_path):
    from tractwise.plans import pipeline
    tiers = spark.createDataFrame([("36001", " Pad County ", 1)], "county_fips string, county_name string, risk_tier int")
    pipeline.export_csv(tiers, str(tmp_path / "tiers"))
    text = "".join(p.read_text() for p in (tmp_path / "tiers").glob("*.csv"))
    assert " Pad County " in text


def test_a_replaced_file_is_read_anew_in_one_session(spark, small_dir, tmp_path):
    from tractwise import jobs
    for name in ("patient_extract", "county_geo"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = jobs.load_members(spark, str(tmp_path)).count()
    half = spark.read.parquet(f"{small_dir}/patient_extract.parquet").orderBy("synthea_id").limit(before // 2).toPandas()
    spark.createDataFrame(half, spark.read.parquet(f"{small_dir}/patient_extract.parquet").schema).write.mode(
        "overwrite").parquet(str(tmp_path / "patient_extract.parquet"))
    assert jobs.load_members(spark, str(tmp_path)).count() < before
