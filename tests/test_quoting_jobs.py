import datetime as dt
import uuid

from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tractwise import jobs
from tractwise.plans import features as feat
from tractwise.plans import models as mdl
from tractwise.plans import pipeline as pipe
from tractwise.plans import quoting as qt
from tractwise.sources.store import TableStore
from tractwise.sources.tables import Tables


def test_resolution_follows_zip_county_and_tier(spark, small_dir):
    t = Tables(spark, small_dir)
    resolved = jobs.resolve_application_county(spark, small_dir)
    valid = jobs.validate_applications(spark, small_dir).where("is_valid")
    assert resolved.count() == valid.count()
    zips = {r["zip5"]: (r["zip_id"], r["primary_county_id"])
            for r in jobs.load_zip_codes(spark, small_dir).collect()}
    apps = {r["application_id"]: r["zip5"] for r in t.application_intake.collect()}
    for r in resolved.collect():
        z = zips.get(apps[r["application_id"]])
        assert (r["zip_id"], r["county_id"]) == (z if z else (None, None))
    flags = jobs.rider_advisory(spark, small_dir).collect()
    assert all(r["rider_advised"] == (r["risk_tier"] is not None and r["risk_tier"] >= 3)
               for r in flags)


def test_each_issued_policy_writes_one_row_per_table(spark, small_dir):
    t = Tables(spark, small_dir)
    store = TableStore(spark, f"{spark.conf.get('spark.checkpoint.dir')}/q-{uuid.uuid4().hex[:8]}")
    pipe.load_warehouse(spark, t, store)
    before = {n: pipe.read_table(store, n).count()
              for n in ["member", "member_address", "contract", "contract_party",
                        "contract_premium"]}
    means = feat.county_means(feat.tract_features(t.svi_tract, t.places_tract))
    tiers = mdl.county_risk_tiers(means, t.county_geo, restarts=2)
    outcomes, policies = pipe.issue_policies(spark, store, t.application_intake, tiers,
                                             t.county_geo, dt.date(2026, 7, 1))
    pol = policies.collect()
    issued = len(pol)
    with_address = sum(1 for p in pol if p["address_written"])
    after = {n: pipe.read_table(store, n).count() for n in before}
    assert after["member"] - before["member"] == issued
    assert after["contract"] - before["contract"] == issued
    assert after["contract_party"] - before["contract_party"] == issued
    assert after["contract_premium"] - before["contract_premium"] == issued
    assert after["member_address"] - before["member_address"] == with_address
    assert all(p["annual_premium"] == p["monthly_premium"] * 12 for p in pol)
    ids = sorted(p["member_id"] for p in pol)
    assert ids == list(range(before["member"] + 1, before["member"] + issued + 1))
    assert outcomes.where(F.col("outcome") == "ISSUED").count() == issued


def test_staging_nulls_sentinels_and_is_repeatable(spark, small_dir):
    t = Tables(spark, small_dir)
    store = TableStore(spark, f"{spark.conf.get('spark.checkpoint.dir')}/s-{uuid.uuid4().hex[:8]}")
    report = {r["source_key"]: r for r in
              pipe.restage_sources(store, jobs.source_paths(small_dir)).collect()}
    raw = t.svi_tract.collect()
    brute = 0
    for r in raw:
        brute += r["rpl_themes"] is not None and float(r["rpl_themes"]) == -999
        for c in mdl.ALL_PREDICTORS:
            v = r[c]
            brute += v is not None and (v != v or v == -999)
    assert report["SVI"]["suppressed_values"] == brute
    assert report["SVI"]["rows_staged"] == len(raw)
    first = rows_of_spark(pipe.read_staged(store, "SVI"))
    pipe.restage_sources(store, {"SVI": jobs.source_paths(small_dir)["SVI"]})
    assert rows_of_spark(pipe.read_staged(store, "SVI")) == first
    assert rows_of_spark(pipe.read_staged(store, "PLACES")) == rows_of_spark(t.places_tract)


def test_validation_keeps_one_row_per_application(spark, small_dir):
    t = Tables(spark, small_dir)
    v = qt.validate_applications(t.application_intake,
                                 spark.createDataFrame([(1,)], "plan_id int"),
                                 dt.date(2026, 7, 1))
    assert v.count() == t.application_intake.select("application_id").distinct().count()
