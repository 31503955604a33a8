import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tractwise import jobs
from tractwise.plans import models as mdl
from tractwise.plans import features as feat
from tractwise.plans import pipeline as pipe
from tractwise.sources.store import TableStore
from tractwise.sources.tables import Tables

STAMPED = {"created_at", "asserted_at"}


def _store(spark, name):
    root = spark.conf.get("spark.checkpoint.dir")
    return TableStore(spark, f"{root}/{name}-{uuid.uuid4().hex[:10]}")


def _snapshot(store):
    out = {}
    for table in pipe.LOAD_ORDER:
        df = pipe.read_table(store, table)
        out[table] = rows_of_spark(df.drop(*[c for c in df.columns if c in STAMPED]))
    return out


def test_load_is_repeatable_restartable_and_keys_resolve(spark, small_dir):
    t = Tables(spark, small_dir)
    whole = _store(spark, "whole")
    first = dict(pipe.load_warehouse(spark, t, whole).collect())
    again = dict(pipe.load_warehouse(spark, t, whole).collect())
    assert first == again
    quarantined = whole.read("quarantine", pipe.QUARANTINE_SCHEMA).count()
    pipe.load_warehouse(spark, t, whole)
    assert whole.read("quarantine", pipe.QUARANTINE_SCHEMA).count() == quarantined > 0
    assert first["claim"] == jobs.load_claims(spark, small_dir).count()
    staged = _store(spark, "staged")
    pipe.load_warehouse(spark, t, staged, until="contract")
    pipe.load_warehouse(spark, t, staged)
    assert _snapshot(staged) == _snapshot(whole)
    claim = pipe.read_table(whole, "claim")
    member = pipe.read_table(whole, "member")
    contract = pipe.read_table(whole, "contract")
    assert claim.join(member, "member_id", "left_anti").count() == 0
    assert claim.join(contract, "contract_id", "left_anti").count() == 0
    dx = pipe.read_table(whole, "claim_diagnosis")
    assert dx.join(claim, ["claim_id", "service_year"], "left_anti").count() == 0


def test_uncommitted_batch_stays_invisible(spark):
    store = _store(spark, "partial")
    df = spark.createDataFrame([(1,)], "x int")
    store.write("t", df, 1)  # written but never committed
    assert store.read("t", df.schema).count() == 0
    store.write_batch({"t": df})
    assert store.read("t", df.schema).count() == 1


def test_refresh_then_unchanged_rerun(spark, small_dir):
    t = Tables(spark, small_dir)
    store = _store(spark, "refresh")
    paths = jobs.source_paths(small_dir)
    first = {r["source_key"]: r for r in pipe.refresh_county_risk(spark, t, store, paths).collect()}
    assert {r["status"] for r in first.values()} == {"new"}
    assert {r["run_status"] for r in first.values()} == {"SUCCESS"}
    profile = store.read("county_risk_profile", jobs.county_risk_profile(spark, small_dir).schema)
    assert rows_of_spark(profile) == rows_of_spark(jobs.county_risk_profile(spark, small_dir))
    second = pipe.refresh_county_risk(spark, t, store, paths).collect()
    assert {(r["status"], r["rows_staged"], r["run_status"]) for r in second} == {
        ("unchanged", 0, "NO_CHANGE")}


def test_missing_source_is_skipped(spark, small_dir):
    t = Tables(spark, small_dir)
    paths = dict(jobs.source_paths(small_dir))
    paths["AQI"] = os.path.join(small_dir, "not_delivered.parquet")
    rows = {r["source_key"]: r for r in
            pipe.refresh_county_risk(spark, t, _store(spark, "missing"), paths).collect()}
    assert rows["AQI"]["status"] == "missing" and rows["AQI"]["rows_staged"] == 0


def test_issue_is_replay_safe(spark, small_dir):
    t = Tables(spark, small_dir)
    store = _store(spark, "issue")
    pipe.load_warehouse(spark, t, store)
    means = feat.county_means(feat.tract_features(t.svi_tract, t.places_tract))
    tiers = mdl.county_risk_tiers(means, t.county_geo, restarts=2)
    as_of = dt.date(2026, 7, 1)
    out1, pol1 = pipe.issue_policies(spark, store, t.application_intake, tiers, t.county_geo, as_of)
    first = rows_of_spark(out1)
    issued = pol1.count()
    members = pipe.read_table(store, "member").count()
    out2, pol2 = pipe.issue_policies(spark, store, t.application_intake, tiers, t.county_geo, as_of)
    assert pol2.count() == 0
    assert pipe.read_table(store, "member").count() == members
    assert rows_of_spark(out2) == first
    assert pipe.read_table(store, "contract_party").where(
        F.col("contract_id").isNotNull()).count() >= issued
    statuses = {r[1] for r in first}
    assert statuses <= {"ISSUED", "REFERRED", "REJECTED"}


def test_forced_refresh_restages_all_present_sources(spark, small_dir):
    t = Tables(spark, small_dir)
    store = _store(spark, "forced")
    paths = jobs.source_paths(small_dir)
    pipe.refresh_county_risk(spark, t, store, paths).collect()
    forced = pipe.refresh_county_risk(spark, t, store, paths, force=True).collect()
    assert {r["run_status"] for r in forced} == {"SUCCESS"}
    assert all(r["status"] == "unchanged" and r["rows_staged"] > 0 for r in forced)


def test_failed_republish_keeps_old_profile(spark, small_dir):
    store = _store(spark, "republish")
    profile = jobs.county_risk_profile(spark, small_dir)
    pipe.publish_profile(store, profile)
    broken = profile.withColumn("county_fips", F.raise_error(F.lit("refresh failed")))
    try:
        pipe.publish_profile(store, broken)
    except Exception:
        pass
    reader = TableStore(spark, store.root)
    assert rows_of_spark(reader.read("county_risk_profile", profile.schema)) == \
        rows_of_spark(profile)


def test_batch_failing_midway_exposes_no_table(spark):
    store = _store(spark, "allornothing")
    ok = spark.createDataFrame([(1,)], "x int")
    failing = ok.withColumn("x", F.raise_error(F.lit("write failed")).cast("int"))
    try:
        store.write_batch({"member": ok, "contract": failing})
    except Exception:
        pass
    reader = TableStore(spark, store.root)
    assert reader.read("member", ok.schema).count() == 0
    assert reader.read("contract", ok.schema).count() == 0


def test_refresh_stages_the_csv_file_it_hashed(spark, small_dir, tmp_path):
    t, store = Tables(spark, small_dir), _store(spark, "csv")
    path = str(tmp_path / "aqi.csv")
    t.aqi_county.limit(5).toPandas().to_csv(path, index=False)
    paths = jobs.source_paths(small_dir) | {"AQI": path}
    first = {r["source_key"]: r["rows_staged"] for r in pipe.refresh_county_risk(spark, t, store, paths).collect()}
    assert first["AQI"] == 5 == pipe.read_staged(store, "AQI").count()
    counts = store.read("indicator_source_rows", spark.createDataFrame([], "source_id int, rows bigint").schema)
    assert {r["source_id"] for r in counts.collect()} <= {3, 5, 7} and counts.count() == 3
