import hashlib
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tractwise import jobs
from tractwise.plans import pipeline as pipe
from tractwise.sources.store import TableStore


def _store(spark, name):
    return TableStore(spark, f"{spark.conf.get('spark.checkpoint.dir')}/{name}-{uuid.uuid4().hex[:8]}")


def test_claims_by_year_round_trip_and_pruning(spark, small_dir, capsys):
    load = jobs._Load(spark, small_dir)
    store = _store(spark, "years")
    per_year = pipe.write_claims_by_year(store, load.claim, load.claim_diagnosis).collect()
    back = pipe.read_table(store, "claim")
    assert dict(back.dtypes)["service_year"] == "smallint"
    cols = [c for c in back.columns if c != "created_at"]
    assert rows_of_spark(back.select(*cols)) == rows_of_spark(load.claim.select(*cols))
    assert sum(r["claims"] for r in per_year) == load.claim.count()
    one_year = back.where(F.col("service_year") == 2025)
    capsys.readouterr()
    one_year.explain("formatted")
    plan = capsys.readouterr().out
    pruning = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert pruning and "service_year" in pruning[0] and "2025" in pruning[0]


def test_indicators_clustered_by_county(spark, small_dir):
    store = _store(spark, "clustered")
    indicators = jobs.rebuild_indicators(spark, small_dir)
    back = pipe.write_clustered(store, indicators, rows_per_file=300)
    assert rows_of_spark(back) == rows_of_spark(indicators)
    per_file = (back.withColumn("f", F.input_file_name()).groupBy("f")
                .agg(F.min("county_id").alias("lo"), F.max("county_id").alias("hi"))
                .orderBy("lo").collect())
    assert len(per_file) > 1
    for a, b in zip(per_file, per_file[1:]):
        assert a["hi"] < b["lo"]
    for f in per_file:
        rows = spark.read.parquet(f["f"]).select(
            "county_id", "indicator_code", "measure_year").collect()
        assert [tuple(r) for r in rows] == sorted(tuple(r) for r in rows)


def test_csv_export_keeps_text_and_quotes(spark, tmp_path):
    tiers = spark.createDataFrame(
        [("01001", "Comma, County", 1, 9.5, None), ('36005', 'Quote "Q" County', 4, 12.345, 1.0)],
        "county_fips string, county_name string, risk_tier int, diabetes double, obesity double")
    path = str(tmp_path / "tiers")
    pipe.export_csv(tiers, path)
    text = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).read()
    assert text.splitlines()[0] == "county_fips,county_name,risk_tier,diabetes,obesity"
    assert '01001,"Comma, County",1,9.50,' in text
    back = {r["county_fips"]: r for r in pipe.read_csv_text(spark, path, tiers.columns).collect()}
    assert back["36005"]["county_name"] == 'Quote "Q" County'
    assert back["01001"]["obesity"] is None and back["36005"]["diabetes"] == "12.35"


def test_sketches_within_error_bounds(spark, medium_dir):
    patients = spark.read.parquet(f"{medium_dir}/patient_extract.parquet")
    exact = {r["county_fips"]: r["n"] for r in patients.groupBy("county_fips").agg(
        F.count_distinct("synthea_id").alias("n")).collect()}
    for r in jobs.approx_distinct_patients_by_county(spark, medium_dir).collect():
        e = exact[r["county_fips"]]
        assert abs(r["patients_approx"] - e) <= (2 if e < 40 else 0.05 * e)
    claims = spark.read.parquet(f"{medium_dir}/claim_extract.parquet").where(
        F.col("billed_amount").isNotNull())
    values = {}
    for r in claims.select("service_year", "billed_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_claim_amount_quantiles(spark, medium_dir).collect():
        vals = sorted(values[r["service_year"]])
        n = len(vals)
        assert r["rows"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            below = sum(1 for v in vals if v < r[col])
            assert abs(below - q * n) <= 0.01 * n + 1
