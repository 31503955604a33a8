"""Delivered files and later deliveries: CSV reading, column profiles, loads into a used warehouse, stored models."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tractwise import jobs
from tractwise.functions.numeric import coerce_number
from tractwise.operators.quality import profile_columns
from tractwise.plans import models as mdl
from tractwise.plans import pipeline as pipe
from tractwise.schemas import APPROVED_PREDICTORS, MISSING_TOKENS, _schema
from tractwise.sources.store import TableStore
from tractwise.sources.tables import Tables, read_typed_csv

SMALL_FOREST = mdl.ForestSettings(trees=3, max_depth=4)


def _store(spark, name):
    return TableStore(spark, f"{spark.conf.get('spark.checkpoint.dir')}/{name}-{uuid.uuid4().hex[:10]}")


def test_csv_keeps_quotes_breaks_and_blanks(spark, tmp_path):
    texts = ['plain', '"a ""b"", c"', '"two\nlines"', '"two\r\nlines"', ' 007 ', '"comma, ""quote"" \n"', '', '""', *MISSING_TOKENS]
    want = ['plain', 'a "b", c', 'two\nlines', 'two\r\nlines', ' 007 ', 'comma, "quote" \n'] + [None] * (2 + len(MISSING_TOKENS))
    path = tmp_path / "delivery.csv"
    path.write_text("n,extra,name,id\n" + "".join(f"{k}.0,x,{t},0{k}\n" for k, t in enumerate(texts)), newline="")
    rows = read_typed_csv(spark, str(path), _schema("id string, name string, n int, absent double")).collect()
    assert [tuple(r) for r in sorted(rows, key=lambda r: r["n"])] == [(f"0{k}", w, k, None) for k, w in enumerate(want)]


@pytest.mark.parametrize("kind,values", [
    ("double", {"1.5": 1.5, " -2e3 ": -2000.0, ".5": 0.5, "1d": None, "0x10": None, "Infinity": None, "NaN": None, "1,5": None, None: None}),
    ("int", {"12": 12, "12.0": 12, "12.5": None, "3000000000": None, "x": None, "": None}),
    ("decimal(5,2)", {"1.005": 1.01, "123456": None})])
def test_numbers_are_read_leniently(spark, kind, values):
    df = spark.createDataFrame([(k,) for k in values], "v string").coalesce(1)
    found = [r[0] for r in df.select(coerce_number(F.col("v"), kind)).collect()]
    assert [None if v is None else float(v) for v in found] == list(values.values())


def test_profile_of_every_column(spark):
    df = spark.createDataFrame([("aé", 1, 0.0), ("aé", 3, -0.0), (None, None, float("nan")), ("", 3, 2.5)], "t string, n int, x double")
    found = {r["column_name"]: tuple(r)[1:] for r in profile_columns(df).collect()}
    assert found == {"t": (4, 3, 2, 4, None, None), "n": (4, 3, 2, None, 1.0, 3.0), "x": (4, 3, 2, None, 0.0, 2.5)}
    assert profile_columns(df.limit(0)).count() == 0


def test_later_delivery_adds_only_what_is_new(spark, small_dir):
    store, first, patients, nothing = _store(spark, "used"), *(Tables(spark, small_dir) for _ in range(3))
    first.patient_extract = first.patient_extract.where("dob < '1980-01-01'")
    before = dict(pipe.load_delivery(spark, first, store).collect())
    tables = {name: rows_of_spark(pipe.read_table(store, name)) for name in pipe.LOAD_ORDER}
    # The second delivery brings the other patients alone: what was waiting for them loads now.
    for name in pipe.WAITING:
        setattr(patients, name, getattr(patients, name).limit(0))
    after = dict(pipe.load_delivery(spark, patients, store).collect())
    assert after == {r["table_name"]: r["rows_loaded"] for r in jobs.load_warehouse(spark, small_dir).collect()}
    assert after["claim"] > before["claim"] and after["claim_diagnosis"] > before["claim_diagnosis"]
    for name, rows in tables.items():
        assert set(map(str, rows)) <= set(map(str, rows_of_spark(pipe.read_table(store, name)))), name
    assert dict(pipe.load_delivery(spark, nothing, store).collect()) == after
    claims = pipe.read_table(store, "claim")
    assert claims.select("claim_id").distinct().count() == after["claim"]
    assert claims.join(pipe.read_table(store, "contract"), "contract_id", "left_anti").count() == 0


def test_refresh_publishes_a_forest_that_fills_gaps(spark, small_dir):
    t, store = Tables(spark, small_dir), _store(spark, "forest")
    assert pipe.read_forest(store) is None
    pipe.refresh_county_risk(spark, t, store, jobs.source_paths(small_dir), forest=SMALL_FOREST)
    report = store.read(pipe.FOREST_REPORT, pipe.MODEL_REPORT_SCHEMA).first()
    assert report["train_rows"] > report["test_rows"] > 0 and report["mae"] > 0
    forest = pipe.read_forest(TableStore(spark, store.root))
    assert len(forest.trees) == SMALL_FOREST.trees
    # Without any published value of some tracts, each of them is estimated or lacks a predictor.
    hidden = t.places_tract.where("cast(tract_fips as bigint) % 3 > 0")
    rows = mdl.fill_prevalence_gaps(t.svi_tract, hidden, forest).collect()
    assert len(rows) == len({r["tract_fips"] for r in rows}) == t.svi_tract.select("tract_fips").distinct().count()
    complete = {r["tract_fips"] for r in jobs.clean_svi_values(spark, small_dir).dropna(subset=APPROVED_PREDICTORS).collect()}
    values = [r["diabetes"] for r in jobs.pivot_tract_measures(spark, small_dir).collect() if r["diabetes"] is not None]
    assert {r["origin"] for r in rows} >= {"published", "estimated"}
    for r in rows:
        assert r["origin"] == ("published" if r["published"] is not None else "estimated" if r["tract_fips"] in complete else "none")
        assert (r["estimated"] is not None) == (r["origin"] == "estimated")
        assert r["estimated"] is None or min(values) <= r["estimated"] <= max(values)


def test_replaced_file_is_read_anew_after_clustering(spark, tmp_path):
    path = str(tmp_path / "means")
    make = lambda n: spark.range(n).select(F.format_string("%05d", "id").alias("county_fips"), *[(F.col("id") * (k + 1) % 7).cast("double").alias(c)
                                           for k, c in enumerate(APPROVED_PREDICTORS)])
    make(30).write.parquet(path)
    mdl.county_clusters(spark.read.parquet(path), restarts=1).count()
    make(9).write.mode("overwrite").parquet(path)
    assert spark.read.parquet(path).count() == 9
    assert mdl.county_clusters(spark.read.parquet(path), restarts=1).count() == 9


def test_invalid_applications_are_kept_once(spark, small_dir):
    store, t = _store(spark, "applications"), Tables(spark, small_dir)
    plans = spark.createDataFrame([(1,)], "plan_id int")
    for _ in range(2):
        validated = pipe.validate_applications(store, t.application_intake, plans, jobs.QUOTE_AS_OF)
    kept = store.read("quarantine", pipe.QUARANTINE_SCHEMA)
    invalid = {(str(r["application_id"]), r["reason"]) for r in validated.where(~F.col("is_valid")).collect()}
    assert sorted((r["record_id"], r["reason"]) for r in kept.collect()) == sorted(invalid) and invalid
