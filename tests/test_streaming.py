import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tractwise import jobs
from tractwise.plans import features as feat
from tractwise.plans import models as mdl
from tractwise.plans import pipeline as pipe
from tractwise.schemas import EXTRACT_SCHEMAS
from tractwise.sources.store import TableStore
from tractwise.sources.tables import Tables
from tractwise.streaming import loads


def _work(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/stream-{uuid.uuid4().hex[:10]}"


def _land(df, folder, chunk_col, chunks):
    """Write df as separate files, one per chunk, in the order of chunk_col values."""
    for i, value in enumerate(chunks):
        part = df.where(chunk_col == value)
        part.coalesce(1).write.parquet(f"{folder}/arrival={i:03d}")


@pytest.mark.slow
def test_claim_stream_equals_batch_load(spark, small_dir):
    t = Tables(spark, small_dir)
    work = _work(spark)
    # Later arrivals hold the lower ids, so late winners must replace earlier candidates.
    bucket = F.pmod(F.xxhash64("synthea_claim_id"), F.lit(3))
    _land(t.claim_extract, f"{work}/landing", bucket, [2, 1, 0])
    load = jobs._Load(spark, small_dir)
    store = TableStore(spark, f"{work}/store")
    stream = (spark.readStream.schema(EXTRACT_SCHEMAS["claim_extract"])
              .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
              .parquet(f"{work}/landing"))
    q = loads.start_claim_stream(stream, store, load.member, load.contract, t.provider_extract,
                                 load.provider, f"{work}/checkpoint")
    q.awaitTermination()
    got = loads.stream_claims(store)
    want = jobs.load_claims(spark, small_dir).select(
        "claim_number", "service_year", "member_id", "provider_id", "claim_date",
        "billed_amount")
    assert rows_of_spark(got) == rows_of_spark(want)
    # A restart on the same checkpoint finds nothing new and changes nothing.
    q2 = loads.start_claim_stream(stream, store, load.member, load.contract, t.provider_extract,
                                  load.provider, f"{work}/checkpoint")
    q2.awaitTermination()
    assert rows_of_spark(loads.stream_claims(TableStore(spark, f"{work}/store"))) == \
        rows_of_spark(want)
    loads.compact_claim_candidates(store)
    compacted = TableStore(spark, f"{work}/store")
    assert rows_of_spark(loads.stream_claims(compacted)) == rows_of_spark(want)
    assert compacted.read("claim_candidate", loads.CANDIDATE_SCHEMA).count() == want.count()


@pytest.mark.slow
def test_application_stream_matches_bulk_outcomes(spark, small_dir):
    t = Tables(spark, small_dir)
    work = _work(spark)
    apps = t.application_intake
    month = F.month("submitted_at")
    _land(apps, f"{work}/landing", month, [1, 2, 3, 4, 5, 6])
    store = TableStore(spark, f"{work}/store")
    pipe.load_warehouse(spark, t, store)
    top_member = pipe.read_table(store, "member").agg(F.max("member_id")).first()[0]
    means = feat.county_means(feat.tract_features(t.svi_tract, t.places_tract))
    tiers = mdl.county_risk_tiers(means, t.county_geo, restarts=2).cache()
    stream = (spark.readStream.schema(EXTRACT_SCHEMAS["application_intake"])
              .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
              .parquet(f"{work}/landing"))
    as_of = dt.date(2026, 7, 1)
    loads.start_application_stream(stream, store, tiers, t.county_geo, as_of,
                                   f"{work}/checkpoint").awaitTermination()
    got = loads.stream_quote_outcomes(spark, TableStore(spark, f"{work}/store"), apps, as_of)
    bulk_store = TableStore(spark, f"{work}/bulk")
    pipe.load_warehouse(spark, t, bulk_store)
    want, _ = pipe.issue_policies(spark, bulk_store, apps, tiers, t.county_geo, as_of)
    cols = ["application_id", "outcome", "age", "monthly_premium"]
    assert rows_of_spark(got.select(*cols)) == rows_of_spark(want.select(*cols))
    numbers = [r["contract_number"] for r in got.where(F.col("outcome") == "ISSUED").collect()]
    assert len(numbers) == len(set(numbers))
    assert min(int(n[4:]) for n in numbers) > top_member
