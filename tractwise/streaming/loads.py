"""Structured Streaming versions of the claim load and of bulk quoting.

Both use ``foreachBatch`` with the store's commit tags keyed by the stream and micro-batch epoch, so a
batch replayed after a restart (same epoch, same checkpoint) is written once.  Whatever the batch
boundaries, the final tables equal the batch jobs over all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractwise.operators.dedupe import least_row
from tractwise.plans import pipeline as pipe
from tractwise.plans import quoting as qt
from tractwise.plans import warehouse as wh
from tractwise.schemas import _schema
from tractwise.sources.intermediate import stored
from tractwise.sources.store import TableStore

CANDIDATE_COLUMNS = wh.CLAIM_COLUMNS + ["claim_number", "member_id", "contract_id", "provider_id"]
CANDIDATE_SCHEMA = _schema(
    "synthea_claim_id string, synthea_patient_id string, synthea_provider_id string, "
    "claim_date date, status string, billed_amount decimal(14,2), allowed_amount decimal(14,2), "
    "paid_amount decimal(14,2), claim_number string, member_id bigint, contract_id bigint, "
    "provider_id bigint, service_year smallint")


def stream_id(batch: DataFrame) -> str:
    """Id of the stream that runs this micro-batch.

    Spark keeps it in the checkpoint, so it survives restarts, and a stream with another
    checkpoint has another id and never passes for a replay of this one."""
    found = batch.sparkSession._jsparkSession.sparkContext().getLocalProperty("sql.streaming.queryId")
    if not found:
        raise RuntimeError("a micro-batch has to run inside its stream")
    return found


def start_claim_stream(claims: DataFrame, store: TableStore, members: DataFrame,
                       contracts: DataFrame, provider_extract: DataFrame, providers: DataFrame,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load claims as extract rows arrive.

    Each micro-batch quarantines invalid rows, keeps eligible rows, reduces them to the best
    row per (claim number, year) and appends those candidates partitioned by service year.
    The claim table (:func:`stream_claims`) takes the best candidate per key over all batches,
    so a lower claim id arriving late still wins.
    """
    links = stored(wh.provider_links(provider_extract, providers), "provider-links")
    patients = stored(wh.known_patients(members, contracts), "known-patients")

    def per_batch(batch: DataFrame, epoch: int) -> None:
        tag = f"claims:{stream_id(batch)}:{epoch}"
        if store.has_tag(tag):
            return
        classified = stored(wh.classify_claims(batch, patients), "classified")
        quarantine = pipe.rejections(classified.select(*batch.columns, "reason", "reason_column"),
                                     "claim_extract", "synthea_claim_id")
        winners = wh.claim_winners(classified.where(F.col("fate") == "eligible"))
        candidates = winners.join(links, "synthea_provider_id", "left").select(
            *[f.name for f in CANDIDATE_SCHEMA.fields])
        store.write_batch({"claim_candidate": candidates, "quarantine": quarantine}, "append",
                          partition_by={"claim_candidate": ["service_year"]}, tag=tag)

    writer = claims.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_claims(store: TableStore) -> DataFrame:
    """The claim table as loaded by the stream: the least candidate per (number, year)."""
    cand = store.read("claim_candidate", CANDIDATE_SCHEMA)
    payload = [c for c in CANDIDATE_COLUMNS if c not in ("claim_number", "service_year")]
    best = least_row(cand, ["claim_number", "service_year"], payload)
    return best.select("claim_number", F.col("service_year").cast("smallint"), "member_id",
                       "provider_id", "claim_date", "billed_amount")


def compact_claim_candidates(store: TableStore) -> None:
    """Replace the accumulated candidates with the current winner per (number, year).

    Reads of the stream's claim table aggregate over all candidate batches; compacting from
    time to time keeps that work proportional to the claims rather than to the batches seen.
    The claim table read before and after is the same.
    """
    cand = store.read("claim_candidate", CANDIDATE_SCHEMA)
    payload = [c for c in CANDIDATE_COLUMNS if c not in ("claim_number", "service_year")]
    best = least_row(cand, ["claim_number", "service_year"], payload)
    store.write_batch({"claim_candidate": best.select(*[f.name for f in CANDIDATE_SCHEMA.fields])},
                      "replace", partition_by={"claim_candidate": ["service_year"]})


def start_application_stream(applications: DataFrame, store: TableStore, tiers: DataFrame,
                             county: DataFrame, as_of: dt.date, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Quote and issue applications as they arrive; each micro-batch is one issuing batch,
    and an application already issued is skipped."""
    spark = applications.sparkSession

    def per_batch(batch: DataFrame, epoch: int) -> None:
        pipe.issue_policies(spark, store, batch, tiers, county, as_of, tag=f"apps:{stream_id(batch)}:{epoch}")

    writer = (applications.writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_quote_outcomes(spark: SparkSession, store: TableStore, applications: DataFrame,
                          as_of: dt.date) -> DataFrame:
    """Outcome per application once all have arrived: validation and rating are pure, and the
    contract numbers come from what the stream issued."""
    plans = pipe.read_table(store, "product_plan")
    validated = qt.validate_applications(applications, plans, as_of)
    rated = qt.rate_applications(validated.where(F.col("is_valid")), as_of)
    issued = store.read("issued_application", pipe.ISSUED_SCHEMA)
    return qt.quote_outcomes(validated, rated, issued)
