"""Approximate aggregates for monitoring very large extracts in one cheap pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation for distinct patients per county.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error is about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_by_county(patients: DataFrame) -> DataFrame:
    """Estimated distinct patient ids per county code (NULL is its own group).

    HyperLogLog++ sketches are merged map-side, so a county holding most patients costs no
    more than any other; repeated rows never add to the estimate.
    """
    return patients.groupBy("county_fips").agg(
        F.approx_count_distinct("synthea_id", rsd=DISTINCT_RSD).cast("bigint")
        .alias("patients_approx"))


def approx_claim_amount_quantiles(claims: DataFrame) -> DataFrame:
    """Exact row count and approximate median, 90th and 99th percentile of billed amounts per
    service year (NULL year is its own group); repeated rows count."""
    rows = claims.where(F.col("billed_amount").isNotNull())
    q = F.percentile_approx("billed_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("service_year").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("service_year", "rows",
                      F.col("q")[0].cast("decimal(14,2)").alias("p50"),
                      F.col("q")[1].cast("decimal(14,2)").alias("p90"),
                      F.col("q")[2].cast("decimal(14,2)").alias("p99"))
