"""Risk-tier reports over the tier table, county means and the book of business."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.numeric import round_half_even, rounded_quotient, weighted_parts
from tractwise.plans import warehouse_sql as W

AMOUNTS = {"billed": "billed_amount", "allowed": "allowed_amount", "paid": "paid_amount"}


def tier_profile(tiers: DataFrame, means: DataFrame) -> DataFrame:
    """Per tier: counties and mean diabetes, obesity, blood pressure, poverty and uninsured."""
    m = means.select("county_fips", "diabetes", "obesity", "bphigh", "ep_pov150", "ep_uninsur")
    j = tiers.select("county_fips", "risk_tier").join(m, "county_fips")
    agg = j.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("counties"),
        *[F.avg(c).alias(f"m_{c}") for c in ["diabetes", "obesity", "bphigh", "ep_pov150",
                                                "ep_uninsur"]])
    return agg.select(
        "risk_tier", "counties",
        round_half_even(F.col("m_diabetes"), 2).alias("mean_diabetes"),
        round_half_even(F.col("m_obesity"), 2).alias("mean_obesity"),
        round_half_even(F.col("m_bphigh"), 2).alias("mean_bphigh"),
        round_half_even(F.col("m_ep_pov150"), 2).alias("mean_pov150"),
        round_half_even(F.col("m_ep_uninsur"), 2).alias("mean_uninsur"))


def top_tier_counties(tiers: DataFrame, means: DataFrame, tier: int = 4) -> DataFrame:
    """Counties of one tier, worst published diabetes first, with their poverty rate."""
    top = tiers.where(F.col("risk_tier") == tier).select("county_fips", "county_name", "diabetes")
    j = top.join(means.select("county_fips", "ep_pov150"), "county_fips")
    # The tier holds at most the number of counties, so one ordered window is bounded.
    w = Window.orderBy(F.col("diabetes").desc_nulls_last(), F.col("county_fips").asc())
    return j.select("county_fips", "county_name", "diabetes",
                    round_half_even(F.col("ep_pov150"), 2).alias("ep_pov150"),
                    F.row_number().over(w).cast("int").alias("position"))


def tier_summary(tiers: DataFrame) -> DataFrame:
    """Per tier, ascending: counties and mean published diabetes (half away from zero)."""
    return (tiers.groupBy("risk_tier")
            .agg(F.count(F.lit(1)).alias("counties"),
                 F.round(F.avg("diabetes"), 2).alias("avg_diabetes"))
            .orderBy("risk_tier"))


def tier_exposure(addresses: DataFrame, zips: DataFrame, county_tiers: DataFrame,
                  claims: DataFrame, year: int = 2025) -> DataFrame:
    """Per tier: distinct members, claims of ``year`` and claim-weighted mean diabetes.

    Every address row counts.  Claims are counted per member first, so an address row with k
    claims weighs k (at least 1) without materializing the address-by-claim fan-out.
    """
    per_member = (claims.where(F.col("service_year") == year)
                  .groupBy("member_id").agg(F.count(F.lit(1)).alias("claims")))
    tiers = county_tiers.select(F.col("county_id").alias("primary_county_id"), "risk_tier",
                                "diabetes")
    rows = (addresses.select("member_id", "zip_id")
            .join(zips.select("zip_id", "primary_county_id"), "zip_id")
            .join(F.broadcast(tiers), "primary_county_id")
            .join(per_member, "member_id", "left"))
    weight = F.greatest(F.coalesce(F.col("claims"), F.lit(0)), F.lit(1))
    agg = rows.groupBy("risk_tier").agg(
        F.count_distinct("member_id").alias("members"),
        F.coalesce(F.sum("claims"), F.lit(0)).cast("bigint").alias("claims_2025"),
        F.sum(F.when(F.col("diabetes").isNotNull(), F.col("diabetes") * weight)).alias("_num"),
        F.sum(F.when(F.col("diabetes").isNotNull(), weight)).alias("_den"))
    return agg.select("risk_tier", "members", "claims_2025",
                      F.round(F.col("_num") / F.col("_den"), 1).alias("avg_diabetes"))


def county_claim_costs(claims: DataFrame, member_counties: DataFrame, county: DataFrame,
                       tiers: DataFrame) -> DataFrame:
    """Claims and their amounts per county and service year, with the county's risk tier.

    A member's claims count in full in each of the member's counties.  They are summed per member and
    year before they meet the counties, so neither many addresses nor many claims widen the join.
    """
    per_member = claims.groupBy("member_id", "service_year").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(column).alias(name) for name, column in AMOUNTS.items()])
    costs = (per_member.join(member_counties.select("member_id", "county_id"), "member_id")
             .groupBy("county_id", "service_year")
             .agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("claims"),
                  *[F.sum(name).cast("decimal(24,2)").alias(name) for name in AMOUNTS]))
    names = F.broadcast(county.select("county_id", "county_fips", "county_name")
                        .join(tiers.select("county_fips", "risk_tier"), "county_fips", "left"))
    return costs.join(names, "county_id").select(
        "county_id", "service_year", "county_fips", "county_name", "risk_tier", "members", "claims", *AMOUNTS)


#: The same rows without the tier, which a clustering gives.
COUNTY_CLAIM_COSTS_SQL = f"""
WITH claim AS ({W.LOAD_CLAIMS_SQL}), home AS ({W.MEMBER_COUNTIES_SQL})
SELECT county_id, service_year, any_value(g.county_fips), any_value(county_name), count(DISTINCT member_id), count(*),
       sum(billed_amount), sum(allowed_amount), sum(paid_amount)
FROM claim JOIN home USING (member_id) JOIN county_geo g USING (county_id)
GROUP BY county_id, service_year"""


def condition_claim_costs(claims: DataFrame, diagnoses: DataFrame, codes: DataFrame) -> DataFrame:
    """Claims, members and amounts per condition family and service year.

    A claim counts once in every family that one of its diagnoses belongs to; codes without a family
    form a family of their own (NULL)."""
    families = (diagnoses.select("claim_id", "diagnosis_code_id")
                .join(codes.select("diagnosis_code_id", "condition_family"), "diagnosis_code_id")
                .select("claim_id", "condition_family").distinct())
    # summed per member first: members are then counted without a second shuffle of all claims
    per_member = (claims.join(families, "claim_id").groupBy("condition_family", "service_year", "member_id")
                  .agg(F.count(F.lit(1)).alias("n"), *[F.sum(column).alias(name) for name, column in AMOUNTS.items()]))
    return per_member.groupBy("condition_family", "service_year").agg(
        F.sum("n").alias("claims"), F.count("member_id").alias("members"),
        *[F.sum(name).cast("decimal(24,2)").alias(name) for name in AMOUNTS])


CONDITION_CLAIM_COSTS_SQL = f"""
WITH claim AS ({W.LOAD_CLAIMS_SQL}), dx AS ({W.LOAD_CLAIM_DIAGNOSES_SQL}), code AS ({W.LOAD_DIAGNOSIS_CODES_SQL}),
     family AS (SELECT DISTINCT claim_id, condition_family FROM dx JOIN code USING (diagnosis_code_id))
SELECT condition_family, service_year, count(*), count(DISTINCT member_id),
       sum(billed_amount), sum(allowed_amount), sum(paid_amount)
FROM claim JOIN family USING (claim_id) GROUP BY condition_family, service_year"""


def county_condition_burden(conditions: DataFrame, codes: DataFrame, member_counties: DataFrame) -> DataFrame:
    """Members of each county with an unresolved chronic condition, per condition family."""
    ill = (conditions.where(F.col("resolved_date").isNull())
           .join(codes.select("diagnosis_code_id", "condition_family"), "diagnosis_code_id")
           .select("member_id", "condition_family").distinct())
    homes = member_counties.select("member_id", "county_id")
    affected = homes.join(ill, "member_id").groupBy("county_id", "condition_family").agg(
        F.count(F.lit(1)).alias("affected"))
    members = homes.groupBy("county_id").agg(F.count(F.lit(1)).alias("members"))
    share = affected.join(F.broadcast(members), "county_id").withColumn(  # one row per county
        "_num", (F.col("affected") * 10_000).cast("decimal(38,0)")).withColumn(
        "_den", F.col("members").cast("decimal(38,0)"))
    return share.select("county_id", "condition_family", "members", "affected",
                        rounded_quotient("_num", "_den", 2, "decimal(5,2)").alias("share_pct"))


COUNTY_CONDITION_BURDEN_SQL = f"""
WITH illness AS ({W.LOAD_CHRONIC_CONDITIONS_SQL}), home AS ({W.MEMBER_COUNTIES_SQL}),
     code AS ({W.LOAD_DIAGNOSIS_CODES_SQL}), total AS (SELECT county_id, count(*) AS members FROM home GROUP BY county_id)
SELECT county_id, condition_family, any_value(members), count(DISTINCT member_id),
       round(100 * count(DISTINCT member_id)::DOUBLE / any_value(members) + 1e-9, 2)
FROM home JOIN illness USING (member_id) JOIN code USING (diagnosis_code_id) JOIN total USING (county_id)
WHERE resolved_date IS NULL GROUP BY county_id, condition_family"""


def county_prevalence_trends(places: DataFrame, county: DataFrame) -> DataFrame:
    """Change of each measure between its two latest years, over the tracts published in both.

    ``change`` is weighted by the later population.  A tract is ``rising`` or ``falling`` when the
    confidence intervals of the two years do not meet."""
    rows = places.where(F.col("data_value").isNotNull()).distinct()
    years = (rows.groupBy("measure_id").agg(F.sort_array(F.collect_set("year"), asc=False).alias("y"))
             .select("measure_id", F.get("y", F.lit(0)).alias("year_to"), F.get("y", F.lit(1)).alias("year_from")))
    dated = rows.join(F.broadcast(years), "measure_id")  # one row per published measure

    def of(year, prefix):
        return dated.where(F.col("year") == F.col(year)).select(
            "tract_fips", "measure_id", *[F.col(c).alias(prefix + c) for c in (
                "year", "county_fips", "data_value", "low_confidence_limit", "high_confidence_limit", "total_pop")])

    pairs = (of("year_to", "to_").join(of("year_from", "from_"), ["tract_fips", "measure_id"])
             .withColumnRenamed("to_county_fips", "county_fips")
             .join(F.broadcast(county.select("county_id", "county_fips")), "county_fips"))
    sound = F.expr("""to_data_value between to_low_confidence_limit and to_high_confidence_limit
                      and from_data_value between from_low_confidence_limit and from_high_confidence_limit""")
    num, den = weighted_parts(F.col("to_data_value") - F.col("from_data_value"), F.col("to_total_pop"), 2)
    out = pairs.groupBy("county_id", "measure_id").agg(
        F.first("from_year").cast("smallint").alias("year_from"), F.first("to_year").cast("smallint").alias("year_to"),
        F.count(F.lit(1)).alias("tracts"), num.alias("_num"), den.alias("_den"),
        F.count_if(sound & F.expr("to_low_confidence_limit > from_high_confidence_limit")).alias("rising"),
        F.count_if(sound & F.expr("to_high_confidence_limit < from_low_confidence_limit")).alias("falling"))
    return out.select("county_id", "measure_id", "year_from", "year_to", "tracts",
                      rounded_quotient("_num", "_den", 2, "decimal(9,2)").alias("change"), "rising", "falling")


COUNTY_PREVALENCE_TRENDS_SQL = """
WITH p AS (SELECT DISTINCT * FROM places_tract WHERE data_value IS NOT NULL),
     t AS (SELECT measure_id, max(year) AS year_to FROM p GROUP BY measure_id),
     y AS (SELECT measure_id, year_to, max(year) AS year_from FROM p JOIN t USING (measure_id)
           WHERE year < year_to GROUP BY measure_id, year_to),
     d AS (SELECT b.*, year_from, year_to, b.data_value - a.data_value AS change,
                  a.low_confidence_limit AS low, a.high_confidence_limit AS high,
                  b.data_value BETWEEN b.low_confidence_limit AND b.high_confidence_limit
                  AND a.data_value BETWEEN a.low_confidence_limit AND a.high_confidence_limit AS sound
           FROM y JOIN p b ON b.measure_id = y.measure_id AND b.year = year_to
                  JOIN p a ON a.measure_id = y.measure_id AND a.year = year_from AND a.tract_fips = b.tract_fips)
SELECT county_id, measure_id, any_value(year_from), any_value(year_to), count(*),
       round((sum(change * total_pop) / nullif(sum(total_pop), 0))::DECIMAL(18, 8), 2),
       count(*) FILTER (sound AND low_confidence_limit > high), count(*) FILTER (sound AND high_confidence_limit < low)
FROM d JOIN county_geo USING (county_fips) GROUP BY county_id, measure_id"""
