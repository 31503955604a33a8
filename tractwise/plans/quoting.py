"""Quoting applications in bulk: validate, resolve county and tier, rate, underwrite, issue.

Every rule is a column expression; lookups (plans, ZIPs, tiers, the default account) are joins.
The county risk tier is advisory only and never reaches the premium or the decision.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise import schemas as S
from tractwise.operators.keys import assign_surrogate_keys
from tractwise.operators.quality import first_failure


def distinct_applications(apps: DataFrame) -> DataFrame:
    """One row per application id (replayed rows are identical copies)."""
    return apps.dropDuplicates(["application_id"])


def validate_applications(apps: DataFrame, plans: DataFrame, as_of: dt.date) -> DataFrame:
    """``is_valid`` and the first failing rule: name, zip, dob, sex, plan."""
    plan_ids = F.broadcast(plans.select(F.col("plan_id").alias("_plan")).distinct())
    a = distinct_applications(apps).join(plan_ids, F.col("plan_id") == F.col("_plan"), "left")

    def empty(c):
        return F.col(c).isNull() | (F.col(c) == "")

    reason = first_failure([
        ("name", empty("first_name") | empty("last_name")),
        ("zip", empty("zip5") | (F.char_length("zip5") > 5)),
        ("dob", F.col("dob").isNull() | (F.col("dob") < F.lit(S.EARLIEST_BIRTH))
         | (F.col("dob") > F.lit(as_of))),
        ("sex", F.col("sex").isNull() | ~F.col("sex").isin(S.VALID_SEX_LABELS)),
        ("plan", F.col("_plan").isNull()),
    ])
    return a.withColumn("reason", reason).withColumn(
        "is_valid", F.col("reason").isNull()).drop("_plan")


def completed_age(dob: Column, as_of: dt.date) -> Column:
    """Completed years at ``as_of``; a 29 February birthday falls on 1 March in ordinary years."""
    before = (F.lit(as_of.month) < F.month(dob)) | (
        (F.lit(as_of.month) == F.month(dob)) & (F.lit(as_of.day) < F.dayofmonth(dob)))
    return (F.lit(as_of.year) - F.year(dob) - F.when(before, 1).otherwise(0)).cast("int")


def age_factor(age: Column) -> Column:
    expr = None
    for bound, factor in reversed(S.AGE_BANDS):
        inner = F.lit(S.TOP_AGE_FACTOR) if expr is None else expr
        expr = F.when(age < bound, F.lit(factor)).otherwise(inner)
    return expr.cast("decimal(3,2)")


def rate_applications(valid: DataFrame, as_of: dt.date,
                      base_rate=S.BASE_MONTHLY_RATE) -> DataFrame:
    """Adds age, factor, monthly premium and the underwriting decision."""
    aged = valid.withColumn("age", completed_age(F.col("dob"), as_of))
    rated = aged.withColumn("factor", age_factor(F.col("age"))).withColumn(
        "monthly_premium", (F.lit(base_rate) * F.col("factor")).cast("decimal(8,2)"))
    return rated.withColumn(
        "decision", F.when(F.col("age") >= S.REFER_AGE, "REFERRED").otherwise("APPROVED"))


def resolve_county(valid: DataFrame, zips: DataFrame, county: DataFrame,
                   tiers: DataFrame) -> DataFrame:
    """ZIP to county to tier; an unknown ZIP keeps the application with NULLs."""
    geo = (zips.select("zip5", "zip_id", F.col("primary_county_id").alias("county_id"))
           .join(F.broadcast(county.select("county_id", "county_fips", "county_name")),
                 "county_id"))
    # The tier table holds one row per county, so it is bounded by the county dimension.
    geo = geo.join(F.broadcast(tiers.select("county_fips", "risk_tier", "diabetes", "obesity")),
                   "county_fips", "left")
    return valid.join(geo, "zip5", "left")


def rider_advisory(resolved: DataFrame, min_tier: int = S.RIDER_MIN_TIER) -> DataFrame:
    return resolved.select("application_id", "risk_tier",
                           F.coalesce(F.col("risk_tier") >= min_tier, F.lit(False))
                           .alias("rider_advised"))


def default_account(accounts: DataFrame) -> DataFrame:
    """The lowest account id (no row when there are no accounts)."""
    return (accounts.agg(F.min("account_id").alias("account_id"))
            .where(F.col("account_id").isNotNull()))


def issue_plan(approved: DataFrame, next_member_id: int, account: DataFrame,
               as_of: dt.date) -> DataFrame:
    """Number approved applications (ascending id) from ``next_member_id`` and lay out the
    policy: contract number, account, premiums and whether an address is written."""
    numbered = assign_surrogate_keys(approved, ["application_id"], "member_id",
                                     start=next_member_id)
    # The default account is a single value, attached as a literal.
    found = account.select("account_id").first()
    account_id = F.lit(found[0] if found else None).cast("bigint")
    return numbered.select(
        "*", account_id.alias("account_id"), F.format_string("QTE-%08d", F.col("member_id")).alias("contract_number"),
        (F.col("monthly_premium") * 12).cast("decimal(12,2)").alias("annual_premium"),
        F.col("zip_id").isNotNull().alias("address_written"),
        F.lit(as_of).alias("as_of"))


def quote_outcomes(validated: DataFrame, rated: DataFrame, issued: DataFrame) -> DataFrame:
    """Per application: REJECTED, REFERRED or ISSUED with age, premium and contract number."""
    r = rated.select("application_id", "age", "monthly_premium", "decision")
    i = issued.select("application_id", "contract_number")
    j = validated.select("application_id", "is_valid").join(r, "application_id", "left") \
        .join(i, "application_id", "left")
    outcome = (F.when(~F.col("is_valid"), "REJECTED")
               .when(F.col("decision") == "REFERRED", "REFERRED")
               .when(F.col("contract_number").isNotNull(), "ISSUED")
               .otherwise("APPROVED"))
    return j.select("application_id", outcome.alias("outcome"),
                    F.when(F.col("is_valid"), F.col("age")).cast("int").alias("age"),
                    F.when(F.col("is_valid"), F.col("monthly_premium"))
                    .cast("decimal(8,2)").alias("monthly_premium"),
                    "contract_number")


def policy_rows(issued: DataFrame, next_ids: dict[str, int]) -> dict[str, DataFrame]:
    """The five warehouse projections of issued policies (member, address, contract, party,
    premium), with ids continuing from ``next_ids``."""
    member = issued.select(
        "member_id", F.col("last_name").alias("cust_last_name"),
        F.col("first_name").alias("cust_first_name"), F.col("dob").alias("cust_dob"), "sex",
        F.current_timestamp().alias("created_at"), "application_id")
    address = assign_surrogate_keys(
        issued.where(F.col("address_written")).select(
            "member_id", F.col("address").alias("address_line1"),
            F.col("county_name").alias("city"), "zip_id",
            F.col("as_of").alias("effective_from")),
        ["member_id"], "address_id", start=next_ids["address_id"])
    # one contract and one premium per member, so their ids follow from the member's
    first = issued.agg(F.min("member_id")).first()[0] or 0
    contract = issued.select(
        "contract_number", "member_id", "plan_id", "account_id",
        F.lit("ACTIVE").alias("status"), F.lit("INDIVIDUAL").alias("coverage_type"),
        F.lit("DIRECT_BILL").alias("billing_method"),
        F.col("monthly_premium").alias("modal_premium"), F.col("as_of").alias("effective_date"),
        F.lit(True).alias("in_force_flag"), "annual_premium", "as_of",
        (F.col("member_id") + (next_ids["contract_id"] - first)).alias("contract_id"))
    party = contract.select("contract_id", "member_id", F.lit("INSURED").alias("role"),
                            F.col("as_of").alias("effective_from"))
    premium = contract.select(
        "contract_id", F.lit("BASE").alias("premium_code"),
        F.col("annual_premium").alias("annualized_premium"), F.col("as_of").alias("process_date"),
        (F.col("member_id") + (next_ids["premium_id"] - first)).alias("premium_id"))
    return {"member": member, "member_address": address, "contract": contract,
            "contract_party": party, "contract_premium": premium}


# Reference SQL (DuckDB) for the quoting rules at the 2026-07-01 quote date, used by the tests.
VALIDATE_APPLICATIONS_SQL = """
WITH a AS (SELECT DISTINCT ON (application_id) * FROM application_intake),
r AS (
    SELECT application_id,
           CASE WHEN first_name IS NULL OR first_name = '' OR last_name IS NULL OR last_name = ''
                    THEN 'name'
                WHEN zip5 IS NULL OR zip5 = '' OR length(zip5) > 5 THEN 'zip'
                WHEN dob IS NULL OR dob < DATE '1920-01-01' OR dob > DATE '2026-07-01' THEN 'dob'
                WHEN sex IS NULL OR sex NOT IN ('M', 'F', 'U') THEN 'sex'
                WHEN plan_id IS NULL OR plan_id <> 1 THEN 'plan' END AS reason
    FROM a)
SELECT application_id, reason IS NULL AS is_valid, reason FROM r
"""
_VALID_SQL = f"""
SELECT a.* FROM (SELECT DISTINCT ON (application_id) * FROM application_intake) a
JOIN ({VALIDATE_APPLICATIONS_SQL}) v USING (application_id) WHERE v.is_valid
"""
APPLICANT_AGE_SQL = f"""
SELECT application_id, dob,
       CAST(2026 - year(dob) - CASE WHEN 7 < month(dob) OR (7 = month(dob) AND 1 < day(dob))
                                    THEN 1 ELSE 0 END AS INTEGER) AS age
FROM ({_VALID_SQL})
"""
AGE_BAND_PREMIUM_SQL = f"""
SELECT application_id, age, factor, CAST(380.00 * factor AS DECIMAL(8,2)) AS monthly_premium
FROM (SELECT application_id, age,
             CAST(CASE WHEN age < 30 THEN 0.85 WHEN age < 40 THEN 1.00 WHEN age < 50 THEN 1.25
                       WHEN age < 60 THEN 1.60 ELSE 2.10 END AS DECIMAL(3,2)) AS factor
      FROM ({APPLICANT_AGE_SQL}))
"""
UNDERWRITE_APPLICATIONS_SQL = f"""
SELECT application_id, age, monthly_premium,
       CASE WHEN age >= 70 THEN 'REFERRED' ELSE 'APPROVED' END AS decision
FROM ({AGE_BAND_PREMIUM_SQL})
"""


def list_plans(plans: DataFrame) -> DataFrame:
    """Plan ids and names offered on the quote form, ordered by name."""
    return plans.select("plan_id", "plan_name").orderBy("plan_name", "plan_id")
