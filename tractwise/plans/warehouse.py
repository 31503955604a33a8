"""Loading the raw extracts into the normalized warehouse.

Each loader builds candidate rows from the extracts and the already-loaded dimensions, keeps
rows whose natural key is not yet stored (``existing``), and numbers them above the current
highest id.  Called with ``existing=None`` a loader returns what a load into an empty warehouse
writes.  Joins on growing tables (patients, members, claims) are left to the planner, which
shuffles them or, with adaptive execution, broadcasts them when they turn out small; only
reference data with a fixed bound (counties, accounts per county, the plan catalog) is broadcast
explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise import schemas as S
from tractwise.operators.dedupe import first_per_key, insert_if_absent, least_row, sort_key
from tractwise.operators.keys import assign_surrogate_keys, next_id
from tractwise.operators.quality import required, too_long, unknown_label, with_first_violation

PATIENT_COLUMNS = [f.name for f in S.EXTRACT_SCHEMAS["patient_extract"].fields]
CLAIM_COLUMNS = [f.name for f in S.EXTRACT_SCHEMAS["claim_extract"].fields]


# Natural keys that may hold a NULL.  All others are compared by plain equality, which needs no new exchange of
# rows that are already grouped by their key.
NULLABLE_KEYS = {"chronic_condition"}


def conform(df: DataFrame, table: str, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Select a table's stored columns in order, cast, and fill absent ones with default/NULL."""
    defaults = defaults or {}
    cols = []
    for field in S.WAREHOUSE_SCHEMAS[table].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(defaults.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def with_new_ids(candidates: DataFrame, existing: DataFrame | None, table: str,
                 order: list[str], id_col: str, id_type: str = "bigint") -> DataFrame:
    """Candidates whose natural key is not stored yet, numbered above the stored maximum."""
    new = insert_if_absent(existing, candidates, S.NATURAL_KEYS[table], table in NULLABLE_KEYS)
    return assign_surrogate_keys(new, order, id_col, start=next_id(existing, id_col),
                                 id_type=id_type)


def _counties(county: DataFrame, *cols: str) -> DataFrame:
    return F.broadcast(county.select(*cols))


def _member_ids(members: DataFrame, alias: str = "synthea_id") -> DataFrame:
    return members.where(F.col("legacy_customer_id").isNotNull()).select(
        F.col("legacy_customer_id").alias(alias), "member_id")


# ---------------------------------------------------------------- geography

def load_zip_codes(patients: DataFrame, county: DataFrame, existing: DataFrame | None = None,
                   state_prefix: str = S.ZIP_STATE_PREFIX) -> DataFrame:
    """ZIP dimension from patient ZIPs in one state; the lowest county id wins a shared ZIP."""
    p = (patients.select("zip5", "county_fips")
         .where(F.col("zip5").isNotNull() & (F.col("zip5") != "00000")
                & F.col("county_fips").startswith(state_prefix)))
    j = p.join(_counties(county, "county_fips", "county_id", "state_id"), "county_fips")
    cand = (j.groupBy("zip5").agg(F.min(F.struct("county_id", "state_id")).alias("c"))
            .select("zip5", F.col("c.county_id").alias("primary_county_id"),
                    F.col("c.state_id").alias("state_id")))
    out = with_new_ids(cand, existing, "zip_code", ["zip5"], "zip_id", "int")
    return conform(out, "zip_code")


# ---------------------------------------------------------------- members

def member_rejections(patients: DataFrame) -> DataFrame:
    """Patient rows with the first rule of the member table that each one breaks."""
    return with_first_violation(patients, [
        required("synthea_id"), required("last_name"), required("first_name"), required("dob"),
        too_long("synthea_id", 40), too_long("last_name", 60), too_long("first_name", 60),
        too_long("middle_initial", 1), unknown_label("sex", S.VALID_SEX_LABELS)])


def dedupe_patient_extract(patients: DataFrame) -> DataFrame:
    """One row per patient id: the least row (columns in table order, NULLs last)."""
    out = least_row(patients, ["synthea_id"], PATIENT_COLUMNS[1:])
    return out.select(*PATIENT_COLUMNS)


def load_members(patients: DataFrame, existing: DataFrame | None = None,
                 created_at: dt.datetime | None = None) -> DataFrame:
    """One member per valid patient id; member ids follow the binary order of the id."""
    valid = member_rejections(patients).where(F.col("reason").isNull()).drop("reason", "reason_column")
    best = dedupe_patient_extract(valid)
    cand = best.select(
        F.col("synthea_id").alias("legacy_customer_id"),
        F.col("last_name").alias("cust_last_name"), F.col("first_name").alias("cust_first_name"),
        F.col("middle_initial").alias("cust_middle_initial"), F.col("dob").alias("cust_dob"),
        "sex", "deceased_date")
    out = with_new_ids(cand, existing, "member", ["legacy_customer_id"], "member_id")
    created = F.lit(created_at) if created_at else F.current_timestamp()
    return conform(out, "member", {"created_at": created})


def load_member_addresses(patients: DataFrame, members: DataFrame, zips: DataFrame,
                          existing: DataFrame | None = None) -> DataFrame:
    """An address per member and resolved ZIP, effective from birth (else 2000-01-01)."""
    p = patients.select("synthea_id", "zip5", "dob", "address1", "city")
    j = (p.join(_member_ids(members), "synthea_id")
         .join(zips.select("zip5", "zip_id"), "zip5"))
    cand = j.select("member_id", "zip_id",
                    F.coalesce("dob", F.lit(S.ADDRESS_DEFAULT_START)).alias("effective_from"),
                    F.col("address1").alias("address_line1"), "city")
    cand = least_row(cand, ["member_id", "zip_id", "effective_from"], ["address_line1", "city"])
    out = with_new_ids(cand, existing, "member_address",
                       ["member_id", "zip_id", "effective_from"], "address_id")
    return conform(out, "member_address")


def member_counties(addresses: DataFrame, zips: DataFrame, county: DataFrame) -> DataFrame:
    """Distinct (member, county) over every address a member has had."""
    j = (addresses.select("member_id", "zip_id")
         .join(zips.select("zip_id", F.col("primary_county_id").alias("county_id")), "zip_id")
         .join(_counties(county, "county_id", "county_fips", "state_code"), "county_id"))
    return j.select("member_id", "county_id", "county_fips", "state_code").distinct()


# ---------------------------------------------------------------- providers and codes

def provider_rejections(providers: DataFrame) -> DataFrame:
    """Provider rows with the first rule that each one breaks."""
    return with_first_violation(providers, [
        required("npi"), required("provider_name"), too_long("npi", 10), too_long("provider_name", 160)])


def load_providers(providers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One provider per NPI; the lowest source provider id supplies the name."""
    valid = provider_rejections(providers).where(F.col("reason").isNull())
    cand = first_per_key(valid, ["npi"], [sort_key("synthea_provider_id")], ["provider_name"])
    out = with_new_ids(cand, existing, "provider", ["npi"], "provider_id")
    return conform(out, "provider", {"is_aco": F.lit(False)})


def code_rejections(codes: DataFrame) -> DataFrame:
    """Diagnosis codes with the first rule that each one breaks."""
    return with_first_violation(codes, [
        required("code"), required("is_chronic"), too_long("code", 20)])


def load_diagnosis_codes(codes: DataFrame, existing: DataFrame | None = None,
                         system: str = "SNOMED") -> DataFrame:
    """One row per code; the least description wins; an empty family becomes NULL."""
    valid = code_rejections(codes).where(F.col("reason").isNull())
    best = least_row(valid, ["code"], ["short_desc", "is_chronic", "condition_family"])
    cand = best.select(F.lit(system).alias("system"), "code", "short_desc", "is_chronic",
                       F.nullif(F.col("condition_family"), F.lit("")).alias("condition_family"))
    out = with_new_ids(cand, existing, "diagnosis_code", ["code"], "diagnosis_code_id", "int")
    return conform(out, "diagnosis_code")


# ---------------------------------------------------------------- products

def load_product_catalog(spark: SparkSession, existing: dict[str, DataFrame] | None = None
                         ) -> dict[str, DataFrame]:
    """The seeded health product, its standard group plan and a zero-premium base rider."""
    existing = existing or {}
    product = spark.createDataFrame([(S.PRODUCT_LINE, "Group health coverage")],
                                    "line_of_business string, description string")
    product = with_new_ids(product, existing.get("product"), "product", ["line_of_business"],
                           "product_id", "smallint")
    product_all = product if existing.get("product") is None else \
        existing["product"].unionByName(conform(product, "product"))
    plan = (product_all.where(F.col("line_of_business") == S.PRODUCT_LINE)
            .select("product_id", F.lit("NY-GROUP-2022").alias("series_name"),
                    F.lit(S.PLAN_NAME).alias("plan_name"), F.lit(S.PLAN_CODE).alias("plan_code")))
    plan = with_new_ids(plan, existing.get("product_plan"), "product_plan",
                        ["product_id", "plan_code"], "plan_id", "int")
    plan_all = plan if existing.get("product_plan") is None else \
        existing["product_plan"].unionByName(conform(plan, "product_plan"))
    rider = (plan_all.join(product_all.where(F.col("line_of_business") == S.PRODUCT_LINE),
                           "product_id", "left_semi")
             .select("plan_id", F.lit(S.RIDER_NAME).alias("rider_name"),
                     F.lit(0).cast("decimal(12,2)").alias("annualized_premium")))
    rider = with_new_ids(rider, existing.get("product_rider"), "product_rider",
                         ["plan_id", "rider_name"], "rider_id", "int")
    return {"product": conform(product, "product"), "product_plan": conform(plan, "product_plan"),
            "product_rider": conform(rider, "product_rider")}


# ---------------------------------------------------------------- accounts and contracts

def load_accounts(patients: DataFrame, county: DataFrame, zips: DataFrame,
                  existing: DataFrame | None = None) -> DataFrame:
    """One employer-group account per county that has patients and a primary ZIP."""
    with_patients = patients.select("county_fips").where(F.col("county_fips").isNotNull()).distinct()
    counties = county.select("county_id", "county_fips", "county_name").join(
        with_patients, "county_fips", "left_semi")
    first_zip = (zips.where(F.col("primary_county_id").isNotNull())
                 .groupBy(F.col("primary_county_id").alias("county_id"))
                 .agg(F.min("zip_id").alias("zip_id")))
    q = counties.join(first_zip, "county_id")
    q = first_per_key(q, ["county_name"], [F.col("county_id")], ["county_id", "zip_id"])
    cand = q.select(F.concat("county_name", F.lit(S.ACCOUNT_SUFFIX)).alias("account_name"),
                    F.lit(S.ACCOUNT_COMPANY).alias("company_code"),
                    F.col("county_name").alias("location_city"), "zip_id",
                    F.lit("ACTIVE").alias("status"), "county_id")
    out = with_new_ids(cand, existing, "account", ["county_id"], "account_id")
    return conform(out, "account")


def load_account_members(patients: DataFrame, members: DataFrame, county: DataFrame,
                         accounts: DataFrame, existing: DataFrame | None = None,
                         start: dt.date = S.ENROLMENT_START) -> DataFrame:
    """Enrol members in the account named after their county (by name only, any state)."""
    p = patients.select("synthea_id", "county_fips").where(F.col("county_fips").isNotNull())
    named = (p.join(_member_ids(members), "synthea_id")
             .join(_counties(county, "county_fips", "county_name"), "county_fips")
             .select("member_id",
                     F.concat("county_name", F.lit(S.ACCOUNT_SUFFIX)).alias("account_name")))
    # Accounts number at most one per county name, so the side is bounded.
    acc = F.broadcast(accounts.select("account_id", "account_name"))
    cand = (named.join(acc, "account_name").select("account_id", "member_id").distinct()
            .withColumn("effective_from", F.lit(start)))
    out = insert_if_absent(existing, cand, S.NATURAL_KEYS["account_member"], null_safe=False)
    return conform(out, "account_member")


def load_contracts(account_members: DataFrame, existing: DataFrame | None = None,
                   plan_id: int = 1, start: dt.date = S.ENROLMENT_START) -> DataFrame:
    """One in-force, group-billed contract per enrolled member on the standard plan."""
    per_member = account_members.groupBy("member_id").agg(F.min("account_id").alias("account_id"))
    cand = per_member.select(
        F.format_string("SYN-%08d", F.col("member_id")).alias("contract_number"),
        "member_id", F.lit(plan_id).alias("plan_id"), "account_id",
        F.lit("ACTIVE").alias("status"), F.lit("INDIVIDUAL").alias("coverage_type"),
        F.lit("GROUP_BILL").alias("billing_method"),
        F.lit(S.GROUP_PREMIUM).alias("modal_premium"),
        F.lit(S.GROUP_DEDUCTIBLE).alias("deductible_amount"),
        F.lit(S.GROUP_OOP_MAX).alias("oop_maximum"), F.lit(start).alias("effective_date"),
        F.lit(True).alias("in_force_flag"))
    out = with_new_ids(cand, existing, "contract", ["member_id"], "contract_id")
    return conform(out, "contract")


def load_contract_parties(contracts: DataFrame, members: DataFrame,
                          existing: DataFrame | None = None,
                          start: dt.date = S.ENROLMENT_START) -> DataFrame:
    """Each group contract's member as its insured party, found through the contract number."""
    syn = contracts.where(F.col("contract_number").startswith("SYN-")).select(
        "contract_id", F.substring("contract_number", 5, 40).cast("bigint").alias("member_id"))
    cand = (syn.join(members.select("member_id"), "member_id")
            .select("contract_id", "member_id", F.lit("INSURED").alias("role"),
                    F.lit(start).alias("effective_from")))
    out = insert_if_absent(existing, cand, S.NATURAL_KEYS["contract_party"], null_safe=False)
    return conform(out, "contract_party")


# ---------------------------------------------------------------- claims

def claim_number(col: str = "synthea_claim_id") -> Column:
    return F.substring(F.col(col), 1, S.CLAIM_NUMBER_LENGTH)


def claim_rejections(claims: DataFrame) -> DataFrame:
    """Claim rows with the first rule that each one breaks."""
    return with_first_violation(claims, [
        required("synthea_claim_id"), required("service_year"), required("claim_date"), required("status"),
        too_long("synthea_claim_id", 40)])


def contracted_members(members: DataFrame, contracts: DataFrame) -> DataFrame:
    """Legacy patient id -> member and contract, for members holding a contract."""
    per_member = contracts.groupBy("member_id").agg(F.min("contract_id").alias("contract_id"))
    return _member_ids(members, "synthea_patient_id").join(per_member, "member_id")


def known_patients(members: DataFrame, contracts: DataFrame) -> DataFrame:
    """Patients that are members (``_mid``), with ``member_id`` and ``contract_id`` where they hold a contract."""
    known = _member_ids(members, "synthea_patient_id").withColumnRenamed("member_id", "_mid")
    per_member = contracts.groupBy("member_id").agg(F.min("contract_id").alias("contract_id"))
    return known.join(per_member, F.col("_mid") == F.col("member_id"), "left")


def classify_claims(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Every extract row with the first applicable fate before merging: invalid,
    unknown_patient, no_contract, or eligible (with member and contract).

    ``patients`` are :func:`known_patients`, joined beforehand so that claims are exchanged once."""
    j = claim_rejections(claims).join(patients, "synthea_patient_id", "left")
    fate = (F.when(F.col("reason").isNotNull(), "invalid")
            .when(F.col("_mid").isNull(), "unknown_patient")
            .when(F.col("contract_id").isNull(), "no_contract")
            .otherwise("eligible"))
    return j.withColumn("fate", fate).drop("_mid")


def claim_winners(eligible: DataFrame) -> DataFrame:
    """One source row per (claim number, year): the least row in table order (lowest id first)."""
    keyed = eligible.withColumn("claim_number", claim_number())
    payload = CLAIM_COLUMNS + ["member_id", "contract_id"]
    payload = [c for c in payload if c != "service_year"]
    return least_row(keyed, ["claim_number", "service_year"], payload)


def provider_links(provider_extract: DataFrame, providers: DataFrame) -> DataFrame:
    """Source provider id -> warehouse provider id, through the NPI."""
    return (provider_extract.select("synthea_provider_id", "npi")
            .join(providers.select("npi", "provider_id"), "npi")
            .select("synthea_provider_id", "provider_id"))


def load_claims(claims: DataFrame, members: DataFrame, contracts: DataFrame,
                provider_extract: DataFrame, providers: DataFrame,
                existing: DataFrame | None = None) -> DataFrame:
    """Claims of contracted members, one per shortened claim number and service year."""
    eligible = classify_claims(claims, known_patients(members, contracts)).where(F.col("fate") == "eligible")
    winners = claim_winners(eligible)
    linked = winners.join(provider_links(provider_extract, providers), "synthea_provider_id", "left")
    cand = linked.select("service_year", "claim_number", "contract_id", "member_id",
                         "provider_id", "claim_date", "status", "billed_amount",
                         "allowed_amount", "paid_amount")
    out = with_new_ids(cand, existing, "claim", ["service_year", "claim_number"], "claim_id")
    return conform(out, "claim", {"is_readmission": F.lit(False)})


def claim_load_losses(claims: DataFrame, members: DataFrame, contracts: DataFrame) -> DataFrame:
    """Rows per fate: invalid, unknown_patient, no_contract, merged, loaded.

    Pure aggregation: eligible rows are counted per claim key (each key loads one row and merges
    the rest), other rows per fate; the per-key counts are then summed per reason.
    """
    classified = classify_claims(claims, known_patients(members, contracts))
    eligible = F.col("fate") == "eligible"
    per_key = classified.groupBy(
        "fate", F.when(eligible, claim_number()).alias("k1"),
        F.when(eligible, F.col("service_year")).alias("k2")).agg(F.count(F.lit(1)).alias("n"))
    is_eligible = F.col("fate") == "eligible"
    parts = F.array(
        F.struct(F.when(is_eligible, F.lit("loaded")).otherwise(F.col("fate")).alias("reason"),
                 F.when(is_eligible, F.lit(1)).otherwise(F.col("n")).cast("bigint")
                 .alias("rows")),
        F.struct(F.lit("merged").alias("reason"),
                 F.when(is_eligible, F.col("n") - 1).otherwise(F.lit(0)).cast("bigint")
                 .alias("rows")))
    exploded = per_key.select(F.explode(parts).alias("p")).select("p.reason", "p.rows")
    return (exploded.groupBy("reason").agg(F.sum("rows").cast("bigint").alias("rows"))
            .where(F.col("rows") > 0))


def claim_number_collisions(claims: DataFrame) -> DataFrame:
    """Claim numbers under which distinct source claims of one year merge."""
    keyed = (claims.where(F.col("synthea_claim_id").isNotNull() & F.col("service_year").isNotNull())
             .select(claim_number().alias("claim_number"), "service_year", "synthea_claim_id")
             .distinct())
    return (keyed.groupBy("claim_number", "service_year")
            .agg(F.count(F.lit(1)).alias("distinct_ids"), F.min("synthea_claim_id").alias("survivor"))
            .where(F.col("distinct_ids") > 1))


def load_claim_diagnoses(claim_dx: DataFrame, claims: DataFrame, codes: DataFrame,
                         existing: DataFrame | None = None) -> DataFrame:
    """Diagnosis codes attached to loaded claims by shortened number and year."""
    dx = (claim_dx.where(F.col("code").isNotNull() & F.col("sequence_number").isNotNull())
          .select(claim_number().alias("claim_number"), "service_year", "code", "sequence_number"))
    j = (dx.join(claims.select("claim_id", "claim_number", "service_year"),
                 ["claim_number", "service_year"])
         .join(codes.select("code", "diagnosis_code_id"), "code"))
    # With the claim number, rows stay where the join with claims has put them.
    cand = j.select("claim_id", "diagnosis_code_id", "sequence_number", "service_year", "claim_number").distinct()
    out = insert_if_absent(existing, cand, S.NATURAL_KEYS["claim_diagnosis"], null_safe=False)
    return conform(out, "claim_diagnosis")


def load_chronic_conditions(conditions: DataFrame, members: DataFrame, codes: DataFrame,
                            existing: DataFrame | None = None,
                            asserted_at: dt.datetime | None = None) -> DataFrame:
    """Member conditions with full confidence; one per member, code and onset."""
    j = (conditions.join(_member_ids(members, "synthea_patient_id"), "synthea_patient_id")
         .join(codes.select("code", "diagnosis_code_id"), "code"))
    cand = least_row(j.select("member_id", "diagnosis_code_id", "onset_date", "resolved_date"),
                     ["member_id", "diagnosis_code_id", "onset_date"], ["resolved_date"])
    cand = cand.select("*", F.lit(1).cast("decimal(4,3)").alias("confidence"),
                       F.lit(S.CONDITION_ORIGIN).alias("derived_from"))
    out = with_new_ids(cand, existing, "chronic_condition",
                       ["member_id", "diagnosis_code_id", "onset_date"], "condition_id")
    stamp = F.lit(asserted_at) if asserted_at else F.current_timestamp()
    return conform(out, "chronic_condition", {"asserted_at": stamp})
