"""Named jobs: each takes (spark, tables_dir), reads the raw tables there and returns a DataFrame.

``tables_dir`` holds one Parquet file per raw table (``<name>.parquet``).  Jobs that write
(warehouse loads, snapshots, exports, streams) write under a fresh folder of the shared root
(see :func:`tractwise.session.shared_root`) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.plans import checks as chk
from tractwise.plans import features as feat
from tractwise.plans import indicators as ind
from tractwise.plans import models as mdl
from tractwise.plans import pipeline as pipe
from tractwise.plans import quoting as qt
from tractwise.plans import reports as rep
from tractwise.plans import sketches as sk
from tractwise.plans import warehouse as wh
from tractwise.schemas import APPROVED_PREDICTORS, SOURCE_TABLES
from tractwise.session import new_run_folder
from tractwise.sources.intermediate import stored
from tractwise.sources.catalog import resolve_source, source_ids, sources_frame
from tractwise.sources.fingerprints import file_fingerprint
from tractwise.sources.store import TableStore
from tractwise.sources.tables import Tables, table_path


# Quote date of the bulk quoting jobs and the air-quality year given to tracts as context.
QUOTE_AS_OF = dt.date(2026, 7, 1)
AQI_CONTEXT_YEAR = 2025


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# ---------------------------------------------------------------- sources and indicators

def resolve_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog id of each public-health source, by registered name prefix."""
    return resolve_source(sources_frame(spark), _t(spark, tables_dir).source_catalog)


def svi_county_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tract social vulnerability rolled up to population-weighted county means."""
    t = _t(spark, tables_dir)
    ids = source_ids(spark, t.source_catalog)
    return ind.svi_county_rollup(t.svi_tract, t.county_geo, ids["SVI"])


def places_county_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tract disease prevalence rolled up to county, measure and year."""
    t = _t(spark, tables_dir)
    ids = source_ids(spark, t.source_catalog)
    return ind.places_county_rollup(t.places_tract, t.county_geo, ids["PLACES"])


def aqi_county_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published county median AQI as indicator rows, matched by county name."""
    t = _t(spark, tables_dir)
    ids = source_ids(spark, t.source_catalog)
    return ind.aqi_county_indicator(t.aqi_county, t.county_geo, ids["AQI"])


def _indicators(spark: SparkSession, t: Tables) -> DataFrame:
    ids = source_ids(spark, t.source_catalog)
    return ind.rebuild_indicators(t.svi_tract, t.places_tract, t.aqi_county, t.county_geo, ids)


def rebuild_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long county indicator table built fresh from the three public sources, stored with its rows
    per source and read back."""
    return pipe.write_clustered(_store(spark, "indicators"), _indicators(spark, _t(spark, tables_dir)))


def county_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide health-risk profile per county."""
    t = _t(spark, tables_dir)
    ids = source_ids(spark, t.source_catalog)
    rows = ind.indicator_rows(t.svi_tract, t.places_tract, t.aqi_county, t.county_geo, ids)
    return ind.county_risk_profile(t.county_geo, rows)


# ---------------------------------------------------------------- warehouse load (empty store)

class _Load:
    """A warehouse over one folder of extracts: each table is loaded when it is first asked for, together
    with the tables it depends on, and written once for all later steps."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.t = _t(spark, tables_dir)
        self.store = _store(spark, "load")

    def __getattr__(self, table: str) -> DataFrame:
        if table not in pipe.LOAD_ORDER:
            raise AttributeError(table)
        return pipe.load_table(self.spark, self.t, self.store, table)


def load_zip_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP dimension from patient ZIPs in New York, each with one primary county."""
    return _Load(spark, tables_dir).zip_code.select(
        "zip_id", "zip5", "primary_county_id", "state_id")


def load_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One member per valid extracted patient id."""
    return _Load(spark, tables_dir).member.select(
        "member_id", "legacy_customer_id", "cust_last_name", "cust_first_name",
        "cust_middle_initial", "cust_dob", "sex", "deceased_date")


def load_member_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member addresses for every extracted ZIP that resolved, effective from birth."""
    return _Load(spark, tables_dir).member_address.select(
        "address_id", "member_id", "address_line1", "city", "zip_id", "effective_from")


def load_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One provider per national provider number."""
    return _Load(spark, tables_dir).provider.select("provider_id", "npi", "provider_name", "is_aco")


def load_diagnosis_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis code dimension tagged SNOMED."""
    return _Load(spark, tables_dir).diagnosis_code.select(
        "diagnosis_code_id", "system", "code", "short_desc", "is_chronic", "condition_family")


def load_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One employer-group account per county with patients and a ZIP."""
    return _Load(spark, tables_dir).account.select(
        "account_id", "account_name", "company_code", "location_city", "zip_id", "status")


def load_account_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member enrolment in their county's employer account."""
    return _Load(spark, tables_dir).account_member.select("account_id", "member_id",
                                                          "effective_from")


def load_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One group-billed contract per enrolled member."""
    return _Load(spark, tables_dir).contract.select(
        "contract_id", "contract_number", "member_id", "plan_id", "account_id", "status",
        "coverage_type", "billing_method", "modal_premium", "deductible_amount", "oop_maximum",
        "effective_date", "in_force_flag")


def load_contract_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contracted member as the insured party of their contract."""
    return _Load(spark, tables_dir).contract_party.select(
        "contract_id", "member_id", "role", "effective_from")


def load_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims of contracted members keyed by shortened claim number and service year."""
    return _Load(spark, tables_dir).claim.select(
        "claim_id", "service_year", "claim_number", "contract_id", "member_id", "provider_id",
        "claim_date", "status", "billed_amount", "allowed_amount", "paid_amount",
        "is_readmission")


def load_claim_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis codes attached to loaded claims."""
    return _Load(spark, tables_dir).claim_diagnosis.select(
        "claim_id", "service_year", "diagnosis_code_id", "sequence_number")


def load_chronic_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chronic conditions per member with full confidence."""
    return _Load(spark, tables_dir).chronic_condition.select(
        "condition_id", "member_id", "diagnosis_code_id", "onset_date", "resolved_date",
        "confidence", "derived_from", "asserted_at")


def member_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member resolved to the counties of their addresses."""
    w = _Load(spark, tables_dir)
    return wh.member_counties(w.member_address, w.zip_code, w.t.county_geo)


def dedupe_patient_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one extract row per patient id."""
    return wh.dedupe_patient_extract(_t(spark, tables_dir).patient_extract)


def claim_load_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extracted claim row accounted for: loaded, merged or dropped and why."""
    w = _Load(spark, tables_dir)
    return wh.claim_load_losses(w.t.claim_extract, w.member, w.contract)


def claim_number_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim numbers that merge several distinct source claims."""
    return wh.claim_number_collisions(_t(spark, tables_dir).claim_extract)


# ---------------------------------------------------------------- tract features

def _features(t: Tables) -> DataFrame:
    return feat.tract_features(t.svi_tract, t.places_tract)


def clean_svi_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tract vulnerability values as numbers, suppression sentinels and NaN as missing."""
    return feat.clean_svi_values(_t(spark, tables_dir).svi_tract)


def pivot_tract_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide prevalence row per tract."""
    return feat.pivot_tract_measures(_t(spark, tables_dir).places_tract)


def tract_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tract modelling table."""
    return _features(_t(spark, tables_dir))


def attach_county_aqi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each modelled tract with its county's 2025 median AQI."""
    t = _t(spark, tables_dir)
    return feat.attach_county_aqi(_features(t), t.aqi_county, t.county_geo, AQI_CONTEXT_YEAR)


def fair_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved predictors and the diabetes target per tract."""
    return feat.select_fair_features(_features(_t(spark, tables_dir)))


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts usable for modelling: kept, dropped and total."""
    return feat.complete_case_counts(fair_feature_matrix(spark, tables_dir))


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts, counties, usable tracts and tracts with air-quality context."""
    t = _t(spark, tables_dir)
    features = _features(t)
    with_aqi = feat.attach_county_aqi(features, t.aqi_county, t.county_geo, AQI_CONTEXT_YEAR)
    return feat.dataset_overview(features, with_aqi)


def _usable(t: Tables) -> DataFrame:
    return feat.complete_cases(feat.select_fair_features(_features(t)))


def describe_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of tract diabetes prevalence among usable tracts."""
    return feat.describe_target(_usable(_t(spark, tables_dir)))


def target_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """45-bin equal-width histogram of usable tract diabetes prevalence."""
    return feat.target_histogram(_usable(_t(spark, tables_dir)))


def county_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County means of usable tracts: the clustering input."""
    return feat.county_means(_features(_t(spark, tables_dir)))


def county_feature_means_all_tracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploratory county means over all tracts, by county code and name as spelled."""
    return feat.county_means(_features(_t(spark, tables_dir)), complete_only=False,
                             by=("county_fips", "county_name"))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 75/25 holdout assignment of usable tracts."""
    return feat.train_test_split(_usable(_t(spark, tables_dir))).select("tract_fips", "is_test")


def standardize_county_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scored county predictor means."""
    means = county_feature_means(spark, tables_dir)
    return feat.standardize(means, APPROVED_PREDICTORS).select("county_fips", *APPROVED_PREDICTORS)


# ---------------------------------------------------------------- models

# Forest settings used by the named jobs: the documented 200 trees and all predictors per split,
# with Spark's full depth.
JOB_FOREST = mdl.ForestSettings(trees=200, seed=42, max_depth=30, max_bins=32)


def _diabetes_forest(spark: SparkSession, tables_dir: str) -> mdl.Holdout:
    features = fair_feature_matrix(spark, tables_dir)
    return mdl.forest_holdout(features, APPROVED_PREDICTORS, "diabetes", settings=JOB_FOREST)


def train_diabetes_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diabetes forest on approved predictors, scored on a seeded 25% holdout."""
    return mdl.holdout_report(_diabetes_forest(spark, tables_dir), "random_forest")


def predict_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual, predicted and residual diabetes per holdout tract."""
    return mdl.predict_residuals(_diabetes_forest(spark, tables_dir))


def fill_prevalence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published diabetes prevalence of every tract, or an estimate of the stored diabetes forest."""
    t, store = _t(spark, tables_dir), _store(spark, "forest")
    pipe.publish_forest(store, _diabetes_forest(spark, tables_dir))
    return mdl.fill_prevalence_gaps(t.svi_tract, t.places_tract, pipe.read_forest(store))


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved predictors ranked by forest importance."""
    return mdl.feature_importance(_diabetes_forest(spark, tables_dir))


def _linear(spark: SparkSession, tables_dir: str) -> mdl.LinearFit:
    return mdl.linear_holdout(fair_feature_matrix(spark, tables_dir))


def linear_diabetes_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares baseline on standardized approved predictors."""
    fit = _linear(spark, tables_dir)
    return mdl.holdout_report(mdl.Holdout(fit.model, fit.train_rows, fit.test_rows, fit.scored,
                                          fit.features), "linear")


def linear_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed standardized coefficients of the linear model."""
    return mdl.linear_coefficients(_linear(spark, tables_dir))


def cross_validate_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold R² of the linear model on contiguous folds."""
    return mdl.cross_validate_linear(fair_feature_matrix(spark, tables_dir))


def multi_target_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One forest per chronic-disease target, compared on holdout fit."""
    return mdl.multi_target_eval(_features(_t(spark, tables_dir)), settings=JOB_FOREST)


def fairness_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout fit of the diabetes forest under four predictor sets."""
    return mdl.fairness_ablation(_features(_t(spark, tables_dir)), settings=JOB_FOREST)


def kmeans_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 2..8 over standardized county means."""
    return mdl.kmeans_elbow(stored(standardize_county_means(spark, tables_dir), "county-means"))


def county_risk_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four k-means risk tiers of counties with their mean prevalence, replacing the stored tier table."""
    t = _t(spark, tables_dir)
    means = stored(feat.county_means(_features(t)), "county-means")
    return pipe.publish_tiers(_store(spark, "tiers"), mdl.county_risk_tiers(means, t.county_geo))


# ---------------------------------------------------------------- reports

def tier_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tier: counties and mean prevalence, poverty and uninsured rates."""
    t = _t(spark, tables_dir)
    means = stored(feat.county_means(_features(t)), "county-means")
    return rep.tier_profile(mdl.county_risk_tiers(means, t.county_geo), means)


def top_tier_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties of the highest tier, worst diabetes first."""
    t = _t(spark, tables_dir)
    means = stored(feat.county_means(_features(t)), "county-means")
    return rep.top_tier_counties(mdl.county_risk_tiers(means, t.county_geo), means)


def tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties and average diabetes per risk tier."""
    return rep.tier_summary(county_risk_tiers(spark, tables_dir))


def county_claim_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed, allowed and paid claim amounts per county, tier and service year."""
    w = _Load(spark, tables_dir)
    homes = wh.member_counties(w.member_address, w.zip_code, w.t.county_geo)
    return rep.county_claim_costs(w.claim, homes, w.t.county_geo, county_risk_tiers(spark, tables_dir))


def condition_claim_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each family of conditions costs per service year."""
    w = _Load(spark, tables_dir)
    return rep.condition_claim_costs(w.claim, w.claim_diagnosis, w.diagnosis_code)


def county_condition_burden(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each county's members with an open condition, per condition family."""
    w = _Load(spark, tables_dir)
    homes = stored(wh.member_counties(w.member_address, w.zip_code, w.t.county_geo), "member-counties")
    return rep.county_condition_burden(w.chronic_condition, w.diagnosis_code, homes)


def county_prevalence_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where disease prevalence rises or falls between the two latest years."""
    t = _t(spark, tables_dir)
    return rep.county_prevalence_trends(t.places_tract, t.county_geo)


# ---------------------------------------------------------------- quoting

def _quotes(spark: SparkSession, tables_dir: str, as_of=QUOTE_AS_OF):
    t = _t(spark, tables_dir)
    catalog = wh.load_product_catalog(spark)
    validated = qt.validate_applications(t.application_intake, catalog["product_plan"], as_of)
    valid = validated.where(F.col("is_valid"))
    return t, validated, valid


def validate_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and first failing rule of every application; invalid ones are kept in the quarantine."""
    plans = wh.load_product_catalog(spark)["product_plan"]
    validated = pipe.validate_applications(_store(spark, "applications"), _t(spark, tables_dir).application_intake, plans, QUOTE_AS_OF)
    return validated.select("application_id", "is_valid", "reason")


def applicant_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed age of each valid applicant at the quote date."""
    _, _, valid = _quotes(spark, tables_dir)
    return valid.select("application_id", "dob",
                        qt.completed_age(F.col("dob"), QUOTE_AS_OF).alias("age"))


def age_band_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly premium from the age band; county risk never enters."""
    _, _, valid = _quotes(spark, tables_dir)
    return qt.rate_applications(valid, QUOTE_AS_OF).select(
        "application_id", "age", "factor", "monthly_premium")


def underwrite_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approve, or refer older applicants; nobody is declined."""
    _, _, valid = _quotes(spark, tables_dir)
    return qt.rate_applications(valid, QUOTE_AS_OF).select(
        "application_id", "age", "monthly_premium", "decision")


def _resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _, valid = _quotes(spark, tables_dir)
    zips = wh.load_zip_codes(t.patient_extract, t.county_geo)
    means = stored(feat.county_means(_features(t)), "county-means")
    tiers = mdl.county_risk_tiers(means, t.county_geo)
    return qt.resolve_county(valid, zips, t.county_geo, tiers)


def resolve_application_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County, tier and county prevalence of each valid application."""
    return _resolved(spark, tables_dir).select(
        "application_id", "zip_id", "county_id", "county_name", "risk_tier", "diabetes",
        "obesity")


def rider_advisory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wellness-rider flag for applicants in tiers 3 and up."""
    return qt.rider_advisory(_resolved(spark, tables_dir))


def default_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account that new direct policies are booked under."""
    return qt.default_account(_Load(spark, tables_dir).account)


# ---------------------------------------------------------------- jobs that write

def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, job))


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the six extracts into a new warehouse; rows written per table."""
    return pipe.load_warehouse(spark, _t(spark, tables_dir), _store(spark, "warehouse"))


def write_claims_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store loaded claims and diagnoses partitioned by service year; rows per year."""
    w = _Load(spark, tables_dir)
    return pipe.write_claims_by_year(_store(spark, "claims-by-year"), w.claim, w.claim_diagnosis)


def store_indicators_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the indicator table sorted by county, code and year; read back."""
    return rebuild_indicators(spark, tables_dir)


def refresh_county_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the county risk profile as a new snapshot; read back."""
    profile = county_risk_profile(spark, tables_dir)
    published = pipe.publish_profile(_store(spark, "profile"), profile)
    return published.select("county_id", "county_fips", "indicator_count")


def export_county_tiers_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the tier table as a headed CSV; the file read back as text."""
    tiers = county_risk_tiers(spark, tables_dir)
    path = new_run_folder(spark, "tiers-csv")
    pipe.export_csv(tiers, path)
    return pipe.read_csv_text(spark, path, tiers.columns)


def source_paths(tables_dir: str) -> dict[str, str]:
    """The delivered file of each public-health source in a tables folder."""
    return {key: table_path(tables_dir, table) for key, table in SOURCE_TABLES.items()}


def file_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256, size and line count of each public-health source file."""
    return file_fingerprint(spark, source_paths(tables_dir)).select(
        "file_name", "sha256", "byte_count", "row_count")


def stage_public_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the three staging tables with the current files; rows and nulled sentinels."""
    return pipe.restage_sources(_store(spark, "staging"), source_paths(tables_dir))


def refresh_county_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-gated refresh of indicators, profile and tiers on a new fingerprint state."""
    return pipe.refresh_county_risk(spark, _t(spark, tables_dir), _store(spark, "refresh"),
                                    source_paths(tables_dir))


def _issue(spark: SparkSession, tables_dir: str):
    t = _t(spark, tables_dir)
    store = _store(spark, "quotes")
    pipe.load_warehouse(spark, t, store)
    means = stored(feat.county_means(_features(t)), "county-means")
    tiers = mdl.county_risk_tiers(means, t.county_geo)
    return pipe.issue_policies(spark, store, t.application_intake, tiers, t.county_geo,
                               QUOTE_AS_OF)


def issue_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue approved applications into a freshly loaded warehouse; one row per policy."""
    _, policies = _issue(spark, tables_dir)
    return policies


def quote_and_issue_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote every application and issue the approved ones; one outcome per application."""
    outcomes, _ = _issue(spark, tables_dir)
    return outcomes


# ---------------------------------------------------------------- approximate monitoring

def approx_distinct_patients_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct patients per county code."""
    return sk.approx_distinct_patients_by_county(_t(spark, tables_dir).patient_extract)


def approx_claim_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate billed-amount quantiles per service year."""
    return sk.approx_claim_amount_quantiles(_t(spark, tables_dir).claim_extract)


# ---------------------------------------------------------------- extract quality

def _extracts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = _t(spark, tables_dir)
    names = ["patient_extract", "provider_extract", "claim_extract", "claim_dx_extract",
             "dx_code_extract", "condition_extract", "svi_tract", "places_tract",
             "application_intake", "county_geo"]
    return {n: getattr(t, n) for n in names}


def check_extract_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract values the warehouse would refuse."""
    return chk.check_extract_domains(_extracts(spark, tables_dir))


def check_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys occurring more than once in the extracts and intake."""
    return chk.check_duplicate_keys(_extracts(spark, tables_dir))


def check_orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract references that point to nothing."""
    return chk.check_orphan_references(_extracts(spark, tables_dir))


def _refused(t: Tables) -> DataFrame:
    parts = [
        pipe.rejections(wh.member_rejections(t.patient_extract), "patient_extract", "synthea_id"),
        pipe.rejections(wh.provider_rejections(t.provider_extract), "provider_extract",
                        "synthea_provider_id"),
        pipe.rejections(wh.code_rejections(t.dx_code_extract), "dx_code_extract", "code"),
        pipe.rejections(wh.claim_rejections(t.claim_extract), "claim_extract", "synthea_claim_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows the warehouse load refuses, counted per source table and first failed rule."""
    return _refused(_t(spark, tables_dir)).groupBy("source_table", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("record_id").alias("records"))


def quarantine_by_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extract row the warehouse load refuses, whole and with its first failed rule."""
    return _refused(_t(spark, tables_dir)).select(
        F.col("source_table").alias("table_name"), "record_id", "column_name", F.col("reason").alias("rule"), "record")
