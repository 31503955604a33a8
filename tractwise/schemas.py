"""Declared schemas of the raw extracts and the business constants the jobs default to."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "smallint": T.ShortType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
    "date": T.DateType(), "timestamp": T.TimestampType(),
}


def parse_type(name: str) -> T.DataType:
    name = name.strip().lower()
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _schema(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type, ..."`` (no session needed)."""
    fields, depth, current = [], 0, ""
    for ch in spec + ",":
        if ch == "," and depth == 0:
            col, typ = current.strip().split(None, 1)
            fields.append(T.StructField(col, parse_type(typ), True))
            current = ""
            continue
        depth += {"(": 1, ")": -1}.get(ch, 0)
        current += ch
    return T.StructType(fields)


# Raw inputs, one declared schema each; reads enforce them so a drifted file fails loudly.
EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "county_geo": _schema(
        "county_id int, county_fips string, county_name string, state_id smallint, "
        "state_code string, state_fips string, state_name string"),
    "source_catalog": _schema(
        "source_id int, source_name string, publisher string, source_url string, lake_zone string, "
        "refresh_cadence string, contains_phi boolean, quality_status string, "
        "last_ingested_at timestamp, notes string"),
    "dx_code_extract": _schema(
        "code string, short_desc string, is_chronic boolean, condition_family string"),
    "aqi_county": _schema(
        "county_name string, year int, median_aqi int, max_aqi int, good_days int, "
        "unhealthy_days int, very_unhealthy_days int, hazardous_days int, days_pm25 int, "
        "days_ozone int"),
    "patient_extract": _schema(
        "synthea_id string, last_name string, first_name string, middle_initial string, dob date, "
        "sex string, county_fips string, zip5 string, city string, address1 string, "
        "deceased_date date"),
    "provider_extract": _schema(
        "synthea_provider_id string, npi string, provider_name string"),
    "claim_extract": _schema(
        "synthea_claim_id string, synthea_patient_id string, synthea_provider_id string, "
        "service_year smallint, claim_date date, status string, billed_amount decimal(14,2), "
        "allowed_amount decimal(14,2), paid_amount decimal(14,2)"),
    "claim_dx_extract": _schema(
        "synthea_claim_id string, service_year smallint, code string, sequence_number smallint"),
    "condition_extract": _schema(
        "synthea_patient_id string, code string, onset_date date, resolved_date date"),
    "svi_tract": _schema(
        "tract_fips string, county_fips string, county_name string, total_pop bigint, "
        "rpl_themes decimal(9,4), ep_pov150 double, ep_unemp double, ep_hburd double, "
        "ep_nohsdp double, ep_uninsur double, ep_age65 double, ep_age17 double, ep_crowd double, "
        "ep_noveh double, ep_noint double, ep_minrty double, ep_limeng double, ep_disabl double, "
        "ep_sngpnt double"),
    "places_tract": _schema(
        "tract_fips string, county_fips string, measure_id string, measure_name string, "
        "unit string, year smallint, data_value decimal(9,2), low_confidence_limit decimal(9,2), "
        "high_confidence_limit decimal(9,2), total_pop bigint"),
    "application_intake": _schema(
        "application_id bigint, first_name string, last_name string, sex string, dob date, "
        "address string, zip5 string, plan_id int, submitted_at timestamp"),
}

# Approved model predictors (deprivation, age and access measures), in modelling order.
APPROVED_PREDICTORS = [
    "ep_pov150", "ep_unemp", "ep_hburd", "ep_nohsdp", "ep_uninsur",
    "ep_age65", "ep_age17", "ep_crowd", "ep_noveh", "ep_noint",
]
# Predictors excluded from production models by fairness policy: race, language, disability,
# single parents.
EXCLUDED_PREDICTORS = ["ep_minrty", "ep_limeng", "ep_disabl", "ep_sngpnt"]
ALL_PREDICTORS = APPROVED_PREDICTORS + EXCLUDED_PREDICTORS

# Disease prevalence targets; diabetes is the primary one.
TARGETS = ["diabetes", "obesity", "bphigh", "chd", "stroke", "copd", "cancer"]
# Tract measures pivoted from the long prevalence file (lower-cased measure ids).
PLACES_MEASURES = ["DIABETES", "OBESITY", "BPHIGH", "CHD", "STROKE", "COPD", "CANCER",
                   "CSMOKING", "LPA"]

# Catalog name prefixes of the three public-health sources.
SOURCE_PREFIXES = {
    "SVI": "CDC/ATSDR Social Vulnerability",
    "PLACES": "CDC PLACES",
    "AQI": "EPA Annual AQI",
}
SOURCE_TABLES = {"SVI": "svi_tract", "PLACES": "places_tract", "AQI": "aqi_county"}

# County indicator definitions written by the rollups.
SVI_INDICATOR = ("SVI_OVERALL", "Overall Social Vulnerability Index (percentile rank)",
                 "percentile")
SVI_MEASURE_YEAR = 2025
AQI_INDICATOR = ("AQI_MEDIAN", "Median Air Quality Index", "AQI")
SUPPRESSED_SENTINEL = -999

# Fields of delivered CSV files that stand for a missing value, besides empty ones.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>", "#NA", "#N/A",
                  "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

# Wide risk-profile columns: indicator code -> profile column, in profile order.
PROFILE_MEASURES = [
    ("DIABETES", "diabetes_pct"), ("OBESITY", "obesity_pct"), ("BPHIGH", "high_bp_pct"),
    ("CHD", "chd_pct"), ("STROKE", "stroke_pct"), ("COPD", "copd_pct"),
    ("CANCER", "cancer_pct"), ("CSMOKING", "smoking_pct"), ("LPA", "no_phys_activity_pct"),
    ("SVI_OVERALL", "svi_overall"), ("AQI_MEDIAN", "aqi_median"),
    ("AQI_UNHEALTHY_DAYS", "aqi_unhealthy_days"),
]

INDICATOR_SCHEMA = _schema(
    "indicator_id bigint, county_id int, source_id int, indicator_code string, "
    "indicator_name string, measure_year smallint, value_numeric decimal(14,5), unit string")

# Quoting rules: monthly base rate and age-band factors (upper age bound exclusive, factor).
BASE_MONTHLY_RATE = Decimal("380.00")
AGE_BANDS = [(30, Decimal("0.85")), (40, Decimal("1.00")), (50, Decimal("1.25")),
             (60, Decimal("1.60"))]
TOP_AGE_FACTOR = Decimal("2.10")
REFER_AGE = 70
RIDER_MIN_TIER = 3
VALID_SEX_LABELS = ["M", "F", "U"]
EARLIEST_BIRTH = dt.date(1920, 1, 1)

# Seeded product catalog: one health product, its standard group plan and a base rider.
PRODUCT_LINE = "HEALTH"
PLAN_CODE = "NYGHS"
PLAN_NAME = "NY Group Health Standard"
RIDER_NAME = "BASE"

# Synthetic-load defaults.
ENROLMENT_START = dt.date(2022, 1, 1)
ADDRESS_DEFAULT_START = dt.date(2000, 1, 1)
ACCOUNT_SUFFIX = " Regional Employer Group"
ACCOUNT_COMPANY = "SYN"
GROUP_PREMIUM = Decimal("450.00")
GROUP_DEDUCTIBLE = Decimal("1500.00")
GROUP_OOP_MAX = Decimal("6000.00")
CLAIM_NUMBER_LENGTH = 24
CONDITION_ORIGIN = "SYNTHEA_CONDITIONS"
ZIP_STATE_PREFIX = "36"

# Warehouse tables as stored (logical schema); loaders conform their output to these.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "zip_code": _schema("zip_id int, zip5 string, primary_county_id int, state_id smallint"),
    "member": _schema(
        "member_id bigint, cust_last_name string, cust_first_name string, "
        "cust_middle_initial string, cust_suffix string, cust_dob date, legacy_customer_id string, "
        "ssn_tin_hash string, sex string, email_address string, preferred_language string, "
        "deceased_date date, created_at timestamp"),
    "member_address": _schema(
        "address_id bigint, member_id bigint, address_line1 string, address_line2 string, "
        "city string, zip_id int, effective_from date, effective_to date"),
    "provider": _schema(
        "provider_id bigint, npi string, provider_name string, taxonomy_code string, "
        "specialty string, zip_id int, is_aco boolean"),
    "diagnosis_code": _schema(
        "diagnosis_code_id int, system string, code string, short_desc string, long_desc string, "
        "is_chronic boolean, condition_family string"),
    "product": _schema("product_id smallint, line_of_business string, description string"),
    "product_plan": _schema(
        "plan_id int, product_id smallint, series_name string, plan_name string, plan_code string, "
        "description string, ratebook_location_code string"),
    "product_rider": _schema(
        "rider_id int, plan_id int, rider_name string, description string, "
        "annualized_premium decimal(12,2)"),
    "account": _schema(
        "account_id bigint, account_name string, account_name2 string, company_code string, "
        "tax_id_number string, group_number string, location_address1 string, "
        "location_city string, zip_id int, number_of_employees int, sic_code string, "
        "industry_description string, status string, status_date date, "
        "plan_year_start_date date, plan_year_end_date date, annualized_premium decimal(14,2), "
        "total_policy_count int"),
    "account_member": _schema(
        "account_id bigint, member_id bigint, effective_from date, effective_to date, "
        "department_name string"),
    "contract": _schema(
        "contract_id bigint, contract_number string, plan_id int, account_id bigint, "
        "status string, coverage_type string, billing_method string, modal_premium decimal(12,2), "
        "effective_date date, expiration_date date, in_force_flag boolean, "
        "deductible_amount decimal(12,2), oop_maximum decimal(12,2), member_id bigint"),
    "contract_party": _schema(
        "contract_id bigint, member_id bigint, role string, effective_from date, "
        "effective_to date"),
    "contract_premium": _schema(
        "premium_id bigint, contract_id bigint, rider_id int, premium_code string, "
        "annualized_premium decimal(12,2), process_date date, app_sign_date date"),
    "claim": _schema(
        "claim_id bigint, claim_number string, contract_id bigint, member_id bigint, "
        "provider_id bigint, claim_date date, admission_date date, discharge_date date, "
        "settlement_date date, status string, billed_amount decimal(14,2), "
        "allowed_amount decimal(14,2), paid_amount decimal(14,2), is_readmission boolean, "
        "service_year smallint"),
    "claim_diagnosis": _schema(
        "claim_id bigint, diagnosis_code_id int, sequence_number smallint, poa_indicator string, "
        "service_year smallint"),
    "chronic_condition": _schema(
        "condition_id bigint, member_id bigint, diagnosis_code_id int, onset_date date, "
        "resolved_date date, confidence decimal(4,3), derived_from string, asserted_at timestamp"),
}

# Natural keys that make each load repeatable (matched NULL-safely), and the id each table gets.
NATURAL_KEYS: dict[str, list[str]] = {
    "zip_code": ["zip5"],
    "member": ["legacy_customer_id"],
    "member_address": ["member_id", "zip_id", "effective_from"],
    "provider": ["npi"],
    "diagnosis_code": ["system", "code"],
    "product": ["line_of_business"],
    "product_plan": ["product_id", "plan_code"],
    "product_rider": ["plan_id", "rider_name"],
    "account": ["account_name", "company_code"],
    "account_member": ["account_id", "member_id", "effective_from"],
    "contract": ["contract_number"],
    "contract_party": ["contract_id", "member_id", "role", "effective_from"],
    "claim": ["claim_number", "service_year"],
    "claim_diagnosis": ["claim_id", "diagnosis_code_id", "sequence_number", "service_year"],
    "chronic_condition": ["member_id", "diagnosis_code_id", "onset_date"],
}
