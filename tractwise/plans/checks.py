"""Pre-load data-quality reports over the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.quality import (check_domains, check_foreign_keys, check_unique,
                                         required, too_long, unknown_label)
from tractwise.plans.warehouse import claim_number
from tractwise.schemas import VALID_SEX_LABELS

# Column rules per extract: required fields and the warehouse's text lengths.
DOMAIN_RULES = {
    "patient_extract": lambda: [
        required("last_name"), required("first_name"), required("dob"),
        too_long("synthea_id", 40), too_long("last_name", 60), too_long("first_name", 60),
        too_long("middle_initial", 1), too_long("county_fips", 5), too_long("zip5", 5),
        too_long("city", 80), too_long("address1", 120),
        unknown_label("sex", VALID_SEX_LABELS)],
    "provider_extract": lambda: [
        required("npi"), required("provider_name"), too_long("npi", 10),
        too_long("provider_name", 160)],
    "claim_extract": lambda: [
        required("service_year"), required("claim_date"), required("status"),
        too_long("synthea_claim_id", 40)],
    "dx_code_extract": lambda: [
        required("is_chronic"), too_long("code", 20), too_long("short_desc", 200),
        too_long("condition_family", 60)],
}


def check_extract_domains(extracts: dict[str, DataFrame]) -> DataFrame:
    """Values the warehouse would refuse, one row per (table, record, column, rule)."""
    parts = [check_domains(extracts[name], name, rules())
             for name, rules in DOMAIN_RULES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_duplicate_keys(extracts: dict[str, DataFrame]) -> DataFrame:
    """Natural keys occurring in more than one row, before loading."""
    claim_no = claim_number()
    specs = [
        ("patient_extract", F.col("synthea_id"), [F.col("synthea_id")]),
        ("provider_extract", F.col("npi"), [F.col("npi")]),
        ("claim_extract", F.concat_ws("|", claim_no, F.col("service_year").cast("string")),
         [claim_no, F.col("service_year")]),
        ("dx_code_extract", F.col("code"), [F.col("code")]),
        ("svi_tract", F.col("tract_fips"), [F.col("tract_fips")]),
        ("application_intake", F.col("application_id").cast("string"), [F.col("application_id")]),
    ]
    parts = [check_unique(extracts[t], t, key, parts) for t, key, parts in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "key_value", F.col("rows").cast("bigint"))


def check_orphan_references(extracts: dict[str, DataFrame]) -> DataFrame:
    """References from one extract to another that point to nothing."""
    e = extracts
    claim_key = [claim_number(), F.col("service_year")]
    specs = [
        ("claim_patient", e["claim_extract"], [F.col("synthea_patient_id")],
         e["patient_extract"], [F.col("synthea_id")]),
        ("claim_provider", e["claim_extract"], [F.col("synthea_provider_id")],
         e["provider_extract"], [F.col("synthea_provider_id")]),
        ("dx_claim", e["claim_dx_extract"], claim_key, e["claim_extract"], claim_key),
        ("dx_code", e["claim_dx_extract"], [F.col("code")], e["dx_code_extract"], [F.col("code")]),
        ("condition_patient", e["condition_extract"], [F.col("synthea_patient_id")],
         e["patient_extract"], [F.col("synthea_id")]),
        ("condition_code", e["condition_extract"], [F.col("code")],
         e["dx_code_extract"], [F.col("code")]),
        ("places_tract", e["places_tract"], [F.col("tract_fips")],
         e["svi_tract"], [F.col("tract_fips")]),
        ("patient_county", e["patient_extract"], [F.col("county_fips")],
         e["county_geo"], [F.col("county_fips")]),
    ]
    parts = [check_foreign_keys(child, parent, cc, pc, rel) for rel, child, cc, parent, pc in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("relation", "child_key", F.col("rows").cast("bigint"))


CHECK_EXTRACT_DOMAINS_SQL = """
WITH v AS (
    SELECT 'patient_extract' AS table_name, synthea_id AS record_id, c AS column_name, r AS rule
    FROM patient_extract, (VALUES
        ('last_name', 'required'), ('first_name', 'required'), ('dob', 'required'),
        ('synthea_id', 'too_long'), ('last_name', 'too_long'), ('first_name', 'too_long'),
        ('middle_initial', 'too_long'), ('county_fips', 'too_long'), ('zip5', 'too_long'),
        ('city', 'too_long'), ('address1', 'too_long'), ('sex', 'unknown_label')) t(c, r)
    WHERE (c, r) IN (('last_name', 'required')) AND last_name IS NULL
       OR (c, r) IN (('first_name', 'required')) AND first_name IS NULL
       OR (c, r) IN (('dob', 'required')) AND dob IS NULL
       OR (c, r) IN (('synthea_id', 'too_long')) AND length(synthea_id) > 40
       OR (c, r) IN (('last_name', 'too_long')) AND length(last_name) > 60
       OR (c, r) IN (('first_name', 'too_long')) AND length(first_name) > 60
       OR (c, r) IN (('middle_initial', 'too_long')) AND length(middle_initial) > 1
       OR (c, r) IN (('county_fips', 'too_long')) AND length(county_fips) > 5
       OR (c, r) IN (('zip5', 'too_long')) AND length(zip5) > 5
       OR (c, r) IN (('city', 'too_long')) AND length(city) > 80
       OR (c, r) IN (('address1', 'too_long')) AND length(address1) > 120
       OR (c, r) IN (('sex', 'unknown_label')) AND sex IS NOT NULL AND sex NOT IN ('M', 'F', 'U')
    UNION ALL
    SELECT 'provider_extract', synthea_provider_id, c, r
    FROM provider_extract, (VALUES ('npi', 'required'), ('provider_name', 'required'),
                                   ('npi', 'too_long'), ('provider_name', 'too_long')) t(c, r)
    WHERE (c, r) IN (('npi', 'required')) AND npi IS NULL
       OR (c, r) IN (('provider_name', 'required')) AND provider_name IS NULL
       OR (c, r) IN (('npi', 'too_long')) AND length(npi) > 10
       OR (c, r) IN (('provider_name', 'too_long')) AND length(provider_name) > 160
    UNION ALL
    SELECT 'claim_extract', synthea_claim_id, c, r
    FROM claim_extract, (VALUES ('service_year', 'required'), ('claim_date', 'required'),
                                ('status', 'required'), ('synthea_claim_id', 'too_long')) t(c, r)
    WHERE (c, r) IN (('service_year', 'required')) AND service_year IS NULL
       OR (c, r) IN (('claim_date', 'required')) AND claim_date IS NULL
       OR (c, r) IN (('status', 'required')) AND status IS NULL
       OR (c, r) IN (('synthea_claim_id', 'too_long')) AND length(synthea_claim_id) > 40
    UNION ALL
    SELECT 'dx_code_extract', code, c, r
    FROM dx_code_extract, (VALUES ('is_chronic', 'required'), ('code', 'too_long'),
                                  ('short_desc', 'too_long'),
                                  ('condition_family', 'too_long')) t(c, r)
    WHERE (c, r) IN (('is_chronic', 'required')) AND is_chronic IS NULL
       OR (c, r) IN (('code', 'too_long')) AND length(code) > 20
       OR (c, r) IN (('short_desc', 'too_long')) AND length(short_desc) > 200
       OR (c, r) IN (('condition_family', 'too_long')) AND length(condition_family) > 60
)
SELECT DISTINCT * FROM v
"""

CHECK_DUPLICATE_KEYS_SQL = """
SELECT 'patient_extract' AS table_name, synthea_id AS key_value, count(*) AS rows
FROM patient_extract WHERE synthea_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'provider_extract', npi, count(*) FROM provider_extract
WHERE npi IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'claim_extract', left(synthea_claim_id, 24) || '|' || CAST(service_year AS VARCHAR), count(*)
FROM claim_extract WHERE synthea_claim_id IS NOT NULL AND service_year IS NOT NULL
GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'dx_code_extract', code, count(*) FROM dx_code_extract
WHERE code IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'svi_tract', tract_fips, count(*) FROM svi_tract
WHERE tract_fips IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'application_intake', CAST(application_id AS VARCHAR), count(*) FROM application_intake
WHERE application_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

CHECK_ORPHAN_REFERENCES_SQL = """
SELECT 'claim_patient' AS relation, synthea_patient_id AS child_key, count(*) AS rows
FROM claim_extract c WHERE synthea_patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patient_extract p WHERE p.synthea_id = c.synthea_patient_id)
GROUP BY 2
UNION ALL
SELECT 'claim_provider', synthea_provider_id, count(*)
FROM claim_extract c WHERE synthea_provider_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM provider_extract p
                  WHERE p.synthea_provider_id = c.synthea_provider_id)
GROUP BY 2
UNION ALL
SELECT 'dx_claim', left(synthea_claim_id, 24) || '|' || CAST(service_year AS VARCHAR), count(*)
FROM claim_dx_extract d WHERE service_year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM claim_extract c
                  WHERE left(c.synthea_claim_id, 24) = left(d.synthea_claim_id, 24)
                    AND c.service_year = d.service_year)
GROUP BY 2
UNION ALL
SELECT 'dx_code', code, count(*) FROM claim_dx_extract d WHERE code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dx_code_extract x WHERE x.code = d.code)
GROUP BY 2
UNION ALL
SELECT 'condition_patient', synthea_patient_id, count(*) FROM condition_extract c
WHERE NOT EXISTS (SELECT 1 FROM patient_extract p WHERE p.synthea_id = c.synthea_patient_id)
GROUP BY 2
UNION ALL
SELECT 'condition_code', code, count(*) FROM condition_extract c WHERE code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dx_code_extract x WHERE x.code = c.code)
GROUP BY 2
UNION ALL
SELECT 'places_tract', tract_fips, count(*) FROM places_tract p
WHERE NOT EXISTS (SELECT 1 FROM svi_tract s WHERE s.tract_fips = p.tract_fips)
GROUP BY 2
UNION ALL
SELECT 'patient_county', county_fips, count(*) FROM patient_extract p
WHERE county_fips IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM county_geo c WHERE c.county_fips = p.county_fips)
GROUP BY 2
"""
