"""Reference SQL (DuckDB) for a load into an empty warehouse, one statement per table.

An independent statement of what each loader writes, used by the tests.  ``WAREHOUSE_CTES`` is
the chain; each constant selects one table from it.
"""

WAREHOUSE_CTES = """
WITH zips AS (
    SELECT CAST(row_number() OVER (ORDER BY zip5) AS INTEGER) AS zip_id, zip5,
           primary_county_id, state_id
    FROM (SELECT p.zip5, min(c.county_id) AS primary_county_id,
                 arg_min(c.state_id, c.county_id) AS state_id
          FROM patient_extract p JOIN county_geo c ON c.county_fips = p.county_fips
          WHERE p.zip5 IS NOT NULL AND p.zip5 <> '00000' AND starts_with(p.county_fips, '36')
          GROUP BY p.zip5)
), valid_patients AS (
    SELECT * FROM patient_extract
    WHERE synthea_id IS NOT NULL AND last_name IS NOT NULL AND first_name IS NOT NULL
      AND dob IS NOT NULL AND (sex IS NULL OR sex IN ('M', 'F', 'U'))
      AND length(synthea_id) <= 40 AND length(last_name) <= 60 AND length(first_name) <= 60
      AND coalesce(length(middle_initial), 0) <= 1
), members AS (
    SELECT CAST(row_number() OVER (ORDER BY synthea_id) AS BIGINT) AS member_id,
           synthea_id AS legacy_customer_id, last_name AS cust_last_name,
           first_name AS cust_first_name, middle_initial AS cust_middle_initial,
           dob AS cust_dob, sex, deceased_date
    FROM (SELECT DISTINCT ON (synthea_id) * FROM valid_patients
          ORDER BY synthea_id, last_name NULLS LAST, first_name NULLS LAST,
                   middle_initial NULLS LAST, dob NULLS LAST, sex NULLS LAST,
                   county_fips NULLS LAST, zip5 NULLS LAST, city NULLS LAST,
                   address1 NULLS LAST, deceased_date NULLS LAST)
), addresses AS (
    SELECT CAST(row_number() OVER (ORDER BY member_id, zip_id, effective_from) AS BIGINT)
               AS address_id, member_id, address_line1, city, zip_id, effective_from
    FROM (SELECT DISTINCT ON (m.member_id, z.zip_id, coalesce(p.dob, DATE '2000-01-01'))
                 m.member_id, z.zip_id, coalesce(p.dob, DATE '2000-01-01') AS effective_from,
                 p.address1 AS address_line1, p.city
          FROM patient_extract p
          JOIN members m ON m.legacy_customer_id = p.synthea_id
          JOIN zips z ON z.zip5 = p.zip5
          ORDER BY m.member_id, z.zip_id, coalesce(p.dob, DATE '2000-01-01'),
                   p.address1 NULLS LAST, p.city NULLS LAST)
), providers AS (
    SELECT CAST(row_number() OVER (ORDER BY npi) AS BIGINT) AS provider_id, npi,
           provider_name, false AS is_aco
    FROM (SELECT DISTINCT ON (npi) npi, provider_name FROM provider_extract
          WHERE npi IS NOT NULL AND length(npi) <= 10 AND provider_name IS NOT NULL
            AND length(provider_name) <= 160
          ORDER BY npi, synthea_provider_id)
), codes AS (
    SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS diagnosis_code_id,
           'SNOMED' AS system, code, short_desc, is_chronic,
           nullif(condition_family, '') AS condition_family
    FROM (SELECT DISTINCT ON (code) * FROM dx_code_extract
          WHERE code IS NOT NULL AND length(code) <= 20 AND is_chronic IS NOT NULL
          ORDER BY code, short_desc NULLS LAST, is_chronic NULLS LAST,
                   condition_family NULLS LAST)
), accounts AS (
    SELECT CAST(row_number() OVER (ORDER BY county_id) AS BIGINT) AS account_id,
           county_name || ' Regional Employer Group' AS account_name, 'SYN' AS company_code,
           county_name AS location_city, zip_id, 'ACTIVE' AS status
    FROM (SELECT DISTINCT ON (c.county_name) c.county_id, c.county_name, z.zip_id
          FROM county_geo c
          JOIN (SELECT primary_county_id, min(zip_id) AS zip_id FROM zips
                GROUP BY primary_county_id) z ON z.primary_county_id = c.county_id
          WHERE c.county_fips IN (SELECT county_fips FROM patient_extract)
          ORDER BY c.county_name, c.county_id)
), account_members AS (
    SELECT DISTINCT a.account_id, m.member_id, DATE '2022-01-01' AS effective_from
    FROM patient_extract p
    JOIN members m ON m.legacy_customer_id = p.synthea_id
    JOIN county_geo c ON c.county_fips = p.county_fips
    JOIN accounts a ON a.account_name = c.county_name || ' Regional Employer Group'
), contracts AS (
    SELECT CAST(row_number() OVER (ORDER BY member_id) AS BIGINT) AS contract_id,
           printf('SYN-%08d', member_id) AS contract_number,
           member_id, 1 AS plan_id, account_id, 'ACTIVE' AS status,
           'INDIVIDUAL' AS coverage_type, 'GROUP_BILL' AS billing_method,
           CAST(450 AS DECIMAL(12,2)) AS modal_premium,
           CAST(1500 AS DECIMAL(12,2)) AS deductible_amount,
           CAST(6000 AS DECIMAL(12,2)) AS oop_maximum, DATE '2022-01-01' AS effective_date,
           true AS in_force_flag
    FROM (SELECT member_id, min(account_id) AS account_id FROM account_members GROUP BY member_id)
), eligible_claims AS (
    SELECT x.*, left(x.synthea_claim_id, 24) AS claim_number, m.member_id, k.contract_id
    FROM claim_extract x
    JOIN members m ON m.legacy_customer_id = x.synthea_patient_id
    JOIN contracts k ON k.member_id = m.member_id
    WHERE x.synthea_claim_id IS NOT NULL AND length(x.synthea_claim_id) <= 40
      AND x.service_year IS NOT NULL AND x.claim_date IS NOT NULL AND x.status IS NOT NULL
), claims AS (
    SELECT CAST(row_number() OVER (ORDER BY w.service_year, w.claim_number) AS BIGINT) AS claim_id,
           w.service_year, w.claim_number, w.contract_id, w.member_id, p.provider_id,
           w.claim_date, w.status, w.billed_amount, w.allowed_amount, w.paid_amount,
           false AS is_readmission
    FROM (SELECT DISTINCT ON (claim_number, service_year) * FROM eligible_claims
          ORDER BY claim_number, service_year, synthea_claim_id, synthea_patient_id NULLS LAST,
                   synthea_provider_id NULLS LAST, claim_date NULLS LAST, status NULLS LAST,
                   billed_amount NULLS LAST, allowed_amount NULLS LAST, paid_amount NULLS LAST) w
    LEFT JOIN (SELECT e.synthea_provider_id, p.provider_id
               FROM provider_extract e JOIN providers p ON p.npi = e.npi) p
      ON p.synthea_provider_id = w.synthea_provider_id
), claim_dx AS (
    SELECT DISTINCT c.claim_id, c.service_year, k.diagnosis_code_id, d.sequence_number
    FROM claim_dx_extract d
    JOIN claims c ON c.claim_number = left(d.synthea_claim_id, 24)
                 AND c.service_year = d.service_year
    JOIN codes k ON k.code = d.code
    WHERE d.code IS NOT NULL AND d.sequence_number IS NOT NULL
), conditions AS (
    SELECT CAST(row_number() OVER (ORDER BY member_id, diagnosis_code_id,
                                            onset_date NULLS FIRST) AS BIGINT) AS condition_id,
           member_id, diagnosis_code_id, onset_date, resolved_date,
           CAST(1 AS DECIMAL(4,3)) AS confidence, 'SYNTHEA_CONDITIONS' AS derived_from
    FROM (SELECT DISTINCT ON (m.member_id, k.diagnosis_code_id, x.onset_date)
                 m.member_id, k.diagnosis_code_id, x.onset_date, x.resolved_date
          FROM condition_extract x
          JOIN members m ON m.legacy_customer_id = x.synthea_patient_id
          JOIN codes k ON k.code = x.code
          ORDER BY m.member_id, k.diagnosis_code_id, x.onset_date, x.resolved_date NULLS LAST)
)
"""

LOAD_ZIP_CODES_SQL = WAREHOUSE_CTES + "SELECT * FROM zips"
LOAD_MEMBERS_SQL = WAREHOUSE_CTES + "SELECT * FROM members"
LOAD_MEMBER_ADDRESSES_SQL = WAREHOUSE_CTES + "SELECT * FROM addresses"
LOAD_PROVIDERS_SQL = WAREHOUSE_CTES + "SELECT * FROM providers"
LOAD_DIAGNOSIS_CODES_SQL = WAREHOUSE_CTES + "SELECT * FROM codes"
LOAD_ACCOUNTS_SQL = WAREHOUSE_CTES + "SELECT * FROM accounts"
LOAD_ACCOUNT_MEMBERS_SQL = WAREHOUSE_CTES + "SELECT * FROM account_members"
LOAD_CONTRACTS_SQL = WAREHOUSE_CTES + """
SELECT contract_id, contract_number, member_id, plan_id, account_id, status, coverage_type,
       billing_method, modal_premium, deductible_amount, oop_maximum, effective_date,
       in_force_flag
FROM contracts"""
LOAD_CONTRACT_PARTIES_SQL = WAREHOUSE_CTES + """
SELECT contract_id, member_id, 'INSURED' AS role, DATE '2022-01-01' AS effective_from
FROM contracts"""
LOAD_CLAIMS_SQL = WAREHOUSE_CTES + "SELECT * FROM claims"
LOAD_CLAIM_DIAGNOSES_SQL = WAREHOUSE_CTES + "SELECT * FROM claim_dx"
LOAD_CHRONIC_CONDITIONS_SQL = WAREHOUSE_CTES + "SELECT * FROM conditions"
MEMBER_COUNTIES_SQL = WAREHOUSE_CTES + """
SELECT DISTINCT a.member_id, c.county_id, c.county_fips, c.state_code
FROM addresses a JOIN zips z ON z.zip_id = a.zip_id
JOIN county_geo c ON c.county_id = z.primary_county_id"""
CLAIM_LOAD_LOSSES_SQL = WAREHOUSE_CTES + """
, fates AS (
    SELECT CASE
             WHEN x.synthea_claim_id IS NULL OR x.service_year IS NULL OR x.claim_date IS NULL
                  OR x.status IS NULL OR length(x.synthea_claim_id) > 40 THEN 'invalid'
             WHEN m.member_id IS NULL THEN 'unknown_patient'
             WHEN k.contract_id IS NULL THEN 'no_contract'
             ELSE 'eligible' END AS fate
    FROM claim_extract x
    LEFT JOIN members m ON m.legacy_customer_id = x.synthea_patient_id
    LEFT JOIN contracts k ON k.member_id = m.member_id
)
SELECT fate AS reason, count(*) AS rows FROM fates WHERE fate <> 'eligible' GROUP BY fate
UNION ALL SELECT 'loaded', count(*) FROM claims
UNION ALL SELECT 'merged', (SELECT count(*) FROM fates WHERE fate = 'eligible')
                           - (SELECT count(*) FROM claims)
"""
CLAIM_NUMBER_COLLISIONS_SQL = """
SELECT left(synthea_claim_id, 24) AS claim_number, service_year,
       count(DISTINCT synthea_claim_id) AS distinct_ids, min(synthea_claim_id) AS survivor
FROM claim_extract
WHERE synthea_claim_id IS NOT NULL AND service_year IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT synthea_claim_id) > 1
"""
DEDUPE_PATIENT_EXTRACT_SQL = """
SELECT DISTINCT ON (synthea_id) * FROM patient_extract
ORDER BY synthea_id, last_name NULLS LAST, first_name NULLS LAST, middle_initial NULLS LAST,
         dob NULLS LAST, sex NULLS LAST, county_fips NULLS LAST, zip5 NULLS LAST,
         city NULLS LAST, address1 NULLS LAST, deceased_date NULLS LAST
"""
DEFAULT_ACCOUNT_SQL = WAREHOUSE_CTES + """
SELECT min(account_id) AS account_id FROM accounts HAVING min(account_id) IS NOT NULL"""
