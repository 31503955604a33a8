"""Jobs that write: the warehouse load, staging, stored layouts, exports, refresh and issuing.

All of them write through :class:`~tractwise.sources.store.TableStore`, so each step becomes
visible all at once, a stopped run leaves nothing half-written, and a rerun only adds what is
missing.
"""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tractwise import schemas as S
from tractwise.operators.dedupe import insert_if_absent
from tractwise.operators.keys import next_id
from tractwise.operators.quality import profile_columns
from tractwise.plans import features as feat
from tractwise.plans import indicators as ind
from tractwise.plans import models as mdl
from tractwise.plans import quoting as qt
from tractwise.plans import warehouse as wh
from tractwise.plans.forest import Forest
from tractwise.sources.intermediate import stored
from tractwise.sources.catalog import resolve_source, sources_frame
from tractwise.sources.fingerprints import (FINGERPRINT_SCHEMA, detect_changes, file_fingerprint,
                                            source_fingerprints, upsert_fingerprints)
from tractwise.sources.store import TableStore
from tractwise.sources.tables import Tables, scan_delivery

LOAD_ORDER = ["zip_code", "member", "member_address", "provider", "diagnosis_code", "product",
              "product_plan", "product_rider", "account", "account_member", "contract",
              "contract_party", "claim", "claim_diagnosis", "chronic_condition"]
YEAR_PARTITIONED = {"claim": ["service_year"], "claim_diagnosis": ["service_year"]}
# What each step of the load reads from the warehouse; others depend on the extracts alone.
LOAD_NEEDS = {"member_address": ["member", "zip_code"], "account": ["zip_code"], "account_member": ["member", "account"],
              "contract": ["account_member"], "contract_party": ["contract", "member"],
              "claim": ["member", "contract", "provider"], "claim_diagnosis": ["claim", "diagnosis_code"],
              "chronic_condition": ["member", "diagnosis_code"]}
QUARANTINE_SCHEMA = S._schema("source_table string, record_id string, column_name string, "
                              "reason string, record string")


def read_table(store: TableStore, table: str) -> DataFrame:
    return store.read(table, S.WAREHOUSE_SCHEMAS[table])


def _existing(store: TableStore, table: str) -> DataFrame | None:
    return store.read_or_none(table, S.WAREHOUSE_SCHEMAS[table])


def rejections(df: DataFrame, table: str, id_col: str) -> DataFrame:
    """Rows with a rejection reason: their id, the column and rule that failed, and the whole row as
    JSON (NULLs written out), so that it can be repaired and delivered again."""
    row = F.struct(*[c for c in df.columns if c not in ("reason", "reason_column")])
    return df.where(F.col("reason").isNotNull()).select(
        F.lit(table).alias("source_table"), F.col(id_col).cast("string").alias("record_id"),
        F.col("reason_column").alias("column_name"), "reason",
        F.to_json(row, {"ignoreNullFields": "false"}).alias("record"))


def new_rejections(store: TableStore, df: DataFrame, table: str, id_col: str) -> DataFrame:
    """:func:`rejections` that the quarantine does not hold yet: each refused row once, so a rerun adds nothing."""
    found = store.read_or_none("quarantine", QUARANTINE_SCHEMA)
    return insert_if_absent(found, rejections(df, table, id_col).distinct(), ["source_table", "record"])


# The column that each rule of an application is about.
APPLICATION_RULES = {"name": "last_name", "zip": "zip5", "dob": "dob", "sex": "sex", "plan": "plan_id"}


def rejected_applications(store: TableStore, validated: DataFrame) -> DataFrame:
    """Invalid applications with the first rule that each one breaks, for the quarantine."""
    column = F.coalesce(*[F.when(F.col("reason") == rule, column) for rule, column in APPLICATION_RULES.items()])
    return new_rejections(store, validated.drop("is_valid").withColumn("reason_column", column), "application_intake", "application_id")


def validate_applications(store: TableStore, applications: DataFrame, plans: DataFrame, as_of: dt.date) -> DataFrame:
    """Validity and first failing rule of every application; invalid ones go to the quarantine."""
    validated = stored(qt.validate_applications(applications, plans, as_of), "validated")
    store.write_batch({"quarantine": rejected_applications(store, validated)})
    return validated


def load_warehouse(spark: SparkSession, t: Tables, store: TableStore,
                   now: dt.datetime | None = None, until: str | None = None,
                   only: set[str] | None = None) -> DataFrame:
    """Load the extracts in dependency order; one committed batch per step.

    Each step reads the committed upstream tables, so a run stopped after any step and started
    again resumes where it stopped, and a second run over the same extracts adds nothing.
    Rejected extract rows go to the ``quarantine`` table with their reason.  ``until`` stops
    after the named step (for staged loads); ``only`` runs the named steps alone.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def get(name):
        return read_table(store, name)

    def ex(name):
        return _existing(store, name)

    def refused(df, table, id_col):
        return new_rejections(store, df, table, id_col)

    def catalog():
        existing = {n: ex(n) for n in ("product", "product_plan", "product_rider")}
        return wh.load_product_catalog(spark, {k: v for k, v in existing.items() if v is not None})

    steps = [
        ("zip_code", lambda: {"zip_code": wh.load_zip_codes(t.patient_extract, t.county_geo,
                                                            ex("zip_code"))}),
        ("member", lambda: {
            "member": wh.load_members(t.patient_extract, ex("member"), now),
            "quarantine": refused(wh.member_rejections(t.patient_extract), "patient_extract",
                                  "synthea_id")}),
        ("member_address", lambda: {"member_address": wh.load_member_addresses(
            t.patient_extract, get("member"), get("zip_code"), ex("member_address"))}),
        ("provider", lambda: {
            "provider": wh.load_providers(t.provider_extract, ex("provider")),
            "quarantine": refused(wh.provider_rejections(t.provider_extract),
                                  "provider_extract", "synthea_provider_id")}),
        ("diagnosis_code", lambda: {
            "diagnosis_code": wh.load_diagnosis_codes(t.dx_code_extract, ex("diagnosis_code")),
            "quarantine": refused(wh.code_rejections(t.dx_code_extract), "dx_code_extract",
                                  "code")}),
        ("product", catalog),
        ("account", lambda: {"account": wh.load_accounts(t.patient_extract, t.county_geo,
                                                         get("zip_code"), ex("account"))}),
        ("account_member", lambda: {"account_member": wh.load_account_members(
            t.patient_extract, get("member"), t.county_geo, get("account"),
            ex("account_member"))}),
        ("contract", lambda: {"contract": wh.load_contracts(get("account_member"),
                                                            ex("contract"))}),
        ("contract_party", lambda: {"contract_party": wh.load_contract_parties(
            get("contract"), get("member"), ex("contract_party"))}),
        ("claim", lambda: {
            "claim": wh.load_claims(t.claim_extract, get("member"), get("contract"),
                                    t.provider_extract, get("provider"), ex("claim")),
            "quarantine": refused(wh.claim_rejections(t.claim_extract), "claim_extract",
                                  "synthea_claim_id")}),
        ("claim_diagnosis", lambda: {"claim_diagnosis": wh.load_claim_diagnoses(
            t.claim_dx_extract, get("claim"), get("diagnosis_code"), ex("claim_diagnosis"))}),
        ("chronic_condition", lambda: {"chronic_condition": wh.load_chronic_conditions(
            t.condition_extract, get("member"), get("diagnosis_code"), ex("chronic_condition"),
            now)}),
    ]
    names = [name for name, _ in steps]
    names = [n for n in (names[:names.index(until) + 1] if until else names) if only is None or n in only]
    build_of, started = dict(steps), {}

    def run(name):
        for needed in LOAD_NEEDS.get(name, []):
            if needed in started:
                started[needed].result()
        store.write_batch(build_of[name](), "append", partition_by=YEAR_PARTITIONED)

    # Each step starts as soon as the tables it reads are committed, so independent ones run as
    # concurrent Spark jobs; every step commits its own batch.
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for name in names:
            started[name] = pool.submit(run, name)
        for step in started.values():
            step.result()
    return table_counts(spark, store, LOAD_ORDER)


def load_table(spark: SparkSession, t: Tables, store: TableStore, table: str) -> DataFrame:
    """One warehouse table, loaded with all it depends on as far as that is not in the store yet."""
    missing, open_ = set(), [table]
    while open_:
        name = open_.pop()
        if name not in missing and not store.committed_batches(name):
            missing.add(name)
            open_ += LOAD_NEEDS.get(name, [])
    if missing:
        load_warehouse(spark, t, store, only=missing)
    return read_table(store, table)


WAITING = ["claim_extract", "claim_dx_extract", "condition_extract"]


def _waiting_rows(t: Tables, store: TableStore) -> dict[str, DataFrame]:
    """Valid extract rows that did not load because what they belong to is not in the warehouse."""
    members, codes = read_table(store, "member"), read_table(store, "diagnosis_code").select("code", "diagnosis_code_id")
    fates = wh.classify_claims(t.claim_extract, wh.known_patients(members, read_table(store, "contract")))
    claims = read_table(store, "claim").select("claim_number", "service_year", "claim_id")
    dx = t.claim_dx_extract.dropna().withColumn("claim_number", wh.claim_number())
    patients = members.select(F.col("legacy_customer_id").alias("synthea_patient_id"), "member_id").dropna()
    rows = {"claim_extract": fates.where(F.col("fate").isin("unknown_patient", "no_contract")),
            "claim_dx_extract": dx.join(claims, ["claim_number", "service_year"], "left").join(codes, "code", "left")
            .where(F.col("claim_id").isNull() | F.col("diagnosis_code_id").isNull()),
            "condition_extract": t.condition_extract.dropna(subset=["synthea_patient_id", "code"])
            .join(patients, "synthea_patient_id", "left").join(codes, "code", "left")
            .where(F.col("member_id").isNull() | F.col("diagnosis_code_id").isNull())}
    kept = {name: S.EXTRACT_SCHEMAS[name].names for name in rows}
    # With the claim number, diagnoses stay where the join with claims has put them.
    return {name: df.select(*kept[name], *["claim_number"] * (name == "claim_dx_extract")).distinct().select(*kept[name])
            for name, df in rows.items()}


def load_delivery(spark: SparkSession, t: Tables, store: TableStore, now: dt.datetime | None = None) -> DataFrame:
    """Load a further delivery of the extracts into a warehouse in use; rows per table afterwards.

    New rows are added with ids above the highest stored ones, and stored rows stay as they are, even
    where the delivery differs.  Claims, claim diagnoses and conditions whose patient, contract, claim or
    code is still unknown wait in ``waiting_<extract>`` tables and are tried again with every later delivery,
    which need not repeat them.  Loading a delivery again adds nothing."""
    joined = copy(t)
    for name in WAITING:
        held = store.read_or_none(f"waiting_{name}", S.EXTRACT_SCHEMAS[name])
        if held is not None:
            setattr(joined, name, getattr(t, name).unionByName(held))
    counts = load_warehouse(spark, joined, store, now)
    store.write_batch({f"waiting_{name}": df for name, df in _waiting_rows(joined, store).items()}, "replace")
    return counts


def table_counts(spark: SparkSession, store: TableStore, tables: list[str]) -> DataFrame:
    """Committed rows per table, as one job over all tables (each scan reads no columns)."""
    parts = [read_table(store, name).agg(F.count(F.lit(1)).alias("rows_loaded"))
             .select(F.lit(name).alias("table_name"), "rows_loaded") for name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- stored layouts

def write_claims_by_year(store: TableStore, claims: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Write claims and their diagnoses partitioned by service year; report rows per year
    read back from the stored partitions."""
    store.write_batch({"claim": wh.conform(claims, "claim"),
                       "claim_diagnosis": wh.conform(diagnoses, "claim_diagnosis")},
                      "replace", partition_by=YEAR_PARTITIONED)
    c = read_table(store, "claim").groupBy("service_year").agg(F.count(F.lit(1)).alias("claims"))
    d = read_table(store, "claim_diagnosis").groupBy("service_year").agg(
        F.count(F.lit(1)).alias("diagnoses"))
    return (c.join(d, "service_year", "full_outer")
            .select(F.col("service_year").cast("smallint"),
                    F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
                    F.coalesce("diagnoses", F.lit(0)).cast("bigint").alias("diagnoses")))


def write_clustered(store: TableStore, indicators: DataFrame, rows_per_file: int = 5_000_000,
                    table: str = "geo_health_indicator") -> DataFrame:
    """Lay the indicator table out by county, code and year: range-partitioned on county (each
    county in one file, files covering disjoint county ranges) and sorted within each file, so
    min/max statistics let a county lookup skip unrelated files and row groups.

    The new table replaces the old one together with ``indicator_source_rows``, its rows per source."""
    batch = store.next_batch_id()
    _write_indicators(store, indicators, batch, rows_per_file, table)
    store.commit(batch, {table: "replace", "indicator_source_rows": "replace"})
    return store.read(table, S.INDICATOR_SCHEMA)


def _write_indicators(store: TableStore, indicators: DataFrame, batch: int, rows_per_file: int = 5_000_000,
                      table: str = "geo_health_indicator") -> DataFrame:
    store.write(table, cluster_by_county(indicators, rows_per_file), batch)
    written = store.read_batch(table, S.INDICATOR_SCHEMA, batch)
    store.write("indicator_source_rows", ind.indicator_counts(written), batch)
    return written


def cluster_by_county(indicators: DataFrame, rows_per_file: int = 5_000_000) -> DataFrame:
    """Range-partition on county (one file per county range) and sort within each file."""
    n = indicators.count()
    files = max(1, math.ceil(n / rows_per_file))
    return (indicators.repartitionByRange(files, "county_id")
            .sortWithinPartitions("county_id", "indicator_code", "measure_year"))


def publish_profile(store: TableStore, profile: DataFrame) -> DataFrame:
    """Write a new profile snapshot; readers switch to it only when its commit lands."""
    store.write_batch({"county_risk_profile": profile}, "replace")
    return store.read("county_risk_profile", profile.schema)


def publish_tiers(store: TableStore, tiers: DataFrame) -> DataFrame:
    """Replace the county tier table as a whole; read back."""
    store.write_batch({"county_risk_tier": tiers}, "replace")
    return store.read("county_risk_tier", tiers.schema)


def export_csv(tiers: DataFrame, path: str) -> None:
    """Headed CSV of the tier table at a new ``path``: FIPS as text, targets with two decimals,
    NULL as empty, fields with commas or quotes quoted.  The tier table has one row per county, so it is
    written as a single file."""
    cols = []
    for f in tiers.schema.fields:
        if f.name in S.TARGETS:
            value = F.col(f.name)
            cols.append(F.when(value.isNotNull(), F.format_string("%.2f", value)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    (tiers.select(*cols).coalesce(1).write.mode("errorifexists")
     .option("header", True).option("quoteAll", False).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.read.option("header", True).option("escape", '"').schema(schema).csv(path)


# ---------------------------------------------------------------- staging and refresh

def stage_svi(svi: DataFrame) -> DataFrame:
    """Staging copy of the vulnerability file: every row kept; -999 percentiles and -999 or
    NaN predictors become NULL."""
    rpl = F.col("rpl_themes")
    cols = []
    for f in svi.schema.fields:
        if f.name == "rpl_themes":
            cols.append(F.when(rpl == F.lit(S.SUPPRESSED_SENTINEL), F.lit(None))
                        .otherwise(rpl).cast(f.dataType).alias(f.name))
        elif f.name in S.ALL_PREDICTORS:
            c = F.col(f.name)
            cols.append(F.when(F.isnan(c) | (c == F.lit(S.SUPPRESSED_SENTINEL)), F.lit(None))
                        .otherwise(c).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return svi.select(*cols)


STAGING_TABLES = {"SVI": "staging_svi_tract", "PLACES": "staging_places_tract",
                  "AQI": "staging_aqi_county"}


def restage_sources(store: TableStore, source_paths: dict[str, str]) -> DataFrame:
    """Replace the staging tables of the given sources with the rows of their files (CSV or Parquet);
    report row counts and suppressed values, both counted while writing.  Each staging table is replaced atomically (readers see the old or
    the new copy); the sources are independent, so they are restaged concurrently."""
    spark, keys = store.spark, list(source_paths)
    batch_ids = {key: store.next_batch_id() for key in keys}

    def one(key):
        seen = Observation()
        suppressed = feat.suppressed_value_count() if key == "SVI" else F.max(F.lit(0))
        raw = scan_delivery(spark, source_paths[key], S.SOURCE_TABLES[key]).observe(
            seen, F.count(F.lit(1)).alias("rows"), suppressed.alias("suppressed"))
        store.write(STAGING_TABLES[key], stage_svi(raw) if key == "SVI" else raw, batch_ids[key])
        return key, int(seen.get["rows"]), int(seen.get["suppressed"] or 0)

    rows = mdl.run_concurrently(one, keys)
    for key in keys:
        store.commit(batch_ids[key], {STAGING_TABLES[key]: "replace"})
    return spark.createDataFrame(rows, "source_key string, rows_staged bigint, "
                                       "suppressed_values bigint")


STAGED_FILE_SCHEMA = S._schema("source_key string, file_path string, checksum_sha256 string, row_count bigint")


def stage_deliveries(store: TableStore, source_paths: dict[str, str]) -> DataFrame:
    """Fingerprint delivered files, replace their staging tables with their rows and profile every staged
    column.  ``staged_file`` keeps which file each staging table holds.  A missing file changes nothing and
    has no rows in the profile; a file that changes while it is staged fails the job."""
    spark = store.spark
    before = stored(source_fingerprints(file_fingerprint(spark, source_paths)), "fingerprints")
    hashes = {r["source_key"]: r["checksum_sha256"] for r in before.collect()}
    paths = {k: p for k, p in source_paths.items() if k in hashes}
    restage_sources(store, paths)
    after = source_fingerprints(file_fingerprint(spark, paths)).collect()
    changed = [r["source_key"] for r in after if r["checksum_sha256"] != hashes[r["source_key"]]]
    if changed or len(after) < len(paths):
        raise RuntimeError(f"delivered files changed while they were staged: {changed or sorted(paths)}")
    earlier = store.read("staged_file", STAGED_FILE_SCHEMA).where(~F.col("source_key").isin(list(paths)))
    store.write_batch({"staged_file": earlier.unionByName(before)}, "replace")
    profiles = [profile_columns(read_staged(store, k)).withColumnRenamed("rows", "rows_staged")
                .select(F.lit(k).alias("source_key"), "*") for k in paths]
    return reduce(DataFrame.unionByName, profiles)


def read_staged(store: TableStore, key: str) -> DataFrame:
    return store.read(STAGING_TABLES[key], S.EXTRACT_SCHEMAS[S.SOURCE_TABLES[key]])


def save_fingerprints(store: TableStore, seen: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge this run's fingerprints into the stored ones and replace these as one new snapshot; read back."""
    prior = store.read("source_fingerprint", FINGERPRINT_SCHEMA)
    store.write_batch({"source_fingerprint": upsert_fingerprints(prior, seen, now)}, "replace")
    return store.read("source_fingerprint", FINGERPRINT_SCHEMA)


FOREST, FOREST_REPORT = "diabetes_forest", "diabetes_forest_report"
INDICATOR_ROWS_SCHEMA = S._schema("source_id int, rows bigint")
MODEL_REPORT_SCHEMA = S._schema("model string, train_rows bigint, test_rows bigint, r2 double, mae double")


def write_forest(store: TableStore, fitted: mdl.Holdout, batch: int) -> None:
    """Save a fitted forest and its holdout report as parts of a batch, published by its commit."""
    fitted.model.save(f"{store.root}/{FOREST}/batch_id={batch}")
    store.write(FOREST_REPORT, mdl.holdout_report(fitted, "random_forest"), batch)


def publish_forest(store: TableStore, fitted: mdl.Holdout) -> None:
    """Replace the stored forest and its report."""
    batch = store.next_batch_id()
    write_forest(store, fitted, batch)
    store.commit(batch, {FOREST: "replace", FOREST_REPORT: "replace"})


def read_forest(store: TableStore) -> Forest | None:
    """The published forest, None before the first one."""
    batches = store.committed_batches(FOREST)
    return Forest.load(store.spark, f"{store.root}/{FOREST}/batch_id={batches[-1]}") if batches else None


def refresh_county_risk(spark: SparkSession, t: Tables, store: TableStore,
                        source_paths: dict[str, str], force: bool = False,
                        now: dt.datetime | None = None, forest: mdl.ForestSettings | None = None) -> DataFrame:
    """Change-gated refresh: fingerprint the sources, restage new and changed ones, rebuild
    indicators, republish the profile, retrain the tiers, and save fingerprints last.

    A run stopped before the fingerprints are saved is redone in full next time.  With
    ``force`` the changed sources are restaged if any, otherwise all present ones.  With ``forest``
    settings the diabetes forest is retrained too, and published with its holdout report (r2, mae) in
    the same commit as the tables (see :func:`read_forest`).
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    configured = sources_frame(spark).where(F.col("source_key").isin(list(source_paths)))
    resolved = resolve_source(configured, t.source_catalog)
    files = file_fingerprint(spark, source_paths)
    current = stored(source_fingerprints(files), "fingerprints")
    prior = store.read("source_fingerprint", FINGERPRINT_SCHEMA)
    status = detect_changes(configured, current, resolved, prior).collect()
    by_key = {r["source_key"]: r for r in status}
    present = [k for k in source_paths if by_key[k]["status"] != "missing"]
    changed = [k for k in present if by_key[k]["triggers"]]
    restage = changed if (changed or not force) else present
    staged_counts = {}
    if restage:
        staged = restage_sources(store, {k: source_paths[k] for k in restage}).collect()
        staged_counts = {r["source_key"]: r["rows_staged"] for r in staged}
        ids = {r["source_key"]: r["source_id"] for r in status}
        svi, places, aqi = (read_staged(store, k) for k in ("SVI", "PLACES", "AQI"))
        batch = store.next_batch_id()

        def indicators_and_profile():
            indicators = ind.rebuild_indicators(svi, places, aqi, t.county_geo, ids)
            written = _write_indicators(store, indicators, batch)
            store.write("county_risk_profile", ind.county_risk_profile(t.county_geo, written), batch)

        # Tiers need both tract files; until both have arrived the earlier tiers stay.
        both = all(store.committed_batches(STAGING_TABLES[k]) for k in ("SVI", "PLACES"))

        def tiers():
            means = stored(feat.county_means(feat.tract_features(svi, places)), "county-means")
            store.write("county_risk_tier", mdl.county_risk_tiers(means, t.county_geo), batch)

        def retrained():
            features = feat.select_fair_features(feat.tract_features(svi, places))
            write_forest(store, mdl.forest_holdout(features, S.APPROVED_PREDICTORS, settings=forest), batch)

        # The branches are independent Spark jobs.
        models = [tiers, *[retrained] * (forest is not None)] if both else []
        mdl.run_concurrently(lambda branch: branch(), [indicators_and_profile, *models])
        # Readers get the new indicators, profile, tiers and forest together.
        published = ["geo_health_indicator", "county_risk_profile", "indicator_source_rows", *["county_risk_tier"] * both]
        published += [FOREST, FOREST_REPORT] * (retrained in models)
        store.commit(batch, dict.fromkeys(published, "replace"))
        seen = current.join(resolved, "source_key").where(F.col("source_id").isNotNull())
        save_fingerprints(store, seen, now)
    run_status = "SUCCESS" if restage else "NO_CHANGE"
    rows = [(k, by_key[k]["source_id"], by_key[k]["status"], int(staged_counts.get(k, 0)),
             run_status) for k in source_paths]
    return spark.createDataFrame(rows, "source_key string, source_id int, status string, "
                                       "rows_staged bigint, run_status string")


# ---------------------------------------------------------------- issuing policies

ISSUED_SCHEMA = S._schema("application_id bigint, member_id bigint, contract_number string, "
                          "issued_at timestamp")


def issue_policies(spark: SparkSession, store: TableStore, applications: DataFrame,
                   tiers: DataFrame, county: DataFrame, as_of: dt.date,
                   tag: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Quote applications and issue the approved ones into the warehouse as one batch.

    Applications already issued (by id) are skipped, so a replay issues nothing.  Member ids
    continue above the warehouse's highest id in ascending application id order.  Returns the
    per-application outcome and the issued policies.
    """
    plans = read_table(store, "product_plan")
    validated = stored(qt.validate_applications(applications, plans, as_of), "validated")
    valid = validated.where(F.col("is_valid"))
    rated = qt.rate_applications(valid, as_of)
    resolved = qt.resolve_county(rated, read_table(store, "zip_code"), county, tiers)
    already = store.read("issued_application", ISSUED_SCHEMA)
    approved = (resolved.where(F.col("decision") == "APPROVED")
                .join(already.select("application_id"), "application_id", "left_anti"))
    members = read_table(store, "member")
    account = qt.default_account(read_table(store, "account"))
    issued = stored(qt.issue_plan(approved, next_id(members, "member_id"), account, as_of), "issued")
    next_ids = {"address_id": next_id(_existing(store, "member_address"), "address_id"),
                "contract_id": next_id(_existing(store, "contract"), "contract_id"),
                "premium_id": next_id(_existing(store, "contract_premium"), "premium_id")}
    rows = qt.policy_rows(issued, next_ids)
    frames = {name: wh.conform(df, name) for name, df in rows.items()}
    frames["quarantine"] = rejected_applications(store, validated)
    frames["issued_application"] = issued.select(
        "application_id", "member_id", "contract_number", F.current_timestamp().alias("issued_at"))
    if tag is None or not store.has_tag(tag):
        store.write_batch(frames, "append", tag=tag)
    all_issued = store.read("issued_application", ISSUED_SCHEMA)
    outcomes = qt.quote_outcomes(validated, rated, all_issued)
    policies = issued.select("application_id", "member_id", "contract_number", "account_id",
                             "monthly_premium", "annual_premium", "address_written")
    return outcomes, policies
