"""The tract modelling table and its profiles: cleaning, pivoting, joining, splitting, scaling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.numeric import null_sentinel, round_half_even
from tractwise.operators.keys import assign_surrogate_keys
from tractwise.schemas import (ALL_PREDICTORS, APPROVED_PREDICTORS, PLACES_MEASURES,
                               SUPPRESSED_SENTINEL, TARGETS)

SVI_ID_COLUMNS = ["tract_fips", "county_fips", "county_name", "total_pop"]
MEASURE_COLUMNS = [m.lower() for m in PLACES_MEASURES]


def clean_svi_values(svi: DataFrame) -> DataFrame:
    """One row per tract; suppressed (-999), NaN and NULL predictor values become NULL."""
    rpl = F.col("rpl_themes")
    cleaned = svi.dropDuplicates(["tract_fips"]).select(
        *SVI_ID_COLUMNS,
        F.when(rpl == F.lit(SUPPRESSED_SENTINEL), F.lit(None)).otherwise(rpl)
        .cast("double").alias("rpl_themes"),
        *[null_sentinel(F.col(c)).cast("double").alias(c) for c in ALL_PREDICTORS])
    return cleaned


def suppressed_value_count() -> Column:
    """Values nulled by :func:`clean_svi_values`, as an aggregate over the delivered rows."""
    hits = [F.when(F.col("rpl_themes") == F.lit(SUPPRESSED_SENTINEL), 1).otherwise(0)]
    hits += [F.when(F.isnan(c) | (F.col(c) == F.lit(SUPPRESSED_SENTINEL)), 1).otherwise(0)
             for c in ALL_PREDICTORS]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return F.coalesce(F.sum(total), F.lit(0)).cast("bigint")


def pivot_tract_measures(places: DataFrame, measures: list[str] = PLACES_MEASURES) -> DataFrame:
    """Long prevalence rows to one wide row per tract.

    Per tract and measure the value of the latest year wins, the lowest value within that year.
    One grouped aggregate with a filtered ``min(struct(-year, value))`` per measure, so the pick
    is combined map-side; the measure list is explicit, so no extra pass discovers it.
    """
    rows = places.where(F.col("data_value").isNotNull()).select(
        "tract_fips", "measure_id", "year", "data_value")
    pick = F.struct((-F.col("year")).alias("y"), F.col("data_value").alias("v"))
    aggs = [F.min(F.when(F.col("measure_id") == m, pick)).alias(m.lower()) for m in measures]
    wide = rows.groupBy("tract_fips").agg(*aggs)
    return wide.select("tract_fips", *[F.col(f"{m.lower()}.v").cast("double").alias(m.lower())
                                       for m in measures])


def tract_features(svi: DataFrame, places: DataFrame) -> DataFrame:
    """Cleaned predictors joined to pivoted prevalence: one row per tract present in both."""
    return clean_svi_values(svi).join(pivot_tract_measures(places), "tract_fips")


def county_aqi(aqi: DataFrame, county: DataFrame, year: int = 2025) -> DataFrame:
    """Lowest published median AQI of ``year`` per county FIPS, matched by county name."""
    medians = (aqi.where((F.col("year") == year) & F.col("median_aqi").isNotNull())
               .groupBy(F.concat("county_name", F.lit(" County")).alias("county_name"))
               .agg(F.min("median_aqi").alias("median_aqi")))
    return county.select("county_fips", "county_name").join(medians, "county_name").select(
        "county_fips", "median_aqi")


def attach_county_aqi(features: DataFrame, aqi: DataFrame, county: DataFrame,
                      year: int = 2025) -> DataFrame:
    """Each tract with its county's median AQI as context (not a model input)."""
    # One row per county at most: bounded by the county dimension.
    per_county = F.broadcast(county_aqi(aqi, county, year))
    return (features.select("tract_fips", "county_fips")
            .join(per_county, "county_fips", "left")
            .select("tract_fips", "county_fips", F.col("median_aqi").cast("int")))


def select_fair_features(df: DataFrame, allowed: list[str] = APPROVED_PREDICTORS,
                         target: str = "diabetes", keys=("tract_fips", "county_fips")) -> DataFrame:
    """Identifiers, the approved predictors that are present and the target; never the
    excluded predictors, whatever the input holds."""
    present = [c for c in allowed if c in df.columns]
    return df.select(*keys, *present, target)


def complete_condition(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_cases(df: DataFrame, features: list[str] = APPROVED_PREDICTORS,
                   target: str = "diabetes") -> DataFrame:
    """Rows with every predictor and the target present."""
    return df.where(complete_condition(features + [target]))


def complete_case_counts(df: DataFrame, features: list[str] = APPROVED_PREDICTORS,
                         target: str = "diabetes") -> DataFrame:
    kept = F.sum(F.when(complete_condition(features + [target]), 1).otherwise(0))
    total = F.count(F.lit(1))
    return df.agg(F.coalesce(kept, F.lit(0)).cast("bigint").alias("kept"),
                  total.alias("total")).select(
        "kept", (F.col("total") - F.col("kept")).alias("dropped"), "total")


def dataset_overview(features: DataFrame, with_aqi: DataFrame) -> DataFrame:
    """Tracts, distinct counties, complete tracts and tracts with air-quality context."""
    j = features.join(with_aqi.select("tract_fips", "median_aqi"), "tract_fips")
    done = complete_condition(APPROVED_PREDICTORS + ["diabetes"])
    return j.agg(F.count(F.lit(1)).alias("tracts"),
                 F.count_distinct("county_fips").alias("counties"),
                 F.sum(F.when(done, 1).otherwise(0)).cast("bigint").alias("complete_tracts"),
                 F.count("median_aqi").alias("aqi_tracts"))


def exact_quantiles(df: DataFrame, value: str, probs: list[float], tie: str) -> DataFrame:
    """Exact quantiles by linear interpolation between sorted values at position p(n-1).

    Values are numbered in sorted order (range-bucketed, no single-partition window) and only
    the rows at the needed positions are kept, so no task ever holds all values.
    """
    vals = df.where(F.col(value).isNotNull()).select(value, tie)
    n = vals.count()
    if n == 0:
        return df.sparkSession.createDataFrame(
            [tuple([None] * len(probs))], ", ".join(f"q{i} double" for i in range(len(probs))))
    positions = {}
    for p in probs:
        pos = p * (n - 1)
        lo = int(pos // 1)
        positions[p] = (lo, min(lo + 1, n - 1), pos - lo)
    wanted = sorted({i for lo, hi, _ in positions.values() for i in (lo, hi)})
    numbered = assign_surrogate_keys(vals, [value, tie], "_pos", start=0)
    picked = numbered.where(F.col("_pos").isin(wanted)).groupBy().agg(
        *[F.max(F.when(F.col("_pos") == i, F.col(value))).alias(f"v{i}") for i in wanted])
    cols = []
    for k, p in enumerate(probs):
        lo, hi, frac = positions[p]
        cols.append((F.col(f"v{lo}") + (F.col(f"v{hi}") - F.col(f"v{lo}")) * F.lit(frac))
                    .alias(f"q{k}"))
    return picked.select(*cols)


def describe_target(df: DataFrame, col: str = "diabetes", tie: str = "tract_fips") -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max, 2 decimals (half to even)."""
    stats = df.agg(F.count(col).alias("count"), F.avg(col).alias("mean"),
                   F.stddev_samp(col).alias("std"), F.min(col).alias("min"),
                   F.max(col).alias("max"))
    # The three quartiles are single values, attached as literals.
    quartiles = exact_quantiles(df, col, [0.25, 0.5, 0.75], tie).first()
    j = stats.select("*", *[F.lit(quartiles[i]).cast("double").alias(f"q{i}") for i in range(3)])
    def r(c):
        return round_half_even(F.col(c), 2)

    return j.select("count", r("mean").alias("mean"), r("std").alias("std"),
                    r("min").alias("min"), r("q0").alias("q25"), r("q1").alias("q50"),
                    r("q2").alias("q75"), r("max").alias("max"))


def target_histogram(df: DataFrame, col: str = "diabetes", bins: int = 45) -> DataFrame:
    """Equal-width histogram over [min, max]; bin i includes its lower edge, the last bin
    includes the maximum; empty bins are kept."""
    spark = df.sparkSession
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).alias("v"))
    # The range is two values, computed once and attached as literals.
    a, b = vals.agg(F.min("v"), F.max("v")).first()
    if a is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, tracts bigint")
    lo, hi = (a - 0.5, b + 0.5) if a == b else (a, b)
    rng = {"lo": F.lit(lo), "hi": F.lit(hi), "w": (F.lit(hi) - F.lit(lo)) / F.lit(bins)}

    def lower(i):
        return rng["lo"] + (i - 1) * rng["w"]

    def upper(i):
        return rng["lo"] + i * rng["w"]

    guess = F.least(F.greatest(F.floor((F.col("v") - rng["lo"]) / rng["w"]) + 1, F.lit(1)),
                    F.lit(bins))
    j = vals.withColumn("g", guess)
    adjusted = (F.when((F.col("v") < lower(F.col("g"))) & (F.col("g") > 1), F.col("g") - 1)
                .when((F.col("v") >= upper(F.col("g"))) & (F.col("g") < bins), F.col("g") + 1)
                .otherwise(F.col("g")))
    counts = j.groupBy(adjusted.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("tracts"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", lower(F.col("bin")).alias("lower"), upper(F.col("bin")).alias("upper"),
                    F.coalesce("tracts", F.lit(0)).cast("bigint").alias("tracts")))


def county_means(features: DataFrame, predictors: list[str] = APPROVED_PREDICTORS,
                 targets: list[str] = TARGETS, complete_only: bool = True,
                 by: tuple[str, ...] = ("county_fips",)) -> DataFrame:
    """Unweighted county means of predictors and targets.

    ``complete_only`` averages only tracts with every predictor and diabetes present (the
    production input to clustering); otherwise all tracts, grouped by ``by`` as spelled.
    Groups with a NULL key part or a NULL predictor mean are dropped.
    """
    rows = features
    if complete_only:
        rows = complete_cases(rows, predictors, "diabetes")
    for k in by:
        rows = rows.where(F.col(k).isNotNull())
    present_targets = [t for t in targets if t in rows.columns]
    means = rows.groupBy(*by).agg(*[F.avg(c).alias(c) for c in predictors + present_targets])
    return means.where(complete_condition(predictors))


def train_test_split(df: DataFrame, key: str = "tract_fips", test: float = 0.25,
                     seed: int = 42) -> DataFrame:
    """Adds ``is_test``: a seeded hash of the key alone decides, so the split does not depend
    on partitioning, row order or the other rows."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), 1, 15),
               16, 10).cast("decimal(20,0)")
    bucket = F.pmod(h, F.lit(10000)).cast("int")
    return df.withColumn("is_test", bucket < F.lit(int(round(test * 10000))))


def standardize(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Z-scores with the mean and population deviation of ``fit_on`` (default ``df``);
    a constant column becomes 0."""
    fit_on = fit_on if fit_on is not None else df
    # Means and deviations are one value per column, computed once and applied as literals.
    stats = fit_on.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    z = []
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if sd is not None and mean is not None and sd <= 1e-12 * abs(mean):
            sd = 0.0  # equal values whose average was rounded
        if sd is None or mean is None:
            z.append(F.lit(None).cast("double").alias(c))
        elif sd == 0:
            z.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            z.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    others = [c for c in df.columns if c not in cols]
    return df.select(*others, *z).select(*df.columns)


def scoring_metrics(scored: DataFrame, actual: str = "actual", predicted: str = "predicted",
                    by: list[str] | None = None) -> DataFrame:
    """Rows, R² (1 - SSE/SST about the group mean) and mean absolute error, in one pass."""
    by = by or []
    y, p = F.col(actual), F.col(predicted)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.sum((y - p) * (y - p)).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"), F.max(y).alias("_high"), F.min(y).alias("_low"),
        F.avg(F.abs(y - p)).alias("mae"))
    # without variance there is nothing to explain: no R²
    sst = F.when(F.col("_high") > F.col("_low"), F.col("_sst"))
    return agg.select(*by, "rows", (F.lit(1.0) - F.try_divide("_sse", sst)).alias("r2"), "mae")



# Reference SQL (DuckDB) for the exact feature jobs, used by the tests.
_PRED = ", ".join(ALL_PREDICTORS)
_CLEAN = ", ".join(
    f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' OR {c} = -999 THEN NULL ELSE {c} END AS {c}"
    for c in ALL_PREDICTORS)
CLEAN_SVI_VALUES_SQL = f"""
SELECT tract_fips, county_fips, county_name, total_pop,
       CAST(CASE WHEN rpl_themes = -999 THEN NULL ELSE rpl_themes END AS DOUBLE) AS rpl_themes,
       {_CLEAN}
FROM (SELECT DISTINCT ON (tract_fips) * FROM svi_tract)
"""
PIVOT_TRACT_MEASURES_SQL = "SELECT tract_fips, " + ", ".join(
    f"CAST(arg_min(data_value, (-year, data_value)) FILTER (WHERE measure_id = '{m}') AS DOUBLE)"
    f" AS {m.lower()}" for m in PLACES_MEASURES) + """
FROM places_tract WHERE data_value IS NOT NULL GROUP BY tract_fips
"""
TRACT_FEATURES_SQL = f"""
SELECT s.*, {", ".join("p." + m.lower() for m in PLACES_MEASURES)}
FROM ({CLEAN_SVI_VALUES_SQL}) s JOIN ({PIVOT_TRACT_MEASURES_SQL}) p USING (tract_fips)
"""
FAIR_FEATURE_MATRIX_SQL = f"""
SELECT tract_fips, county_fips, {", ".join(APPROVED_PREDICTORS)}, diabetes
FROM ({TRACT_FEATURES_SQL})
"""
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in APPROVED_PREDICTORS + ["diabetes"])
COMPLETE_CASES_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE {_COMPLETE}) AS BIGINT) AS kept,
       CAST(count(*) - count(*) FILTER (WHERE {_COMPLETE}) AS BIGINT) AS dropped,
       count(*) AS total
FROM ({FAIR_FEATURE_MATRIX_SQL})
"""
COUNTY_AQI_SQL = """
SELECT c.county_fips, min(a.median_aqi) AS median_aqi
FROM county_geo c JOIN aqi_county a ON a.county_name || ' County' = c.county_name
WHERE a.year = 2025 AND a.median_aqi IS NOT NULL
GROUP BY c.county_fips
"""
ATTACH_COUNTY_AQI_SQL = f"""
SELECT f.tract_fips, f.county_fips, CAST(q.median_aqi AS INTEGER) AS median_aqi
FROM ({TRACT_FEATURES_SQL}) f LEFT JOIN ({COUNTY_AQI_SQL}) q USING (county_fips)
"""
DATASET_OVERVIEW_SQL = f"""
SELECT count(*) AS tracts, count(DISTINCT f.county_fips) AS counties,
       CAST(count(*) FILTER (WHERE {" AND ".join("f." + c + " IS NOT NULL" for c in APPROVED_PREDICTORS + ["diabetes"])}) AS BIGINT) AS complete_tracts,
       count(q.median_aqi) AS aqi_tracts
FROM ({TRACT_FEATURES_SQL}) f LEFT JOIN ({COUNTY_AQI_SQL}) q USING (county_fips)
"""
USABLE_SQL = f"SELECT * FROM ({FAIR_FEATURE_MATRIX_SQL}) WHERE {_COMPLETE}"
DESCRIBE_TARGET_SQL = f"""
SELECT count(diabetes) AS count, round_even(avg(diabetes), 2) AS mean,
       round_even(stddev_samp(diabetes), 2) AS std, round_even(min(diabetes), 2) AS min,
       round_even(quantile_cont(diabetes, 0.25), 2) AS q25,
       round_even(quantile_cont(diabetes, 0.5), 2) AS q50,
       round_even(quantile_cont(diabetes, 0.75), 2) AS q75,
       round_even(max(diabetes), 2) AS max
FROM ({USABLE_SQL})
"""
_MEANS = ", ".join(f"avg({c}) AS {c}" for c in APPROVED_PREDICTORS + TARGETS)
_MEANS_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in APPROVED_PREDICTORS)
COUNTY_FEATURE_MEANS_SQL = f"""
SELECT * FROM (
    SELECT county_fips, {_MEANS} FROM ({TRACT_FEATURES_SQL})
    WHERE {_COMPLETE} AND county_fips IS NOT NULL GROUP BY county_fips)
WHERE {_MEANS_PRESENT}
"""
COUNTY_FEATURE_MEANS_ALL_TRACTS_SQL = f"""
SELECT * FROM (
    SELECT county_fips, county_name, {_MEANS} FROM ({TRACT_FEATURES_SQL})
    WHERE county_fips IS NOT NULL AND county_name IS NOT NULL
    GROUP BY county_fips, county_name)
WHERE {_MEANS_PRESENT}
"""
TRAIN_TEST_SPLIT_SQL = f"""
SELECT tract_fips,
       CAST(('0x' || substr(md5('42:' || tract_fips), 1, 15)) AS BIGINT) % 10000 < 2500 AS is_test
FROM ({USABLE_SQL})
"""
STANDARDIZE_COUNTY_MEANS_SQL = f"""
WITH m AS ({COUNTY_FEATURE_MEANS_SQL}),
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in APPROVED_PREDICTORS)} FROM m)
SELECT county_fips, {", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in APPROVED_PREDICTORS)}
FROM m, s
"""
