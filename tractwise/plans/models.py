"""Prevalence models on the tract feature table and k-means risk tiers on county means.

Fits are MLlib estimators or grouped tasks over DataFrames, so each fit is distributed; the driver only loops over
a handful of configurations (targets, predictor sets, folds, k and restarts) and collects their
small summaries.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.functions.numeric import round_half_even
from tractwise.operators.keys import assign_surrogate_keys
from tractwise.plans.features import (clean_svi_values, complete_cases, complete_condition, pivot_tract_measures,
                                      scoring_metrics, standardize, train_test_split)
from tractwise.plans.forest import ForestSettings, fit_forest
from tractwise.schemas import ALL_PREDICTORS, APPROVED_PREDICTORS, EXCLUDED_PREDICTORS, TARGETS
from tractwise.sources.intermediate import stored


# Independent fits (restarts, targets, predictor sets) are submitted as concurrent Spark jobs
# from a small thread pool; each fit stays distributed and seeded, so results do not depend on
# the interleaving.
CONCURRENT_FITS = 10


def run_concurrently(fn, items):
    with ThreadPoolExecutor(max_workers=CONCURRENT_FITS) as pool:
        return list(pool.map(fn, items))


def _assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(df)


def _guard_fair(features: list[str], allow_sensitive: bool) -> None:
    if not allow_sensitive:
        bad = [f for f in features if f in EXCLUDED_PREDICTORS]
        if bad:
            raise ValueError(f"excluded predictors may not feed a published model: {bad}")


@dataclass
class Holdout:
    model: object
    train_rows: int
    test_rows: int
    scored: DataFrame  # key, actual, predicted
    features: list[str]


def forest_holdout(df: DataFrame, features: list[str], target: str = "diabetes",
                   key: str = "tract_fips", test: float = 0.25, seed: int = 42,
                   settings: ForestSettings = ForestSettings(),
                   allow_sensitive: bool = False) -> Holdout:
    """Fit on the seeded training rows of the complete cases; score the test rows."""
    _guard_fair(features, allow_sensitive)
    rows = complete_cases(df.select(key, *features, target), features, target)
    split = stored(train_test_split(rows, key, test, seed), "split")
    train, test_df = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    model = fit_forest(train, features, target, key, settings)
    scored = model.transform(test_df).select(
        key, F.col(target).alias("actual"), F.col("prediction").alias("predicted"))
    counts = split.groupBy().agg(F.sum(F.when(F.col("is_test"), 0).otherwise(1)).alias("tr"),
                                 F.sum(F.when(F.col("is_test"), 1).otherwise(0)).alias("te")).first()
    return Holdout(model, int(counts["tr"] or 0), int(counts["te"] or 0), scored, features)


def holdout_report(h: Holdout, model_name: str) -> DataFrame:
    m = scoring_metrics(h.scored)
    return m.select(F.lit(model_name).alias("model"),
                    F.lit(h.train_rows).cast("bigint").alias("train_rows"),
                    F.lit(h.test_rows).cast("bigint").alias("test_rows"),
                    F.col("r2").cast("double"), F.col("mae").cast("double"))


def predict_residuals(h: Holdout) -> DataFrame:
    """Actual, predicted and residual per test row."""
    return h.scored.select("tract_fips", "actual", "predicted",
                           (F.col("actual") - F.col("predicted")).alias("residual"))


def fill_prevalence_gaps(svi: DataFrame, places: DataFrame, forest, features: list[str] = APPROVED_PREDICTORS,
                         measure: str = "diabetes") -> DataFrame:
    """Every tract of ``svi`` once, with its published prevalence or else the forest's estimate.

    A tract without a published value is estimated if all ``features`` are present; ``origin`` is
    ``published``, ``estimated`` or ``none``.  The forest must have been fitted on ``features`` in this order."""
    _guard_fair(features, False)
    published = pivot_tract_measures(places).select("tract_fips", F.col(measure).alias("published"))
    tracts = stored(clean_svi_values(svi).select("tract_fips", "county_fips", *features)
                    .join(published, "tract_fips", "left"), "tracts")
    gap = F.col("published").isNull() & complete_condition(features)
    # Means over trees can leave the range of the training values by a rounding error.
    estimated = F.round(F.col("prediction"), 6).alias("estimated")
    scored = forest.transform(tracts.where(gap)).select("tract_fips", "county_fips", "published", estimated)
    rest = tracts.where(~gap).select("tract_fips", "county_fips", "published", F.lit(None).cast("double").alias("estimated"))
    origin = (F.when(F.col("published").isNotNull(), "published").when(F.col("estimated").isNotNull(), "estimated").otherwise("none"))
    return scored.unionByName(rest).select("tract_fips", "county_fips", origin.alias("origin"), "published", "estimated")


def feature_importance(h: Holdout, top: int = 5) -> DataFrame:
    """Normalized impurity importances per predictor, ranked, with the top ``top`` flagged."""
    spark = h.scored.sparkSession
    rows = list(zip(h.features, h.model.importances()))
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))  # one row per predictor
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("top5", F.col("rank") <= top)


# ---------------------------------------------------------------- linear model

@dataclass
class LinearFit:
    model: object
    train_rows: int
    test_rows: int
    scored: DataFrame
    features: list[str]


def fit_linear(train: DataFrame, features: list[str], target: str):
    """Ordinary least squares with intercept, no penalty, on already standardized predictors."""
    lr = LinearRegression(featuresCol="features", labelCol=target, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, standardization=False, fitIntercept=True)
    return lr.fit(_assemble(train, features))


def linear_holdout(df: DataFrame, features: list[str] = APPROVED_PREDICTORS,
                   target: str = "diabetes", key: str = "tract_fips", test: float = 0.25,
                   seed: int = 42) -> LinearFit:
    """Predictors z-scored with training statistics only, then least squares; test rows scored."""
    _guard_fair(features, False)
    rows = complete_cases(df.select(key, *features, target), features, target)
    split = stored(train_test_split(rows, key, test, seed), "split")
    train = split.where(~F.col("is_test"))
    z_all = standardize(split, features, fit_on=train)
    z_train, z_test = z_all.where(~F.col("is_test")), z_all.where(F.col("is_test"))
    model = fit_linear(z_train, features, target)
    scored = model.transform(_assemble(z_test, features)).select(
        key, F.col(target).alias("actual"), F.col("prediction").alias("predicted"))
    counts = split.groupBy().agg(F.sum(F.when(F.col("is_test"), 0).otherwise(1)).alias("tr"),
                                 F.sum(F.when(F.col("is_test"), 1).otherwise(0)).alias("te")).first()
    return LinearFit(model, int(counts["tr"] or 0), int(counts["te"] or 0), scored, features)


def linear_coefficients(fit: LinearFit) -> DataFrame:
    """Signed coefficients on the z-scored predictors, rank 1 for the most negative."""
    spark = fit.scored.sparkSession
    rows = [(f, float(c)) for f, c in zip(fit.features, fit.model.coefficients.toArray())]
    df = spark.createDataFrame(rows, "feature string, coefficient double")
    w = Window.orderBy(F.asc("coefficient"), F.asc("feature"))  # one row per predictor
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def cross_validate_linear(df: DataFrame, features: list[str] = APPROVED_PREDICTORS,
                          target: str = "diabetes", key: str = "tract_fips",
                          folds: int = 5) -> DataFrame:
    """R² of least squares on contiguous, unshuffled folds in key order.

    Rows are numbered in key order without a single-partition window; with n rows the first
    n mod folds folds hold one row more.  Each fold refits the scaler on the other folds.
    """
    spark = df.sparkSession
    rows = complete_cases(df.select(key, *features, target), features, target)
    n = rows.count()
    numbered = assign_surrogate_keys(rows, [key], "_idx", start=0)
    base, extra = divmod(n, folds)
    cut = extra * (base + 1)
    fold = F.when(F.col("_idx") < cut, F.floor(F.col("_idx") / (base + 1))) \
        .otherwise(F.lit(extra) + F.floor((F.col("_idx") - cut) / F.lit(max(base, 1))))
    data = stored(numbered.withColumn("fold", (fold + 1).cast("int")), "folds")
    results = []
    for f in range(1, folds + 1):
        train = data.where(F.col("fold") != f)
        test = data.where(F.col("fold") == f)
        z_train = standardize(train, features, fit_on=train)
        z_test = standardize(test, features, fit_on=train)
        model = fit_linear(z_train, features, target)
        scored = model.transform(_assemble(z_test, features)).select(
            F.col(target).alias("actual"), F.col("prediction").alias("predicted"))
        m = scoring_metrics(scored).first()
        results.append((f, int(m["rows"]), float(m["r2"]) if m["r2"] is not None else None))
    scores = [r for _, _, r in results if r is not None]
    mean = sum(scores) / len(scores) if scores else None
    std = (sum((r - mean) ** 2 for r in scores) / len(scores)) ** 0.5 if scores else None
    rows = [(f, n, r, mean, std) for f, n, r in results]
    return spark.createDataFrame(
        rows, "fold int, test_rows bigint, r2 double, mean_r2 double, std_r2 double")


# ---------------------------------------------------------------- sweeps

def multi_target_eval(df: DataFrame, features: list[str] = APPROVED_PREDICTORS,
                      targets: list[str] = TARGETS,
                      settings: ForestSettings = ForestSettings()) -> DataFrame:
    """One forest per target, each on its own complete cases and seeded split; best R² first."""
    rows_of_all = stored(df.select("tract_fips", *features, *targets), "features")

    def one(t):
        h = forest_holdout(rows_of_all, features, t, settings=settings)
        m = scoring_metrics(h.scored).first()
        return (t, m["r2"], m["mae"], h.train_rows + h.test_rows)

    rows = run_concurrently(one, targets)
    spark = df.sparkSession
    out = spark.createDataFrame(rows, "target string, r2 double, mae double, tracts bigint")
    return out.select("target", F.round("r2", 3).alias("r2"), F.round("mae", 2).alias("mae"),
                      "tracts").orderBy(F.desc("r2"))


# Predictor sets compared in the fairness review: A all fourteen, B without race and language,
# C the approved production set, D the approved set without the age measures.
FAIRNESS_SETS = {
    "A": ALL_PREDICTORS,
    "B": [p for p in ALL_PREDICTORS if p not in ("ep_minrty", "ep_limeng")],
    "C": APPROVED_PREDICTORS,
    "D": [p for p in APPROVED_PREDICTORS if p not in ("ep_age65", "ep_age17")],
}


def fairness_ablation(df: DataFrame, sets: dict[str, list[str]] = FAIRNESS_SETS,
                      target: str = "diabetes",
                      settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Holdout fit of one forest per predictor set (A and B for evaluation only)."""
    rows_of_all = stored(df.select("tract_fips", *ALL_PREDICTORS, target), "features")

    def one(item):
        name, cols = item
        h = forest_holdout(rows_of_all, cols, target, settings=settings, allow_sensitive=True)
        m = scoring_metrics(h.scored).first()
        return (name, len(cols), h.train_rows + h.test_rows, m["r2"], m["mae"])

    rows = run_concurrently(one, list(sets.items()))
    return df.sparkSession.createDataFrame(
        rows, "set_name string, n_features int, tracts bigint, r2 double, mae double")


# ---------------------------------------------------------------- clustering

def kmeans_best(points: DataFrame, features: list[str], k: int, restarts: int = 10,
                seed: int = 42, max_iter: int = 300):
    """k-means restarted with seeds ``seed .. seed+restarts-1``; the lowest inertia wins."""
    # Points are county means: one row per county, bounded by the county dimension, so one
    # partition keeps each of the many short k-means iterations to a single task.
    data = stored(_assemble(points, features).coalesce(1), "points")

    def one(r):
        km = KMeans(k=k, seed=seed + r, maxIter=max_iter, tol=1e-4, initMode="k-means||",
                    featuresCol="features", predictionCol="cluster")
        model = km.fit(data)
        return r, model, model.summary.trainingCost

    fits = run_concurrently(one, range(restarts))
    # Lowest inertia wins; equal inertia goes to the earlier seed.
    _, model, cost = min(fits, key=lambda f: (f[2], f[0]))
    return model, cost, data


def kmeans_elbow(points: DataFrame, features: list[str] = APPROVED_PREDICTORS,
                 ks=range(2, 9), restarts: int = 10, seed: int = 42) -> DataFrame:
    """Lowest within-cluster sum of squares for each k."""
    rows = []
    for k in ks:
        _, cost, data = kmeans_best(points, features, k, restarts, seed)
        rows.append((k, float(cost)))
    return points.sparkSession.createDataFrame(rows, "k int, inertia double")


def rank_clusters(assigned: DataFrame, target: str = "diabetes", key: str = "county_fips",
                  cluster: str = "cluster") -> DataFrame:
    """Tier 1..k by ascending cluster mean of ``target``; NULL means last; ties to the cluster
    holding the lowest key.  Works on the k-row cluster summary, then joins it back."""
    summary = assigned.groupBy(cluster).agg(F.avg(target).alias("_score"),
                                            F.min(key).alias("_first"))
    w = Window.orderBy(F.col("_score").asc_nulls_last(), F.col("_first").asc())  # k rows
    tiers = summary.withColumn("risk_tier", F.row_number().over(w).cast("int"))
    return assigned.join(F.broadcast(tiers.select(cluster, "risk_tier")), cluster)


def county_clusters(means: DataFrame, features: list[str] = APPROVED_PREDICTORS, k: int = 4,
                    restarts: int = 10, seed: int = 42) -> DataFrame:
    """Cluster z-scored county predictor means; returns the means with ``cluster``."""
    z = standardize(means, features)
    model, _, data = kmeans_best(z, features, k, restarts, seed)
    labels = model.transform(data).select("county_fips", F.col("cluster").cast("int"))
    return means.join(labels, "county_fips")


def county_risk_tiers(means: DataFrame, county: DataFrame, k: int = 4, restarts: int = 10,
                      seed: int = 42) -> DataFrame:
    """Tier per clustered county with its name and mean prevalence at 2 decimals."""
    tiers = rank_clusters(county_clusters(means, APPROVED_PREDICTORS, k, restarts, seed))
    names = F.broadcast(county.select("county_fips", "county_name"))
    out = tiers.join(names, "county_fips", "left")
    targets = [round_half_even(F.col(t), 2).alias(t) if t in means.columns
               else F.lit(None).cast("double").alias(t) for t in TARGETS]
    return out.select("county_fips", "county_name", "risk_tier", *targets)
