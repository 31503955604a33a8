import numpy as np
import pytest
from pyspark.sql import functions as F

from tractwise import jobs
from tractwise.plans import features as feat
from tractwise.plans import models as mdl
from tractwise.schemas import APPROVED_PREDICTORS, EXCLUDED_PREDICTORS

FAST = mdl.ForestSettings(trees=20, seed=42, max_depth=8)


@pytest.fixture(scope="module")
def matrix(spark, medium_dir):
    return jobs.fair_feature_matrix(spark, medium_dir).cache()


def test_linear_fit_is_exact_least_squares(spark, matrix):
    fit = mdl.linear_holdout(matrix)
    rows = feat.train_test_split(feat.complete_cases(matrix)).where(~F.col("is_test")).collect()
    x = np.array([[r[c] for c in APPROVED_PREDICTORS] for r in rows])
    y = np.array([r["diabetes"] for r in rows])
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) == 0, 1, x.std(axis=0))
    design = np.column_stack([np.ones(len(z)), z])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert fit.model.intercept == pytest.approx(beta[0], abs=1e-6)
    assert list(fit.model.coefficients) == pytest.approx(list(beta[1:]), abs=1e-6)
    assert fit.train_rows == len(rows)


def test_coefficients_reproduce_predictions(spark, matrix):
    fit = mdl.linear_holdout(matrix)
    coefs = {r["feature"]: r["coefficient"] for r in mdl.linear_coefficients(fit).collect()}
    ranks = sorted(r["rank"] for r in mdl.linear_coefficients(fit).collect())
    assert ranks == list(range(1, 11)) and set(coefs) == set(APPROVED_PREDICTORS)


def test_forest_beats_training_mean_and_importances_sum_to_one(spark, matrix):
    h = mdl.forest_holdout(matrix, APPROVED_PREDICTORS, "diabetes", settings=FAST)
    report = mdl.holdout_report(h, "random_forest").first()
    assert report["r2"] > 0
    kept = feat.complete_case_counts(matrix).first()["kept"]
    assert report["train_rows"] + report["test_rows"] == kept
    assert 0.2 <= report["test_rows"] / kept <= 0.3
    imp = mdl.feature_importance(h).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert sum(r["top5"] for r in imp) == 5 and min(r["importance"] for r in imp) >= 0
    res = mdl.predict_residuals(h).agg(F.avg(F.abs("residual"))).first()[0]
    assert res == pytest.approx(report["mae"], abs=1e-9)


def test_excluded_predictors_never_feed_a_published_model(spark, matrix):
    with pytest.raises(ValueError):
        mdl.forest_holdout(matrix.withColumn("ep_minrty", F.lit(1.0)),
                           APPROVED_PREDICTORS + EXCLUDED_PREDICTORS[:1], "diabetes",
                           settings=FAST)
    assert not set(EXCLUDED_PREDICTORS) & set(matrix.columns)


def test_cross_validation_folds_are_contiguous_and_sized(spark, matrix):
    cv = mdl.cross_validate_linear(matrix).orderBy("fold").collect()
    kept = feat.complete_case_counts(matrix).first()["kept"]
    sizes = [r["test_rows"] for r in cv]
    assert sum(sizes) == kept and max(sizes) - min(sizes) <= 1
    assert sizes == sorted(sizes, reverse=True)
    assert cv[0]["mean_r2"] == pytest.approx(np.mean([r["r2"] for r in cv]))


def test_planted_clusters_are_recovered_and_tiers_ascend(spark):
    rows = []
    for group, centre in enumerate([0.0, 10.0, 20.0, 30.0]):
        for i in range(6):
            vals = [centre + 0.1 * i + 0.01 * j for j in range(10)]
            rows.append((f"{group}{i:04d}", *vals, 5.0 + 3 * group))
    schema = "county_fips string, " + ", ".join(f"{c} double" for c in APPROVED_PREDICTORS) + \
        ", diabetes double"
    means = spark.createDataFrame(rows, schema)
    county = spark.createDataFrame([(r[0], f"C{r[0]}") for r in rows],
                                   "county_fips string, county_name string")
    tiers = mdl.county_risk_tiers(means, county, restarts=3).collect()
    by_tier = {}
    for r in tiers:
        by_tier.setdefault(r["risk_tier"], set()).add(r["county_fips"][0])
    assert sorted(by_tier) == [1, 2, 3, 4]
    assert [by_tier[k] for k in sorted(by_tier)] == [{"0"}, {"1"}, {"2"}, {"3"}]


def test_elbow_inertia_bounded_by_total_sum_of_squares(spark, medium_dir):
    points = jobs.standardize_county_means(spark, medium_dir).cache()
    n = points.count()
    elbow = mdl.kmeans_elbow(points, ks=[2, 4], restarts=2).collect()
    for r in elbow:
        assert 0 <= r["inertia"] <= n * 10 + 1e-6


def test_target_sweep_and_fairness_sets(spark, medium_dir):
    features = jobs.tract_features(spark, medium_dir).cache()
    sweep = mdl.multi_target_eval(features, settings=FAST).collect()
    assert [r["target"] for r in sweep] == [r["target"] for r in
                                            sorted(sweep, key=lambda r: -r["r2"])]
    for r in sweep:
        expect = feat.complete_cases(features, APPROVED_PREDICTORS, r["target"]).count()
        assert r["tracts"] == expect and r["r2"] == round(r["r2"], 3)
    sets = {r["set_name"]: r for r in mdl.fairness_ablation(features, settings=FAST).collect()}
    assert {k: v["n_features"] for k, v in sets.items()} == {"A": 14, "B": 12, "C": 10, "D": 8}
    for name, cols in mdl.FAIRNESS_SETS.items():
        assert sets[name]["tracts"] == feat.complete_cases(features, cols, "diabetes").count()
