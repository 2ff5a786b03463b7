"""Validate trained models against brute-force reference fits and holdout data."""

import numpy as np
import pandas as pd
import pytest

from cohortstats.models.linear import fit_linear
from cohortstats.models.logistic import (
    LogisticModel,
    fit_logistic,
    evaluate_predictions,
)
from cohortstats.models.rules import enforce_rules, suggest_rules
from cohortstats.models.segments import fit_segments
from cohortstats.plans import learning
from cohortstats.sources.workspace import materialize
from tests.support import assert_same_rows, create_dataframe


@pytest.fixture
def all_rows(any_tables):
    return pd.read_parquet(f"{any_tables}/student_records.parquet")


def filter_valid_records(records, features, *conditions):
    deduplicated = records.drop_duplicates("record_id").set_index("record_id")
    return deduplicated[np.isfinite(deduplicated[features]).all(axis=1)].query(
        " and ".join(conditions)
    )


def align_to_records(result_df, records):
    pdf = pd.DataFrame(result_df.collect(), columns=result_df.columns).set_index(
        "record_id"
    )
    assert sorted(pdf.index) == sorted(records.index)
    return pdf.loc[records.index]


def add_intercept(feature_matrix):
    return np.column_stack([np.ones(len(feature_matrix)), feature_matrix])


def sum_squared_errors(values):
    return float(((values - values.mean()) ** 2).sum())


def test_linear_model_matches_least_squares(spark, any_tables, all_rows):
    features = [
        "age",
        "romantic",
        "goout",
        "attendancerate",
        "study_hours",
        "test_score",
    ]
    records = filter_valid_records(
        all_rows, features, "0 <= gpa <= 4", "0 <= attendancerate <= 1"
    )
    weights, (sse,), *_ = np.linalg.lstsq(add_intercept(records[features]), records.gpa)
    rows = learning.gpa_linear_model(spark, any_tables).collect()
    assert [row.feature_name for row in rows] == ["intercept", *features]
    assert [row.coefficient for row in rows] == pytest.approx(weights, rel=1e-8)
    assert rows[0][2:] == (
        len(records),
        pytest.approx(np.sqrt(sse / len(records)), rel=1e-9),
    )


def test_linear_fit_handles_constant_and_collinear_features(spark):
    rows = [(x, 2.0 * x, 0.1, 1.0 + 3 * x) for x in range(20)]
    fit = fit_linear(
        create_dataframe(spark, rows, "a int, b double, c double, y double"), "abc", "y"
    )
    assert fit.weights["a"] + 2 * fit.weights["b"] == pytest.approx(3)
    assert (fit.intercept, fit.weights["c"], fit.rmse) == pytest.approx(
        (1, 0, 0), abs=1e-5
    )


def test_adjusted_means_match_closed_form_ridge_solution(spark, any_tables, all_rows):
    rows = all_rows.dropna(subset="school_id").query(
        "1 <= goout <= 5 and 0 <= gpa <= 4"
    )
    levels = pd.get_dummies(rows.goout)
    schools = pd.get_dummies(rows.school_id)
    design = np.column_stack([levels, schools]).astype(float)
    penalty = np.diag([0] * levels.shape[1] + [10] * schools.shape[1])
    solution = np.linalg.solve(design.T @ design + penalty, design.T @ rows.gpa)
    unadjusted = rows.groupby("goout").gpa.agg(["size", "mean"]).reset_index()
    expected = np.column_stack([unadjusted, solution[: len(unadjusted)]])
    result = learning.school_adjusted_goout_means(spark, any_tables).collect()
    np.testing.assert_allclose(sorted(result), expected, rtol=1e-9)


def log_loss(labels, probs):
    return -np.mean(np.log(np.where(labels, probs, 1 - probs)))


def test_logistic_model_matches_reference_fit_on_training_terms(
    spark, any_tables, all_rows
):
    features = ["goout", "attendancerate", "study_hours", "test_score"]
    records = filter_valid_records(
        all_rows, [*features, "term"], "0 <= gpa <= 4", "0 <= attendancerate <= 1"
    )
    scored = align_to_records(
        learning.perfect_gpa_probability_model(spark, any_tables), records
    )
    assert (scored.held_out == (records.term == records.term.max())).all()
    assert (scored.is_perfect == (records.gpa == 4)).all()

    design = add_intercept(records[features])
    is_train = ~scored.held_out.to_numpy()
    x = design[is_train]
    y = scored.is_perfect[is_train].to_numpy()
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T * (probs * (1 - probs)) @ x, x.T @ (y - probs))
    assert log_loss(y, scored.probability[is_train]) == pytest.approx(
        log_loss(y, probs), rel=1e-5
    )
    np.testing.assert_allclose(
        scored.probability, 1 / (1 + np.exp(-design @ weights)), atol=2e-3
    )


def test_logistic_model_beats_base_rate_on_holdout_term(spark, sample_tables):
    scored_df = learning.perfect_gpa_probability_model(spark, sample_tables).where(
        "held_out"
    )
    labels, probs = np.array(scored_df.select("is_perfect", "probability").collect()).T
    assert log_loss(labels, probs) < 0.85 * log_loss(labels, labels.mean())


def test_logistic_model_has_high_auc_on_holdout_term(spark, sample_tables):
    train, holdout = sorted(
        learning.perfect_gpa_model_quality(spark, sample_tables).collect()
    )
    assert train.predicted_rate == pytest.approx(train.observed_rate, rel=1e-3)
    assert holdout.held_out and holdout.auc > 0.85


def test_evaluation_metrics_match_brute_force(any_spark):
    rng = np.random.default_rng(3)
    probs = np.concatenate([rng.random(400).round(2), np.full(200, 0.5)])
    labels = rng.random(600) < probs
    rows = [(None, *row) for row in zip(probs.tolist(), labels.tolist())] + [
        (1, 0.25, False)
    ]
    auc = np.mean(np.sign(probs[labels][:, None] - probs[~labels]) + 1) / 2
    expected_metrics = (
        labels.mean(),
        probs.mean(),
        np.mean((probs - labels) ** 2),
        auc,
    )
    metrics_df = evaluate_predictions(
        create_dataframe(any_spark, rows, "k int, p double, y boolean"), ["k"], "p", "y"
    )
    assert_same_rows(
        metrics_df, [(None, 600, *expected_metrics), (1, 1, 0.0, 0.25, 0.0625, None)]
    )


@pytest.mark.parametrize("is_positive", [lambda x: x >= 10, lambda x: False])
def test_model_round_trips_with_separable_or_single_class_labels(
    spark, tmp_path, is_positive
):
    df = create_dataframe(
        spark, [(x, 1, is_positive(x)) for x in range(20)], "x int, c int, y boolean"
    )
    fit_logistic(df, ["x", "c"], "y").save(spark, str(tmp_path / "model.json"))
    scored = LogisticModel.load(spark, str(tmp_path / "model.json")).score(df).collect()
    assert len(scored) == 20 and all(
        abs(row.probability - row.y) <= 1e-4 for row in scored
    )


def find_best_split(records, features):
    masks = (
        records[f] <= threshold
        for f in features
        for threshold in np.unique(records[f])[:-1]
    )
    gpa = records.gpa.to_numpy()
    best_mask = min(
        masks,
        key=lambda mask: sum_squared_errors(gpa[mask]) + sum_squared_errors(gpa[~mask]),
    )
    return records[best_mask], records[~best_mask]


def test_learned_cohorts_partition_records_and_beat_depth_two_tree(
    any_spark, any_tables, all_rows
):
    features = ["goout", "attendancerate", "study_hours"]
    records = filter_valid_records(all_rows, features, "0 <= gpa <= 4")
    cohorts = learning.learned_gpa_thresholds(any_spark, any_tables).collect()
    masks = [
        np.all(
            [
                records[f].between(cohort[f"min_{f}"], cohort[f"max_{f}"])
                for f in features
            ],
            0,
        )
        for cohort in cohorts
    ]
    assert (np.sum(masks, axis=0) == 1).all()
    assert [cohort.cohort_no for cohort in cohorts] == list(range(1, len(cohorts) + 1))
    assert [cohort.record_count for cohort in cohorts] == [mask.sum() for mask in masks]
    means = [records.gpa[mask].mean() for mask in masks]
    assert (
        [cohort.avg_gpa for cohort in cohorts] == pytest.approx(means) == sorted(means)
    )
    leaves = [
        leaf
        for node in find_best_split(records, features)
        for leaf in find_best_split(node, features)
    ]
    sse = sum(sum_squared_errors(records.gpa[mask]) for mask in masks)
    assert len(cohorts) <= 8 and sse <= sum(
        sum_squared_errors(leaf.gpa) for leaf in leaves
    )


def test_segments_converge_with_inertia_no_worse_than_goout_groups(
    spark, any_tables, all_rows
):
    features = ["goout", "free_time", "attendancerate", "study_hours"]
    bounds = ["1 <= goout <= 5", "1 <= free_time <= 5", "0 <= attendancerate <= 1"]
    records = filter_valid_records(
        all_rows, features, *bounds, "0 <= study_hours <= 24"
    )
    result = align_to_records(
        learning.student_habit_segments(spark, any_tables), records
    )
    points = records[features] / records[features].std(ddof=0)
    centroids = points.groupby(result.segment_no).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]

    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), result.segment_no - 1]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    goout_centroids = points.groupby(records.goout).transform("mean")
    assert assigned_distances.sum() <= ((points - goout_centroids) ** 2).sum().sum()
    expected_means = records.gpa.groupby(result.segment_no).transform("mean")
    is_finite = np.isfinite(result.segment_avg_gpa)
    np.testing.assert_allclose(
        result.segment_avg_gpa[is_finite], expected_means[is_finite]
    )


@pytest.mark.parametrize("point_count", [0, 1, 3, 7])
def test_all_segments_are_used_given_enough_distinct_points(spark, point_count):
    rows = [(1, 0.1 * 100**x) for x in range(point_count)] * 3
    points_df = create_dataframe(spark, rows, "g int, x double")
    model = fit_segments(points_df, ["g", "x"], count=5, start_from="g")
    assert len({row.segment_no for row in model.assign(points_df).collect()}) == min(
        point_count, 5
    )


def test_rules_exclude_baseline_outliers_and_flag_invalid_batch(spark):
    baseline_df = spark.range(2000).selectExpr(
        "id",
        "int(if(id % 50 = 0, 99, id % 5 + 1)) AS answer",
        "if(id = 7, 85D, if(id % 20 = 3, NULL, id % 101 / 100)) AS rate",
        "if(id % 100 = 0, 'BUS ', array('bus', 'car')[int(id % 2)]) AS transport",
        "concat('note ', id) AS remark",
    )
    rules_df = materialize(suggest_rules(baseline_df, unbounded=["id"]))
    assert {
        row[:2]: row[2:5] for row in rules_df.where("rule_type != 'present'").collect()
    } == {
        ("answer", "range"): (1, 5, None),
        ("rate", "range"): (0, 1, None),
        ("transport", "labels"): (None, None, ["bus", "car"]),
    }
    assert all(row.passed for row in enforce_rules(baseline_df, rules_df).collect())

    invalid_df = baseline_df.selectExpr(
        "id", "nullif(answer, 3) AS answer", "rate * 100 AS rate", "'x' AS transport"
    )
    assert {
        row[:2]
        for row in enforce_rules(invalid_df, rules_df).where("NOT passed").collect()
    } == {
        ("answer", "present"),
        ("rate", "range"),
        ("transport", "labels"),
        ("remark", "present"),
    }


def count_violations(rule, pdf):
    values = pdf[rule.column_name]
    if rule.rule_type == "present":
        return len(values), values.isna().sum()
    values = values.dropna()
    if rule.rule_type == "range":
        return len(values), (~values.between(rule.min_value, rule.max_value)).sum()
    return len(values), (~values.isin(rule.allowed_labels)).sum()


def test_suggested_rules_report_correct_historical_violation_rates(spark, any_tables):
    rules = learning.validation_rule_suggestions(spark, any_tables).collect()
    for table_name in ("student_records", "student_surveys"):
        pdf = pd.read_parquet(f"{any_tables}/{table_name}.parquet")
        table_rules = [rule for rule in rules if rule.table_name == table_name]
        assert {rule.column_name for rule in table_rules} == set(pdf.columns)
        assert {rule.rule_type for rule in table_rules} == {
            "present",
            "range",
            "labels",
        }
        for rule in table_rules:
            checked, violations = count_violations(rule, pdf)
            assert (rule.checked_count, rule.past_violation_rate) == (
                checked,
                violations / checked,
            )
            assert rule.past_violation_rate <= rule.max_violation_rate <= 1


def test_rules_from_earlier_terms_generalize_to_latest_term(spark, sample_tables):
    records = pd.read_parquet(f"{sample_tables}/student_records.parquet")
    holdout_records = records[records.term == records.term.max()]
    results = learning.validation_rule_backtest(spark, sample_tables).collect()
    for rule in results:
        assert (rule.checked_count, rule.violation_count) == count_violations(
            rule, holdout_records
        )
    assert np.mean([rule.passed for rule in results]) >= 0.9
