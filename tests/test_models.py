"""Test the models against independent reference fits or by their accuracy on held-out data."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from fieldtally.functions.terms_sql import (
    BILLED_AT,
    INVOICE_MESSAGES,
    JOBS,
    OVERBILLING,
    WRONG_RATE,
    positive,
    parse_timestamp,
    valid_numbers_sql,
)
from fieldtally.models.anomaly_types import (
    CLASSES,
    AnomalyClassifier,
    classify_anomaly_type,
)
from fieldtally.models.durations import (
    DurationModel,
    build_job_features,
    predict_job_duration,
)
from fieldtally.models.forecast import forecast_zone_spend
from fieldtally.models.outliers import unlabelled_outlier_scores, with_outlier_score
from fieldtally.models.overcharging import stream_model_scoring
from fieldtally.models.segments import segment_billers, subcontractor_segments
from fieldtally.schemas import HOURS_AND_RATES, INVOICE, double_field_names
from fieldtally.sources.tables import read_table, read_tables
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
    run_sql,
    parametrize_query,
    fetch_sql_rows,
)

EXCESS_RATIOS_SQL = (
    "least(greatest(billed_duration / real_duration - 1, 0), 1), "
    "least(greatest(rate_applied / contract_rate - 1, 0), 1)"
)
ELIGIBILITY_FILTER_SQL = positive(*HOURS_AND_RATES)


def f1_scores(actual, predicted):
    return {
        label: 2
        * sum((actual == label) & (predicted == label))
        / (sum(actual == label) + sum(predicted == label))
        for label in set(actual)
    }


def roc_auc(pos_scores, neg_scores):
    neg_scores = np.sort(neg_scores)
    return (
        np.mean(
            np.searchsorted(neg_scores, pos_scores, "left")
            + np.searchsorted(neg_scores, pos_scores, "right")
        )
        / 2
        / len(neg_scores)
    )


def rmse(predicted, actual):
    return np.sqrt(np.mean((predicted - actual) ** 2))


@parametrize_query(stream_model_scoring, "sample", "odd")
def test_probabilities_match_newton_logistic_regression(answer, data_dir):
    label_sql = "(anomaly_type IN ('overbilling', 'wrong_rate')) IS TRUE"
    train_data = np.array(
        fetch_sql_rows(
            data_dir,
            f"SELECT 1, {EXCESS_RATIOS_SQL}, {label_sql} FROM invoices WHERE {ELIGIBILITY_FILTER_SQL}",
        ),
        dtype=float,
    )
    features = train_data[:, :3]
    labels = train_data[:, 3]
    weights, penalty = np.zeros(3), np.diag([0, 0.001, 0.001])
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (fitted * (1 - fitted)) @ features / len(labels) + penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (fitted - labels) / len(labels) + penalty @ weights
        )

    features_sql = f"SELECT msg_partition, msg_offset, invoice_id, {ELIGIBILITY_FILTER_SQL}, {EXCESS_RATIOS_SQL} FROM {INVOICE_MESSAGES}"
    messages = fetch_sql_rows(data_dir, features_sql)
    expected = [
        (
            *message,
            (
                float(1 / (1 + np.exp(-weights @ [1, hours_excess, rate_excess])))
                if eligible
                else None
            ),
        )
        for *message, eligible, hours_excess, rate_excess in messages
    ]
    assert_rows_equal(answer, expected, tolerance=1e-4)


@parametrize_query(classify_anomaly_type, "sample")
def test_classifier_outperforms_rules_on_messages(answer, data_dir):
    rules_sql = f"CASE WHEN {OVERBILLING} THEN 'overbilling' WHEN {WRONG_RATE} THEN 'wrong_rate' ELSE 'none' END"
    messages = run_sql(
        data_dir, f"SELECT *, {rules_sql} AS by_rules FROM {INVOICE_MESSAGES}"
    ).to_pandas()
    merged = messages.merge(answer.to_pandas(), on=["msg_partition", "msg_offset"])
    actual = merged.anomaly_type.where(merged.anomaly_type.isin(CLASSES), "none")
    model_f1, rules_f1 = (
        np.mean(list(f1_scores(actual, merged[column]).values()))
        for column in ("predicted_type", "by_rules")
    )
    assert model_f1 >= rules_f1 + 0.15


@parametrize_query(classify_anomaly_type)
def test_classifies_every_message_with_invoice_id(answer, data_dir):
    expected_sql = f"SELECT msg_partition, msg_offset, invoice_id FROM {INVOICE_MESSAGES} WHERE invoice_id IS NOT NULL"
    assert_rows_equal(
        answer.drop_columns("predicted_type"), fetch_sql_rows(data_dir, expected_sql)
    )
    assert set(answer["predicted_type"].to_pylist()) <= set(CLASSES)


def test_predictions_are_independent_of_row_order_and_test_labels(
    spark, sample_dir, tmp_path
):
    invoices = read_table(spark, sample_dir, "invoices")
    train_df = invoices.where("billing_date < '2025-03'")
    test_df = invoices.where("billing_date >= '2025-03'")
    first_model, second_model = (
        AnomalyClassifier(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    first_model.train(train_df, seed=1)
    second_model.train(train_df.repartition(7), seed=1)
    predictions = first_model.predict(test_df, train_df)
    relabelled_predictions = second_model.predict(
        test_df.withColumn("anomaly_type", lit("duplicate")), train_df
    )
    assert_rows_equal(
        relabelled_predictions.drop("anomaly_type"),
        collect_sorted_rows(predictions.drop("anomaly_type")),
    )

    pdf = predictions.toPandas()
    scores = f1_scores(
        pdf.anomaly_type.where(pdf.anomaly_type.isin(CLASSES), "none"),
        pdf.predicted_type,
    )
    assert_rows_equal(
        first_model.evaluate(predictions).select("class", "f1"), scores.items()
    )


def test_placeholder_job_id_does_not_mask_duplicates(spark, sample_dir, tmp_path):
    job_id = when(pmod(F.hash("intervention_id"), lit(3)) == 0, "INT1").otherwise(
        col("intervention_id")
    )
    invoices = read_table(spark, sample_dir, "invoices").withColumn(
        "intervention_id", job_id
    )
    train_df = invoices.where("billing_date < '2025-03'")
    test_df = invoices.where("billing_date >= '2025-03'")
    classifier = AnomalyClassifier(spark, str(tmp_path))
    classifier.train(train_df, seed=1)
    scores = dict(
        collect_sorted_rows(
            classifier.evaluate(classifier.predict(test_df, train_df)).select(
                "class", "f1"
            )
        )
    )
    assert scores["duplicate"] > 0.6


@parametrize_query(unlabelled_outlier_scores)
def test_invoices_with_positive_values_have_finite_outlier_scores(answer, data_dir):
    eligible = fetch_sql_rows(
        data_dir, f"FROM invoices WHERE {positive(*double_field_names(INVOICE))}"
    )
    assert_rows_equal(answer.drop_columns("outlier_score"), eligible)
    assert np.isfinite(answer["outlier_score"].to_numpy()).all()


@parametrize_query(unlabelled_outlier_scores, "sample")
def test_outlier_scores_detect_overcharges_without_labels(spark, answer, data_dir):
    pdf = answer.to_pandas()
    scores = pdf.outlier_score
    is_inflated = pdf.billed_amount > 1.2 * pdf.billed_duration * pdf.rate_applied
    has_overcharge_label = pdf.anomaly_type.isin(["overbilling", "wrong_rate"])
    assert roc_auc(scores[has_overcharge_label], scores[pdf.anomaly_type.isna()]) > 0.85
    assert roc_auc(scores[is_inflated], scores[~is_inflated]) > 0.85

    unlabelled = (
        read_table(spark, data_dir, "invoices").drop("anomaly_type").repartition(7)
    )
    assert_rows_equal(
        with_outlier_score(unlabelled),
        collect_sorted_rows(answer.drop_columns("anomaly_type")),
        tolerance=0,
    )


def split_jobs_by_time(data_dir):
    sql = f"""
    SELECT intervention_id, real_duration, intervention_type, {parse_timestamp("start_time")} >= '2025-03-01' AS is_later
    FROM {JOBS} WHERE is_later IS NOT NULL AND real_duration > 0 AND real_duration <= 24"""
    jobs = run_sql(data_dir, sql).to_pandas()
    return jobs[~jobs.is_later], jobs[jobs.is_later]


@parametrize_query(predict_job_duration)
def test_predicts_positive_hours_for_every_held_out_job(answer, data_dir):
    _, test_jobs = split_jobs_by_time(data_dir)
    assert_rows_equal(
        answer.drop_columns("predicted_hours"),
        zip(test_jobs.intervention_id, test_jobs.real_duration),
    )
    assert all(0 < hours < np.inf for hours in answer["predicted_hours"].to_pylist())


@parametrize_query(predict_job_duration, "sample")
def test_duration_model_outperforms_job_type_mean_baseline(
    spark, answer, data_dir, tmp_path
):
    train_jobs, test_jobs = split_jobs_by_time(data_dir)
    type_means = train_jobs.groupby("intervention_type").real_duration.mean()
    baseline_rmse = rmse(
        test_jobs.intervention_type.map(type_means).fillna(
            train_jobs.real_duration.mean()
        ),
        test_jobs.real_duration,
    )
    model_rmse = rmse(
        answer["predicted_hours"].to_numpy(), answer["real_duration"].to_numpy()
    )
    assert model_rmse < 0.9 * baseline_rmse

    jobs = build_job_features(
        *read_tables(spark, data_dir, "interventions", "subcontractors")
    ).repartition(7)
    DurationModel(spark, str(tmp_path)).train(jobs.where("start_day < '2025-03-01'"))
    saved_model = DurationModel(spark, str(tmp_path))
    predictions = saved_model.predict(jobs.where("start_day >= '2025-03-01'"))
    assert_rows_equal(
        predictions.select(answer.column_names),
        collect_sorted_rows(answer),
        tolerance=0,
    )
    assert_rows_equal(
        saved_model.evaluate(predictions), [(len(test_jobs), model_rmse, baseline_rmse)]
    )


@parametrize_query(subcontractor_segments)
def test_segments_cover_billers_with_at_least_ten_invoices(answer, data_dir):
    shares_sql = f"""
    SELECT subcontractor_id, avg(({OVERBILLING} IS TRUE)::INT), avg(({WRONG_RATE} IS TRUE)::INT) FROM invoices
    WHERE subcontractor_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 10"""
    assert_rows_equal(
        answer.drop_columns("segment"), fetch_sql_rows(data_dir, shares_sql)
    )


@parametrize_query(subcontractor_segments, "sample", "odd")
def test_segments_are_compact_converged_and_deterministic(spark, answer, data_dir):
    pdf = answer.to_pandas()
    points = pdf[["hours_share", "rate_share"]].to_numpy()
    segments = pdf.segment.to_numpy()
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()
    assert (assigned_distances**2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert_rows_equal(
        segment_billers(
            read_table(spark, data_dir, "invoices").repartition(7), seed=42
        ),
        collect_sorted_rows(answer),
    )


@pytest.mark.parametrize("flagged_counts", [[3, 3], [0, 0, 50], [0] * 40 + [1, 2, 50]])
def test_few_distinct_points_form_separate_segments(spark, flagged_counts):
    rows = [
        {
            "subcontractor_id": f"SUB{biller}",
            "billed_duration": 2.0 if n < flagged else 1.0,
            "real_duration": 1.0,
        }
        for biller, flagged in enumerate(flagged_counts)
        for n in range(50)
    ]
    actual = (
        segment_billers(make_df(spark, INVOICE, *rows), seed=1)
        .select("segment", "hours_share")
        .distinct()
    )
    assert_rows_equal(
        actual, enumerate(sorted({flagged / 50 for flagged in flagged_counts}))
    )


@parametrize_query(forecast_zone_spend)
def test_forecast_matches_least_squares_fit(answer, data_dir):
    daily_totals_sql = f"""
    SELECT zone, {BILLED_AT}::DATE - DATE '2025-01-01' AS day, sum(billed_amount)
    FROM invoices LEFT JOIN subcontractors USING (subcontractor_id)
    WHERE {valid_numbers_sql("billed_amount")} AND day BETWEEN 0 AND 89 GROUP BY ALL"""
    totals = defaultdict(lambda: np.zeros(90))
    for zone, day, amount in fetch_sql_rows(data_dir, daily_totals_sql):
        totals[zone][day] = amount
    design_matrix = np.array([[day, *np.eye(7)[day % 7]] for day in range(120)])
    expected = [
        (zone, date(2025, 4, 1) + timedelta(days_ahead), float(amount))
        for zone, history in totals.items()
        for days_ahead, amount in enumerate(
            design_matrix[90:] @ np.linalg.lstsq(design_matrix[:90], history)[0]
        )
    ]
    assert_rows_equal(answer, expected, tolerance=1e-6)
