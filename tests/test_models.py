"""Tests for the models against brute-force baselines and held-out sales."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from starmart.models.clusters import cluster_customers
from starmart.models.repeat_purchase import predict_repeat_purchases
from starmart.plans import silver
from starmart.queries.inputs import read_silver_sales, build_star
from starmart.sources.feeds import SALES
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    settings,
    table,
)

HISTORY_COLUMNS = ["sls_cust_id", "recency_days", "total_orders", "total_sales"]
CUTOFF = date(2025, 1, 1)


def expected_purchase_history(data_dir, as_of, max_order_date="9999-12-31"):
    query = f"""
        SELECT sls_cust_id, DATE '{as_of}' - max(sls_order_dt), count(DISTINCT sls_ord_num),
            coalesce(sum(sls_sales), 0)::BIGINT
        FROM result WHERE sls_order_dt <= '{max_order_date}' GROUP BY 1
    """
    return run_sql_definition(data_dir, "attributed_sales", query)


def make_one_sale_per_customer(spark, amounts, order_date=20250601):
    rows = [
        (f"O{n}", "P", n, order_date, 0, 0, amount, 1, amount)
        for n, amount in enumerate(amounts)
    ]
    return silver.sales(table(spark, SALES.ddl, rows))


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def lowest_k_means_cost(points, n_init=40):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, 1)
        while len(centroids) < 5:
            min_sq_dists = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=min_sq_dists / min_sq_dists.sum())]
            )
        for _ in range(40):
            cluster_ids = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[cluster_ids == n].mean(axis=0) for n in set(cluster_ids)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * num_negatives)


@pytest.mark.parametrize(
    "amounts, groups",
    [
        ([], 0),
        ([7] * 9, 1),
        ([7, 7, 80, 900], 3),
        ([1, 1, 50_000, 50_001, 50_002, 50_003], 5),
    ],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_points(
    spark, amounts, groups
):
    assignments = cluster_customers(
        make_one_sale_per_customer(spark, amounts), date(2026, 1, 1)
    ).collect()

    assert len(assignments) == len(amounts)
    assert {customer.cluster_id for customer in assignments} == set(range(groups))
    assert all(customer.distance < 1e-9 for customer in assignments)


def test_one_year_of_history_is_sufficient_for_training(spark):
    # Synthetic customers who order roughly monthly until they churn.
    rng, rows = np.random.default_rng(3), []
    for customer_id in range(600):
        signup_offset = rng.integers(300)
        order_offsets = signup_offset + np.cumsum(rng.exponential(30, 40)).astype(int)
        for day_offset in order_offsets[
            order_offsets < signup_offset + rng.exponential(300)
        ]:
            order_date = int(f"{date(2024, 1, 1) + timedelta(int(day_offset)):%Y%m%d}")
            rows.append((f"O{len(rows)}", "P", customer_id, order_date, 0, 0, 5, 1, 5))

    scored_pdf = predict_repeat_purchases(
        silver.sales(table(spark, SALES.ddl, rows)), CUTOFF
    ).toPandas()

    labels = scored_pdf.ordered_again
    recency_auc = area_under_curve(-scored_pdf.recency_days, labels)
    assert recency_auc >= 0.8
    assert area_under_curve(scored_pdf.probability, labels) >= recency_auc - 0.03
    assert ((scored_pdf.probability - labels) ** 2).mean() <= 0.8 * labels.var(ddof=0)


def test_auc_is_comparable_to_recency_baseline_on_one_year_of_sample_sales(
    spark, medium_dir
):
    recent_sales_df = read_silver_sales(spark, medium_dir).where(
        "sls_order_dt >= '2024-01-01'"
    )
    scored_pdf = predict_repeat_purchases(recent_sales_df, CUTOFF).toPandas()

    recency_auc = area_under_curve(-scored_pdf.recency_days, scored_pdf.ordered_again)
    assert (
        area_under_curve(scored_pdf.probability, scored_pdf.ordered_again)
        >= recency_auc - 0.03
    )


def test_post_cutoff_sales_affect_labels_without_leaking_into_predictions(
    spark, odd_dir
):
    sales_df = read_silver_sales(spark, odd_dir)
    scored_df = predict_repeat_purchases(sales_df, CUTOFF)
    pre_cutoff_scored_df = predict_repeat_purchases(
        sales_df.where(col("sls_order_dt") < CUTOFF), CUTOFF
    )

    repeat_customers_sql = (
        "SELECT DISTINCT sls_cust_id FROM result WHERE year(sls_order_dt) = 2025"
    )
    repeat_customers = set(
        collect_rows(
            run_sql_definition(odd_dir, "attributed_sales", repeat_customers_sql)
        )
    )
    assert all(
        row.ordered_again == ((row.sls_cust_id,) in repeat_customers)
        for row in scored_df.collect()
    )
    assert_same_rows(
        scored_df.select(HISTORY_COLUMNS),
        expected_purchase_history(odd_dir, CUTOFF, "2024-12-31"),
    )
    assert_same_rows(
        scored_df.drop("ordered_again"), pre_cutoff_scored_df.drop("ordered_again")
    )


@pytest.mark.parametrize(
    "day", [20240601, 20220601], ids=["no training year", "one outcome"]
)
def test_degenerate_training_data_still_yields_valid_probabilities(spark, day):
    scored_rows = predict_repeat_purchases(
        make_one_sale_per_customer(spark, [5, 9], day), CUTOFF
    ).collect()
    assert [0 < customer.probability < 1 for customer in scored_rows] == [True, True]
