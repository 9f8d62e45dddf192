"""Validate sketches against exact counts, and ML models against held-out data and simple baselines."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martwright import queries
from martwright.learning import orders, passengers, recommendations, reviews
from martwright.plans import customers, geography, logistics
from martwright.queries import audits, cross_checks, estimates, inputs, marts
from martwright.session import create_report_df, temporary_settings
from martwright.sources.tables import read_table
from tests import made_up
from tests.comparison import assert_rows, connect, collect_rows, run_selected


@pytest.fixture(scope="module")
def larger_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def run_reference_sql(query: str, folder: str) -> list[tuple]:
    return connect(folder).sql(cross_checks.expand_shared_ctes(query)).fetchall()


def split_train_test(df) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = df.toArrow().to_pandas()
    return pdf[pdf.split == "train"], pdf[pdf.split == "test"]


def test_approximate_counts_are_within_tolerance(spark, larger_dir):
    exact = {
        row[:4]: row[4:]
        for row in run_reference_sql(
            cross_checks.sql("fact_orders_geography"), larger_dir
        )
    }
    estimated = {
        row[:4]: row[4:]
        for row in collect_rows(marts.fact_geography_approx(spark, larger_dir))
    }
    assert estimated == {
        group: pytest.approx(counts, rel=0.05, abs=2) for group, counts in exact.items()
    }


def test_merging_duplicate_sketches_does_not_double_count_customers(
    spark, warehouse, larger_dir
):
    query = """
        WITH ${purchases}
        SELECT customer_state, year(order_purchase_date), count(DISTINCT customer_unique_id) FROM purchases
        WHERE customer_state IS NOT NULL AND order_purchase_date IS NOT NULL AND customer_unique_id IS NOT NULL
        GROUP BY ROLLUP (1, 2)
    """
    sketches_df = warehouse.publish(
        "reach",
        geography.build_monthly_reach_sketches(
            inputs.read_purchases(spark, larger_dir)
        ),
    )
    estimated = {
        row[1:3]: row[3]
        for row in collect_rows(
            geography.estimate_reach(sketches_df.union(sketches_df))
        )
    }
    assert estimated == pytest.approx(
        {row[:2]: row[2] for row in run_reference_sql(query, larger_dir)},
        rel=0.06,
        abs=2,
    )


def test_delivery_time_quantiles_are_within_rank_tolerance(spark):
    rng = random.Random(0)
    start = pd.Timestamp("2018-03-01")
    seconds = sorted(int(rng.expovariate(1e-5)) for _ in range(20_000))
    rows = [
        (f"o{n}", None, None, str(start), None, None, str(start + timedelta(0, s)))
        for n, s in enumerate(seconds)
    ]
    edge_case_rows = [
        *rows[:500],
        (None, *rows[0][1:]),
        ("early", None, None, str(start), None, None, "2018-01-01 00:00:00"),
    ]
    orders_df = made_up.table(spark, "shop_orders", rows + edge_case_rows)
    ((month, count, *quantiles),) = logistics.compute_delivery_time_quantiles(
        orders_df
    ).collect()
    assert (month, count) == (date(2018, 3, 1), 20_000)
    assert [seconds.index(value) / count for value in quantiles] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.005
    )


def test_frequent_join_keys_include_heavy_hitters_and_exclude_rare_keys(
    spark, larger_dir
):
    estimated_counts = {
        row[:2]: row[2]
        for row in collect_rows(audits.frequent_join_keys(spark, larger_dir))
    }
    query = """
        SELECT name, key, count(*), sum(count(*)) OVER (PARTITION BY name)
        FROM (SELECT 'customer_id', customer_id FROM shop_orders
              UNION ALL SELECT 'seller_id', seller_id FROM shop_order_items
              UNION ALL SELECT 'product_id', product_id FROM shop_order_items) keys(name, key)
        WHERE key IS NOT NULL GROUP BY name, key
    """
    for name, key, count, total in run_reference_sql(query, larger_dir):
        if (name, key) in estimated_counts:
            assert (
                count >= 0.005 * total
                and abs(estimated_counts.pop((name, key)) - count) <= 0.005 * total
            )
        else:
            assert count < 0.01 * total
    assert not estimated_counts


def test_sample_deterministically_selects_ten_percent_of_customers_with_all_rows(
    spark, data_dir
):
    query = """
        SELECT customer_id, count(*), (SELECT count(*) FROM shop_orders o WHERE o.customer_id = c.customer_id)
        FROM shop_customers c WHERE customer_id IS NOT NULL GROUP BY customer_id
    """
    population = set(run_reference_sql(query, data_dir))
    sample = set(collect_rows(marts.source_dev_sample(spark, data_dir)))
    assert (
        sample <= population
        and abs(len(sample) - len(population) / 10) <= 1.5 * len(population) ** 0.5
    )

    orders_df, customers_df = inputs.read_model_sources(spark, data_dir)
    _, subset_sample_df = customers.sample_sources(
        orders_df, customers_df.where("customer_id < '8'").repartition(3)
    )
    assert {row.customer_id for row in subset_sample_df.collect()} == {
        row[0] for row in sample if row[0] < "8"
    }


def test_delivery_zones_match_reference_k_means(spark, awkward_dir):
    points = pd.read_parquet(f"{awkward_dir}/shop_geolocation.parquet")
    points = points[
        points.geolocation_lat.between(-90, 90)
        & points.geolocation_lng.between(-180, 180)
    ]
    coordinates = points[["geolocation_lat", "geolocation_lng"]].to_numpy()
    state_counts = points.geolocation_state.value_counts()
    top_states = sorted(
        state_counts.index, key=lambda state: (-state_counts[state], state)
    )[:8]
    centroids = [
        coordinates[points.geolocation_state == state].mean(axis=0)
        for state in top_states
    ]
    for _ in range(10):
        labels = (
            ((coordinates[:, None] - np.array(centroids)) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        centroids = [
            coordinates[labels == n].mean(axis=0) if n in labels else centroid
            for n, centroid in enumerate(centroids)
        ]
    expected = [
        (n + 1, *centroid.tolist(), int((labels == n).sum()))
        for n, centroid in enumerate(centroids)
    ]
    assert_rows(estimates.delivery_zones(spark, awkward_dir), expected)


def test_survival_model_beats_base_rate_baseline(spark, data_dir):
    train, test = split_train_test(estimates.passenger_survival_model(spark, data_dir))
    assert ((test.probability - test.label) ** 2).mean() <= 0.85 * (
        (train.label.mean() - test.label) ** 2
    ).mean()


def test_age_model_beats_mean_baseline(spark, data_dir):
    train, test = split_train_test(estimates.passenger_age_model(spark, data_dir))
    model_error, baseline_error = (
        np.linalg.norm(prediction - test.known_age)
        for prediction in (test.predicted_age, train.known_age.mean())
    )
    assert model_error <= 0.85 * baseline_error


@pytest.mark.parametrize(
    ("model", "label", "output"),
    [
        (passengers.survival_chances, "survived", "probability"),
        (passengers.estimated_ages, "age", "predicted_age"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_dir, model, label, output
):
    passengers_df = read_table(spark, awkward_dir, "passengers")
    relabeled_df = passengers_df.withColumn(
        label, F.when(F.col("passenger_id") % 5 == 0, "1").otherwise(F.col(label))
    )
    assert_rows(
        model(relabeled_df).select("passenger_id", output),
        collect_rows(model(passengers_df).select("passenger_id", output)),
    )


def test_delivery_days_model_beats_median_baseline(spark, data_dir):
    train, test = split_train_test(estimates.delivery_days_model(spark, data_dir))
    baseline_mae = (train.actual_days.median() - test.actual_days).abs().mean()
    assert (test.predicted_days - test.actual_days).abs().mean() <= 0.9 * baseline_mae


def test_sentiment_model_meets_auc_threshold(spark, data_dir):
    _, test = split_train_test(estimates.review_sentiment_model(spark, data_dir))
    negative_review_scores, positive_review_scores = (
        test.probability[test.label == label].to_numpy() for label in (1, 0)
    )
    roc_auc = (
        np.sign(negative_review_scores[:, None] - positive_review_scores).mean() + 1
    ) / 2
    assert roc_auc >= 0.85


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, data_dir):
    query = """
        WITH ${written_orders}
        SELECT customer_state, order_purchase_timestamp::DATE, count(DISTINCT order_id)
        FROM written_orders JOIN shop_customers USING (customer_id) GROUP BY ALL
    """
    volumes = Counter({row[:2]: row[2] for row in run_reference_sql(query, data_dir)})
    forecast = collect_rows(estimates.order_volume_forecast(spark, data_dir))
    start_date = estimates.FORECAST_FROM
    model_error = baseline_error = 0
    for state, day, actual, predicted in forecast:
        assert actual == volumes[state, day] and predicted >= 0
        model_error += (predicted - actual) ** 2
        baseline_error += (
            volumes[state, start_date + timedelta((day - start_date).days % 7 - 7)]
            - actual
        ) ** 2
    assert 0 < model_error <= 0.9 * baseline_error

    orders_df, customers_df = inputs.read_model_sources(spark, data_dir)
    history_df = orders_df.where(F.col("order_purchase_timestamp") < str(start_date))
    history_only_forecast_df = orders.forecast_order_volume(
        history_df, customers_df, start_date
    )
    assert_rows(
        history_only_forecast_df,
        [(state, day, 0, predicted) for state, day, _, predicted in forecast],
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, larger_dir):
    query = """
        WITH ${written_orders}
        SELECT DISTINCT customer_unique_id, product_id, order_purchase_timestamp < '2019-07-01' AS is_past
        FROM written_orders JOIN shop_customers USING (customer_id) JOIN shop_order_items USING (order_id)
        WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL AND is_past IS NOT NULL
    """
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for customer, product, is_past in run_reference_sql(query, larger_dir):
        (history if is_past else holdout)[customer].add(product)
    for customer, _, product in collect_rows(
        estimates.product_recommendations(spark, larger_dir)
    ):
        recommended[customer].add(product)
    assert recommended.keys() == history.keys() and all(
        len(recommended[customer] - history[customer]) == 5 for customer in history
    )

    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    model_hits = baseline_hits = 0
    for customer in history.keys() & holdout.keys():
        candidates = [
            product
            for product in best_sellers[: len(history[customer]) + 5]
            if product not in history[customer]
        ]
        model_hits += bool(holdout[customer] & recommended[customer])
        baseline_hits += bool(holdout[customer] & set(candidates[:5]))
    assert model_hits > baseline_hits


def test_recommendation_scores_match_brute_force_search(spark):
    rng = random.Random(2)
    categories = {f"g{i}": rng.choice(["a", "a", "b", "c", None]) for i in range(30)}
    products_by_customer = {
        f"p{size}": set(rng.sample(sorted(categories), size)) for size in range(1, 31)
    }
    purchases = [
        (customer, product)
        for customer, products in products_by_customer.items()
        for product in sorted(products)
    ]
    buyer_counts = Counter(row[1] for row in purchases)
    category_counts = Counter(categories[row[1]] for row in purchases)

    def score(customer, product):
        same_category_count = (
            sum(
                categories[other] == categories[product]
                for other in products_by_customer[customer]
            )
            if categories[product]
            else 0
        )
        return buyer_counts[product] * (
            same_category_count / category_counts[categories[product]]
            + 2 / len(purchases)
        )

    purchases_df = create_report_df(
        spark, purchases, "customer_unique_id string, product_id string"
    )
    products_df = made_up.table(spark, "shop_products", categories.items())
    recommended = collect_rows(
        recommendations.recommend(purchases_df, products_df, block_size=4)
    )
    assert len(
        {(customer, product) for customer, _, product in recommended} - set(purchases)
    ) == len(recommended)
    expected = []
    for customer, products in products_by_customer.items():
        scores = sorted(
            (score(customer, product) for product in categories.keys() - products),
            reverse=True,
        )
        expected += [
            (customer, rank, value) for rank, value in enumerate(scores[:5], start=1)
        ]
    assert_rows(
        [
            (customer, rank, score(customer, product))
            for customer, rank, product in recommended
        ],
        expected,
    )


def test_topic_model_recovers_synthetic_topics(spark):
    # Each synthetic message is sampled from a single topic's vocabulary.
    rng = random.Random(3)
    vocabularies = {
        label: [label + letter for letter in "abcdefghijkl"] for label in ("pa", "zo")
    }
    rows = [
        (str(i), label, 5, None, " ".join(rng.sample(words, 4)))
        for i in range(200)
        for label, words in vocabularies.items()
    ]
    reviews_df = made_up.table(
        spark,
        "shop_order_reviews",
        [*rows, ("r", "no words", 5, None, "?!"), ("r", "no message")],
    )
    assignments = (
        reviews.assign_topics(reviews_df, topic_count=2)
        .drop("review_id", "topic_share")
        .distinct()
        .collect()
    )
    assert sorted(row.order_id for row in assignments) == [
        "no message",
        "no words",
        "pa",
        "zo",
    ]
    for label, topic, words, reason in assignments:
        assert (
            set(words.split()) <= set(vocabularies[label])
            if topic
            else reason == label.replace(" ", "_")
        )


def test_every_review_gets_topic_or_reason_regardless_of_row_order(spark, data_dir):
    reviews_df = read_table(spark, data_dir, "shop_order_reviews")
    assignments = collect_rows(reviews.assign_topics(reviews_df))
    assert len(assignments) == reviews_df.distinct().count() and all(
        (row[2] is None) != (row[5] is None) for row in assignments
    )
    with temporary_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        assert_rows(
            reviews.assign_topics(reviews_df.orderBy(F.desc("review_comment_message"))),
            assignments,
        )


def test_forecast_includes_states_without_recent_orders(spark):
    days = [date(2019, 9, 1) + timedelta(offset) for offset in range(30)]
    rows = [
        ("old", "c1", None, "2011-01-01 12:00:00"),
        *((str(day), "c2", None, f"{day} 12:00:00") for day in days),
    ]
    customers_df = made_up.table(
        spark,
        "shop_customers",
        [("c1", "p", None, None, "OLD"), ("c2", "p", None, None, "NEW")],
    )
    forecast_df = orders.forecast_order_volume(
        made_up.table(spark, "shop_orders", rows), customers_df, date(2019, 10, 1)
    )
    min_predictions = dict(
        collect_rows(
            forecast_df.groupBy("customer_state").agg(F.min("predicted_orders"))
        )
    )
    assert 0 < min_predictions["OLD"] < 0.01 and min_predictions["NEW"] > 0.5


@pytest.mark.parametrize(
    "name", sorted(queries.by_name().keys() - set(cross_checks.names()))
)
class TestOddInput:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, awkward_dir, empty_dir):
        def run_query(name):
            return [
                queries.by_name()[name](spark, folder).toArrow().to_pandas()
                for folder in (awkward_dir, empty_dir)
            ]

        with run_selected(request, spark, run_query) as futures:
            yield futures

    def test_estimates_are_non_null_and_empty_input_returns_no_rows(
        self, results, name
    ):
        edge_case_pdf, empty_pdf = results[name].result()
        assert len(edge_case_pdf) > 0 and len(empty_pdf) == 0
        assert (
            edge_case_pdf.filter(regex="probability|predicted|approx")
            .notna()
            .all(axis=None)
        )
