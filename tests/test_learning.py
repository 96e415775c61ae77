"""Tests for the ML models: exact input features and prediction quality on held-out sales."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from starwright.defaults import FORECAST_START, TRAINING_CUTOFF
from starwright.learning.anomalies import (
    build_invoice_features,
    fit_histograms,
    score_invoices,
    score_unusual_invoices,
)
from starwright.learning.customers import predict_repeat_purchase, segment_customers
from starwright.learning.forecast import forecast_genre_revenue
from starwright.learning.genres import impute_track_genre
from starwright.learning.recommendations import PRIOR_WEIGHTS, recommend_tracks
from starwright.model import STORE
from tests.shop import customer, invoice, line, track
from tests.support import (
    assert_same_table,
    data_folder,
    query_pandas,
    query_table,
    collect_sorted_rows,
    source_tables,
)

MODELS = [
    recommend_tracks,
    segment_customers,
    predict_repeat_purchase,
    forecast_genre_revenue,
    impute_track_genre,
    score_unusual_invoices,
]
WEB_SALES = """
    SELECT customer_id, track_id, invoice_id, genre_id, date_, amount
    FROM sales JOIN latest_track USING (track_id) WHERE canal_vente = 'web' AND date_ IS NOT NULL
"""


@pytest.fixture(scope="module")
def sample():
    return data_folder("sf0.1")


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_models_handle_empty_input_and_single_sale(spark, empty, model):
    assert model(spark, empty).count() == 0
    single_sale = {"web_invoice": [invoice(1)], "web_invoice_line": [line(1)]}
    tables = source_tables(
        spark, track=[track(1, genre_id=1)], web_customer=[customer(1)], **single_sale
    )
    values = [
        value
        for row in model(spark, tables).collect()
        for value in row
        if isinstance(value, float)
    ]
    assert np.isfinite(values).all()


def test_recommendations_beat_popularity_baseline_on_holdout(spark, sample):
    sales = query_pandas(WEB_SALES, sample)
    train = sales[sales.date_ < TRAINING_CUTOFF]
    holdout = sales[sales.date_ >= TRAINING_CUTOFF]
    owned_tracks = train.groupby("customer_id").track_id.agg(set)
    popular_tracks = (
        train.groupby("track_id")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = {
        (customer_id, track_id)
        for customer_id, tracks in owned_tracks.items()
        for track_id in [
            candidate
            for candidate in popular_tracks[: len(tracks) + 10]
            if candidate not in tracks
        ][:10]
    }
    recommendations = set(
        collect_sorted_rows(
            recommend_tracks(spark, sample), "nk_customer_id", "nk_track_id"
        )
    )
    holdout_purchases = set(zip(holdout.customer_id, holdout.track_id))
    assert len(recommendations) == 10 * len(owned_tracks)
    assert not any(
        track_id in owned_tracks[customer_id]
        for customer_id, track_id in recommendations
    )
    assert len(recommendations & holdout_purchases) > len(baseline & holdout_purchases)


def test_recommendations_match_brute_force_scoring(spark, awkward):
    sales = query_pandas(WEB_SALES, awkward).fillna({"genre_id": -1})
    purchases = sales[sales.date_ < TRAINING_CUTOFF].drop_duplicates(
        ["customer_id", "track_id"]
    )
    buyer_counts = purchases.value_counts(["track_id", "genre_id"])
    genre_counts = purchases.genre_id.value_counts()

    def iter_top_scores(weight):
        for _, history in purchases.groupby("customer_id"):
            affinity = history.genre_id.value_counts().div(
                genre_counts, fill_value=0
            ) + weight / len(purchases)
            scores = [
                n * affinity[g] / (len(history) + weight)
                for (t, g), n in buyer_counts.items()
                if t not in set(history.track_id)
            ]
            yield from sorted(scores, reverse=True)[:3]

    actual = [
        row[-1]
        for row in collect_sorted_rows(recommend_tracks(spark, awkward, offers=3))
    ]
    assert actual and any(
        actual == pytest.approx(list(iter_top_scores(weight)))
        for weight in PRIOR_WEIGHTS
    )


def test_segments_are_compact_and_customers_map_to_nearest_centroid(spark, sample):
    customers = segment_customers(spark, sample).toPandas()
    features = np.log1p(
        customers[["recency_days", "invoices", "revenue"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.sort_values("revenue").index) == [0, 1, 2, 3, 4]
    assert (
        distances[np.arange(len(customers)), customers.segment].sum()
        < 0.3 * (features**2).to_numpy().sum()
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() > 0.98


def test_repeat_purchase_auc_is_at_least_recency_baseline(spark, sample):
    customers = predict_repeat_purchase(spark, sample).toPandas()

    def area_under_roc(scores):
        num_positives = customers.bought_again.sum()
        u_statistic = (
            scores.rank()[customers.bought_again].sum()
            - num_positives * (num_positives + 1) / 2
        )
        return u_statistic / (num_positives * (len(customers) - num_positives))

    assert customers.probability.between(0, 1).all()
    assert area_under_roc(customers.probability) >= area_under_roc(
        -customers.recency_days
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    daily_revenue = (
        query_pandas(WEB_SALES, sample)
        .astype({"amount": float})
        .groupby(["genre_id", "date_"])
        .amount.sum()
    )
    result = forecast_genre_revenue(spark, sample).toPandas().astype({"actual": float})
    last_week = [
        FORECAST_START + timedelta((day - FORECAST_START).days % 7 - 7)
        for day in result.date_
    ]
    baseline = daily_revenue.reindex(
        pd.MultiIndex.from_arrays([result.nk_genre_id, last_week]), fill_value=0
    ).to_numpy()
    assert ((result.forecast - result.actual) ** 2).sum() < 0.7 * (
        (baseline - result.actual) ** 2
    ).sum()


def test_forecast_captures_weekly_seasonality_despite_outliers_and_sales_spike(spark):
    def get_units_sold(day):
        return 30 if day.weekday() == 5 else 10

    days = [datetime(2024, 5, 31) - timedelta(offset) for offset in range(300)]
    sales = [
        *[(day, get_units_sold(day)) for day in days],
        (datetime(1924, 5, 1), 10),
        (days[3], 1_000_000),
    ]
    sales += [(days[20], 1)] * 500
    tables = source_tables(
        spark,
        track=[track(1, genre_id=1)],
        web_customer=[customer(1)],
        web_invoice=[
            invoice(id_, invoice_date=day) for id_, (day, _) in enumerate(sales)
        ],
        web_invoice_line=[
            line(id_, invoice_id=id_, quantity=units)
            for id_, (_, units) in enumerate(sales)
        ],
    )
    forecasts = dict(
        collect_sorted_rows(forecast_genre_revenue(spark, tables), "date_", "forecast")
    )
    assert (
        forecasts
        == {
            day: pytest.approx(0.99 * get_units_sold(day), rel=0.1) for day in forecasts
        }
        and len(forecasts) == 28
    )


@pytest.mark.parametrize(
    ("new_levels", "old_levels"), [([60], [30]), ([300], [30]), ([5, 40], [25, 10])]
)
def test_forecast_adapts_to_recent_level_shift(spark, new_levels, old_levels):
    units_sold = np.random.default_rng(0).poisson(
        [old_levels] * 305 + [new_levels] * (25 + 28)
    )
    days = [
        datetime(2024, 6, 1) + timedelta(day - 330) for day in range(len(units_sold))
    ]
    sales = [index for index, count in np.ndenumerate(units_sold) for _ in range(count)]
    tables = source_tables(
        spark,
        track=[track(genre, genre_id=genre) for genre in range(len(new_levels))],
        web_customer=[customer(1)],
        web_invoice=[invoice(id_, invoice_date=day) for id_, day in enumerate(days)],
        web_invoice_line=[
            line(id_, invoice_id=day, track_id=genre)
            for id_, (day, genre) in enumerate(sales)
        ],
    )
    forecast_rows = collect_sorted_rows(
        forecast_genre_revenue(spark, tables), "date_", "nk_genre_id", "forecast"
    )
    forecast = np.reshape([row[2] for row in forecast_rows], (28, -1)) / 0.99
    actual = units_sold[330:]
    assert ((forecast - actual) ** 2).sum() < (
        (np.tile(units_sold[323:330], (4, 1)) - actual) ** 2
    ).sum()


EXACT_COLUMN_QUERIES = {
    segment_customers: f"""
        SELECT customer_id AS nk_customer_id, (max(max(date_)) OVER () - max(date_))::INTEGER AS recency_days,
            count(DISTINCT invoice_id) AS invoices, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
        FROM ({WEB_SALES}) GROUP BY customer_id
    """,
    predict_repeat_purchase: f"""
        SELECT customer_id AS nk_customer_id, (-max(day) FILTER (day < 0))::INTEGER AS recency_days,
            count(DISTINCT invoice_id) FILTER (day < 0) AS invoices, bool_or(day BETWEEN 0 AND 179) AS bought_again
        FROM (SELECT *, date_ - DATE '2024-01-01' AS day FROM ({WEB_SALES})) GROUP BY ALL HAVING invoices > 0
    """,
    forecast_genre_revenue: f"""
        SELECT genre_id AS nk_genre_id, date_, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS actual
        FROM (
            SELECT genre_id, DATE '2024-06-01' + unnest(range(28))::INTEGER AS date_
            FROM (SELECT DISTINCT genre_id FROM ({WEB_SALES}) WHERE genre_id IS NOT NULL AND date_ < '2024-06-01')
        ) LEFT JOIN ({WEB_SALES}) USING (genre_id, date_) GROUP BY ALL
    """,
    impute_track_genre: "SELECT track_id AS nk_track_id, genre_id AS nk_genre_id FROM latest_track",
    score_unusual_invoices: """
        SELECT canal_vente, invoice_id AS nk_invoice_id, total, count(invoice_line_id) AS lines
        FROM latest_invoice LEFT JOIN latest_line USING (canal_vente, invoice_id) GROUP BY ALL
    """,
}


@pytest.mark.parametrize(
    "model", EXACT_COLUMN_QUERIES, ids=lambda model: model.__name__
)
def test_non_prediction_columns_match_reference_sql(spark, awkward, model):
    expected = query_table(EXACT_COLUMN_QUERIES[model], awkward)
    assert_same_table(
        model(spark, awkward).toArrow().select(expected.column_names), expected
    )


@pytest.mark.parametrize(
    ("model", "cutoff", "outcome"),
    [
        (recommend_tracks, TRAINING_CUTOFF, []),
        (predict_repeat_purchase, TRAINING_CUTOFF, ["bought_again"]),
        (forecast_genre_revenue, FORECAST_START, ["actual"]),
    ],
    ids=["recommendations", "repeat purchases", "forecast"],
)
def test_sales_on_or_after_cutoff_do_not_leak_into_model(spark, model, cutoff, outcome):
    def get_predictions(day_offsets):
        cutoff_ts = datetime(cutoff.year, cutoff.month, cutoff.day)
        tables = source_tables(
            spark,
            track=[track(id_, genre_id=id_ % 2) for id_ in range(17)],
            web_customer=[customer(id_) for id_ in range(41)],
            web_invoice=[
                invoice(
                    day, customer_id=day % 41, invoice_date=cutoff_ts + timedelta(day)
                )
                for day in day_offsets
            ],
            web_invoice_line=[
                line(day, invoice_id=day, track_id=day % 17) for day in day_offsets
            ],
        )
        return collect_sorted_rows(model(spark, tables).drop(*outcome))

    with_holdout = get_predictions(range(-400, 60, 10))
    without_holdout = get_predictions(range(-400, 0, 10))
    assert [row[:-1] for row in with_holdout] == [row[:-1] for row in without_holdout]
    assert [row[-1] for row in with_holdout] == pytest.approx(
        [row[-1] for row in without_holdout], rel=1e-4
    )


def test_genre_imputation_error_is_low_and_decreases_with_confidence(spark, sample):
    tracks = impute_track_genre(spark, sample).toPandas()
    assert (
        tracks.predicted_genre_id.notna().all()
        and tracks.confidence.between(0, 1).all()
    )
    labeled = tracks.dropna()
    misclassified = labeled.predicted_genre_id != labeled.nk_genre_id
    assert misclassified.mean() < 0.2 * (
        1 - labeled.nk_genre_id.value_counts(normalize=True).max()
    )
    assert (
        misclassified[labeled.confidence > 0.8].mean()
        < misclassified[labeled.confidence <= 0.8].mean()
    )


@pytest.mark.parametrize("album_id", [1, None])
def test_track_genre_does_not_leak_into_its_own_prediction(spark, album_id):
    other_tracks = [
        track(2, album_id=1, genre_id=5),
        track(3, album_id=1, genre_id=6),
        track(4, album_id=1, genre_id=7),
    ]
    catalogs = [
        [track(1, album_id=album_id, genre_id=genre_id), *other_tracks]
        for genre_id in (None, 1, 5, 7)
    ]
    predictions = {
        collect_sorted_rows(
            impute_track_genre(spark, source_tables(spark, track=rows))
        )[0][2:]
        for rows in catalogs
    }
    assert len(predictions) == 1 and predictions.pop() == (5, pytest.approx(0.25))


def test_invoice_with_outlier_quantity_has_highest_anomaly_score(spark):
    tables = source_tables(
        spark,
        track=[track(1)],
        web_customer=[customer(1)],
        store_invoice=[invoice(id_) for id_ in range(200)],
        store_invoice_line=[
            line(id_, invoice_id=id_, quantity=400_638_133 if id_ == 7 else 1)
            for id_ in range(200)
        ],
    )
    anomalies_df = score_unusual_invoices(spark, tables).where("flagged OR score > 0")
    assert collect_sorted_rows(anomalies_df, "nk_invoice_id", "reason", "flagged") == [
        (7, "quantity", True)
    ]


def test_new_invoices_are_scored_against_fitted_histograms(spark):
    def make_features(*hours):
        invoices = [
            invoice(id_, invoice_date=datetime(2024, 1, 5, hour))
            for id_, hour in enumerate(hours)
        ]
        return build_invoice_features(
            source_tables(spark, store_invoice=invoices), STORE
        )

    scored_df = score_invoices(
        make_features(10, 11, 3), fit_histograms(make_features(*[10] * 8, 11, 11))
    )
    expected = [
        (0, 0, None),
        (1, pytest.approx(np.log(4)), "hour"),
        (2, pytest.approx(np.log(16)), "hour"),
    ]
    assert (
        collect_sorted_rows(scored_df, "nk_invoice_id", "score", "reason") == expected
    )
