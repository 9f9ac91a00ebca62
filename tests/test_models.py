"""Test models against exact solutions, or against simple baselines on holdout data."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from deskmart.models import (
    forecast,
    outlook,
    predictions,
    ratings,
    recommendations,
    segments,
)
from deskmart.plans.handoffs import handoff_rank
from tests import made_up
from tests.made_up import version
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

PREDICTIONS = (
    predictions.predict_first_contact_resolution,
    predictions.predict_handle_time,
    predictions.impute_missing_ratings,
)


def query_to_pandas(location, sql):
    return pd.DataFrame(fetch_sql_rows(location, sql))


def records(pdf, *drop_columns):
    return pdf.drop(columns=list(drop_columns)).to_dict("records")


def test_handoff_scores_match_exact_pagerank(setting):
    edges = query_to_pandas(setting[1], "FROM agent_handoffs")
    agents = sorted({*edges.from_agent_id, *edges.to_agent_id})
    adjacency = edges.pivot(
        index="to_agent_id", columns="from_agent_id", values="handoffs"
    )
    adjacency = adjacency.reindex(index=agents, columns=agents).fillna(0).to_numpy(int)
    in_degree = adjacency.sum(axis=1)
    out_degree = adjacency.sum(axis=0)
    n = len(agents)
    transitions = np.where(out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * transitions, np.full(n, 0.15 / n))
    expected = {
        "agent_id": agents,
        "handoffs_in": in_degree,
        "handoffs_out": out_degree,
        "score": scores,
    }
    assert_same_rows(handoff_rank(*setting), records(pd.DataFrame(expected)), 1e-8)


def test_adjusted_ratings_match_closed_form_ridge_regression(setting):
    rows = query_to_pandas(
        setting[1],
        "SELECT agent_id, support_area_id, customer_rating FROM interactions",
    )
    rows = rows.dropna().astype(int)
    design = (
        np.hstack([pd.get_dummies(rows.agent_id), pd.get_dummies(rows.support_area_id)])
        * 1.0
    )
    mean = rows.customer_rating.mean()
    regularized_gram = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        regularized_gram, design.T @ (rows.customer_rating - mean)
    )
    expected = rows.groupby("agent_id").customer_rating.agg(
        ratings="size", avg_rating="mean"
    )
    expected["adjusted_rating"] = mean + effects[: len(expected)]
    actual_df = ratings.adjusted_agent_ratings(*setting)
    assert_same_rows(actual_df, records(expected.reset_index()), 1e-8)


def test_resolution_outlook_matches_converged_markov_chain(spark, unruly_tables):
    transitions = fetch_sql_rows(unruly_tables, "FROM status_moves")
    states = list(
        {(row["source_id"], row["area"], row["status"]) for row in transitions}
    )
    n = len(states)
    state_counts = np.zeros(n)
    transition_counts = np.zeros((n, n))
    rewards = np.zeros((n, 2))
    for source, area, status, next_status, has_next in map(dict.values, transitions):
        state_idx = states.index((source, area, status))
        state_counts[state_idx] += 1
        rewards[state_idx] += [next_status == "RESOLVED", has_next]
        if has_next and next_status != "RESOLVED":
            transition_counts[state_idx, states.index((source, area, next_status))] += 1
    values = np.zeros_like(rewards)
    for _ in range(5000):
        values = (rewards + transition_counts @ values) / state_counts[:, None]

    actual_df = outlook.resolution_outlook(spark, unruly_tables)
    expected = [
        dict(zip(actual_df.columns, (*state, int(count), *value)))
        for state, count, value in zip(states, state_counts, values.tolist())
    ]
    assert_same_rows(actual_df, expected, 1e-7)


@pytest.mark.parametrize(
    ("predict", "rows", "target", "group", "average", "power"),
    [
        (
            predictions.predict_first_contact_resolution,
            """FROM ticket_versions WHERE version_no = 1 AND interaction_date IS NOT NULL
            AND first_contact_resolution IN (0, 1)""",
            "first_contact_resolution",
            "support_area_id",
            "mean",
            2,
        ),
        (
            predictions.predict_handle_time,
            "FROM interactions WHERE interaction_date IS NOT NULL AND handle_time > 0",
            "handle_time",
            "support_area_id",
            "median",
            1,
        ),
        (
            predictions.impute_missing_ratings,
            "FROM interactions",
            "customer_rating",
            "query_status",
            "mean",
            2,
        ),
    ],
    ids=["resolution", "handle time", "rating"],
)
def test_predictions_beat_group_average_baseline_on_holdout(
    spark, sample_tables, predict, rows, target, group, average, power
):
    contacts = query_to_pandas(sample_tables, rows).set_index("mart_id").sort_index()
    is_train = (contacts.interaction_date < predictions.CUTOFF) & contacts[
        target
    ].notna()
    train = contacts[is_train]
    holdout = contacts[~is_train]
    group_averages = holdout[group].map(train.groupby(group)[target].agg(average))
    baseline = group_averages.fillna(train[target].agg(average))

    result = (
        pd.DataFrame(collect_rows(predict(spark, sample_tables)))
        .set_index("mart_id")
        .sort_index()
    )
    assert result.actual.astype(float).equals(holdout[target].astype(float))
    predicted = result.iloc[:, -1]
    assert predicted.between(train[target].min(), train[target].max()).all()
    errors = [
        ((pred - result.actual).abs() ** power).mean() for pred in (predicted, baseline)
    ]
    assert errors[0] < errors[1]


@pytest.mark.parametrize("predict", [*PREDICTIONS, forecast.contact_volume_forecast])
def test_holdout_labels_do_not_leak_into_predictions(
    spark, unruly_tables, tmp_path, predict
):
    label_maps = {
        "first_contact_resolution": {0: 1, 1: 0},
        "customer_rating": {5: 1},
        "handle_time": {60: 6000},
    }

    def perturb_holdout_row(row):
        if (row["interaction_date"] or datetime.min) < datetime(2024, 3, 18):
            return row
        changes = {
            name: mapping.get(row[name], row[name])
            for name, mapping in label_maps.items()
        }
        return row | changes | {"interaction_date": datetime(2024, 3, 20)}

    mart_rows = map(
        perturb_holdout_row, fetch_sql_rows(unruly_tables, "FROM interaction_mart")
    )
    perturbed = made_up.warehouse(tmp_path, interaction_mart=list(mart_rows))
    results = [
        collect_rows(predict(spark, path).drop("actual"))
        for path in (unruly_tables, perturbed)
    ]
    assert all(np.isfinite(list(row.values())[-1]) for row in results[0])
    assert_same_rows(*results)


def test_predictions_fall_back_to_defaults_without_training_data(spark, tmp_path):
    contact = version(
        1,
        1,
        interaction_date=predictions.CUTOFF,
        first_contact_resolution=1,
        handle_time=9,
    )
    location = made_up.warehouse(tmp_path, interaction_mart=[contact])
    results = [predict(spark, location).collect() for predict in PREDICTIONS]
    assert results == [[(1, 1, 0.5)], [(1, 9, None)], [(1, None, 3.0)]]


@pytest.mark.parametrize(
    "model",
    [
        *PREDICTIONS,
        handoff_rank,
        ratings.adjusted_agent_ratings,
        outlook.resolution_outlook,
        segments.agent_segments,
        forecast.contact_volume_forecast,
    ],
)
def test_model_returns_no_rows_for_empty_mart(spark, empty_tables, model):
    assert model(spark, empty_tables).collect() == []


def test_segments_have_lower_inertia_than_handle_time_and_rating_split(
    spark, sample_tables
):
    agents = pd.DataFrame(collect_rows(segments.agent_segments(spark, sample_tables)))
    expected = fetch_sql_rows(sample_tables, "FROM agent_working_styles")
    assert_same_rows(records(agents, "segment"), expected)
    features = agents[["avg_handle_time", "fcr_rate", "avg_rating"]]
    scaled = (features - features.mean()) / features.std(ddof=0)

    def inertia(labels):
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert set(agents.segment) == {0, 1, 2, 3}
    assert inertia(agents.segment) < inertia(
        [scaled.avg_handle_time > 0, scaled.avg_rating > 0]
    )


def test_forecast_beats_four_week_mean_baseline(spark, sample_tables):
    baseline = query_to_pandas(sample_tables, "FROM four_week_mean_forecast")
    result = pd.DataFrame(
        collect_rows(forecast.contact_volume_forecast(spark, sample_tables))
    )
    assert_same_rows(records(result, "forecast"), records(baseline, "forecast"))
    errors = [((pdf.forecast - pdf.actual) ** 2).mean() for pdf in (result, baseline)]
    assert errors[0] < errors[1]


def test_forecast_uses_contacts_from_twenty_weeks_ago(spark, tmp_path):
    old_contact = {"support_area_id": 30, "interaction_date": datetime(2023, 10, 30)}
    totals = []
    for num_contacts in (1, 2):
        mart_rows = [version(i, i, **old_contact) for i in range(num_contacts)]
        location = made_up.warehouse(
            tmp_path / str(num_contacts), interaction_mart=mart_rows
        )
        forecast_rows = forecast.contact_volume_forecast(spark, location).collect()
        totals.append(sum(row.forecast for row in forecast_rows))
    assert totals[1] == pytest.approx(2 * totals[0]) and totals[0] > 0


def test_recommends_areas_where_similar_agents_are_rated_highly(spark, tmp_path):
    """Odd agent IDs are rated highly in areas 30 and 31, even IDs in areas 32 and 34.

    Agents 31 and 32 only have ratings in areas 30 and 32.
    """
    rng, mart_rows = random.Random(0), []
    for agent in [31, 32, *range(100, 140)]:
        for area in (30, 32) if agent < 100 else (30, 31, 32, 34):
            base_rating = 4 if (area < 32) == (agent % 2 == 1) else 1
            for _ in range(8):
                fields = {
                    "support_area_id": area,
                    "customer_rating": base_rating + rng.randrange(2),
                }
                mart_rows.append(
                    version(len(mart_rows), len(mart_rows), agent_id=agent, **fields)
                )

    location = made_up.warehouse(tmp_path, interaction_mart=mart_rows)
    result = recommendations.agent_area_recommendations(spark, location).toPandas()
    areas_by_agent = (
        result.sort_values("place").groupby("agent_id").support_area_id.agg(list)
    )
    assert (areas_by_agent[31], areas_by_agent[32]) == ([31, 34], [34, 31])
    assert len(areas_by_agent[33]) == 3
    assert 35 not in areas_by_agent


def test_recommendations_beat_baseline_in_backtest(spark, sample_tables):
    result = recommendations.recommendation_backtest(spark, sample_tables).toPandas()
    errors = [
        np.average(result[name], weights=result.answers) for name in result.columns[-2:]
    ]
    assert errors[0] < errors[1]
    top = result[result.place == 1]
    others = result[result.place > 1]
    avg_ratings = [
        np.average(rows.avg_rating, weights=rows.answers) for rows in (top, others)
    ]
    assert avg_ratings[0] > avg_ratings[1]


@pytest.mark.parametrize("tables", ["sample_tables", "unruly_tables", "empty_tables"])
def test_recommended_areas_are_active_untried_and_match_agent_source(
    spark, request, tables
):
    location = request.getfixturevalue(tables)
    result = recommendations.agent_area_recommendations(spark, location).toPandas()
    untried = query_to_pandas(location, "FROM untried_areas")
    assert len(result.merge(untried)) == len(result) > 0
    assert (
        result.groupby("agent_id")
        .size()
        .equals(untried.groupby("agent_id").size().clip(upper=3))
    )
    assert result.predicted_rating.between(1, 5).all()
