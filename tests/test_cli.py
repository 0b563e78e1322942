from __future__ import annotations

from datetime import date

import pytest

from tests.support import assert_matches_sql, write_rows
from viewcast.cli import main
from viewcast.plans.prediction_sql import SCORE_ALL_PAIRS
from viewcast.plans.quality_sql import CLEAN_FACTS

SMALL_BUDGET = ["--trials", "1", "--trial-rounds", "2", "--final-rounds", "2"]


@pytest.fixture
def run(workspace):
    return lambda *args: main([*map(str, args), "--workspace", workspace.root])


def test_pipeline_produces_forecasts_from_raw_files(run, workspace, tmp_path):
    csv_lines = [
        "channelTitle,trending_date,categoryId,likes,comment_count,view_count"
    ] + [
        f"{channel},2024-01-{day:02},1,5,1,{views}"
        for day in range(1, 32)
        for channel, views in (("Small", 99), ("Big", 99_999))
    ]
    sightings_path = tmp_path / "sightings.csv"
    categories_path = tmp_path / "categories.json"
    sightings_path.write_text("\n".join(csv_lines))
    categories_path.write_text('{"items": [{"id": 1, "snippet": {"title": "Fun"}}]}')
    requests = [
        {
            "request_id": request_id,
            "channel": channel,
            "category": "Fun",
            "as_of": date(2024, 2, 1),
        }
        for request_id, channel in enumerate(["Small", "Big", "Nobody"])
    ]
    write_rows(tmp_path / "requests.parquet", "prediction_requests", requests)

    input_args = ["--sightings", sightings_path, "--categories", categories_path]
    feature_args = ["--horizons", 3, 5, "--train-days", 25, "--validation-days", 3]
    run("training-set", *input_args, *feature_args)
    run("refresh", *input_args, *feature_args, "--no-count-padding")
    run("train", *SMALL_BUDGET)
    run("predict", "--requests", tmp_path / "requests.parquet", "--exact-inverse")

    assert (workspace.read("train").count(), workspace.read("validation").count()) == (
        50,
        8,
    )
    forecasts = dict(
        workspace.read("predictions").select("channel", "predicted_views").collect()
    )
    assert forecasts == {
        "Small": pytest.approx(99),
        "Big": pytest.approx(99_999),
        "Nobody": None,
    }


def test_refresh_requires_fitted_state_from_training_set_job(run, small_dir):
    run("land", "--deliveries", f"{small_dir}/raw_deliveries.parquet")
    with pytest.raises(FileNotFoundError, match="fitted_state"):
        run("refresh")


def test_query_command_applies_settings_and_writes_result(run, workspace, small_dir):
    run("query", "fitted_state", "--data", small_dir, "--horizons", 3)
    saved_state = workspace.read("fitted_state").drop("encoded_column").collect()
    assert saved_state == workspace.read("results/fitted_state").collect()
    assert saved_state[0].feature == "category_avg_n_views_3d"


def test_list_command_prints_query_descriptions(capsys):
    main(["list"])
    assert (
        "rolling_features              For each recent sighting"
        in capsys.readouterr().out
    )
