import inspect
from operator import attrgetter
from unittest import mock

import pytest

from reelkin import cli
from reelkin.settings import FactorSettings, SearchSettings
from tests.support import write_lines


def test_load_then_query(spark, tmp_path, capsys):
    ratings_path = write_lines(
        tmp_path / "ratings.csv", "header", "1,1,4.0,0", "1,2,3.0,0", ""
    )
    warehouse_path = str(tmp_path / "warehouse")
    output_path = str(tmp_path / "means")
    assert (
        cli.main(["load", warehouse_path, "--ratings", ratings_path, "--strict"]) == 1
    )
    assert "line 4 of ratings.csv (blank)" in capsys.readouterr().err
    assert cli.main(["load", warehouse_path, "--ratings", ratings_path]) == 0
    assert "n_rejected" in capsys.readouterr().out
    assert (
        cli.main(["query", "user_mean_ratings", warehouse_path, "--save", output_path])
        == 0
    )
    assert tuple(spark.read.parquet(output_path).first()) == (1, 2, 3.5)
    assert cli.main(["table", warehouse_path, "quarantine"]) == 0
    assert "blank" in capsys.readouterr().out
    assert cli.main(["unused", warehouse_path]) == 0
    assert [
        directory.split("/")[0] for directory in capsys.readouterr().out.split()
    ] == ["quarantine", "ratings"]


def test_tune_prints_results(spark, sample_dir, capsys):
    assert (
        cli.main(["tune", sample_dir, "movie", "--neighbors", "3", "--sample", "20"])
        == 0
    )
    assert "is_chosen" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "job", "expected"),
    [
        (
            "rebuild w m r --top-n 3 --strict",
            "rebuild.rebuild",
            {"rating_files": "r", "top_n": 3, "strict": True},
        ),
        (
            "check o --movies m",
            "database.check_deliveries",
            {"movie_files": "m", "rating_files": None},
        ),
        (
            "build-neighbors w --recall 1",
            "model.build_neighbors",
            {"search": SearchSettings(recall=1)},
        ),
        (
            "train w --factors 8",
            "model.train_vectors",
            {"factors": FactorSettings(n_factors=8)},
        ),
        (
            "refit w --rounds 2",
            "model.refit_vectors",
            {"factors": FactorSettings(n_rounds=2)},
        ),
        (
            "search w user --factors 8",
            "model.search_neighbors",
            {"side": "user", "n_factors": 8},
        ),
        ("refresh-neighbors w movie", "model.refresh_neighbors", {"side": "movie"}),
        ("audit w --neighbors 5", "audit.audit_neighbors", {"n_neighbors": 5}),
        (
            "split r e --seed 1",
            "holdout.split_files",
            {"experiment_path": "e", "seed": 1},
        ),
        (
            "evaluate e --warehouse w",
            "holdout.train_and_evaluate",
            {"warehouse_path": "w", "train_share": 0.8},
        ),
        (
            "evaluate-stars e --test t",
            "holdout.evaluate_half_stars",
            {"train_files": None, "test_files": "t"},
        ),
        ("prepare w", "serving.prepare_serving", {"warehouse_path": "w"}),
        ("recommend w --top-n 3", "serving.publish_recommendations", {"top_n": 3}),
        (
            "dashboards w q o",
            "dashboards.serve_dashboards",
            {"requests": "q", "output_path": "o"},
        ),
        (
            "dashboards w 7 o --similar-users 3",
            "dashboards.serve_dashboards",
            {"requests": 7, "n_similar_users": 3},
        ),
        (
            "publish-lookup w s --top-n 3",
            "user_lookup.publish_user_lookup",
            {"store_path": "s", "top_n": 3},
        ),
        (
            "erase w o 4 5 --factors 8",
            "erasure.erase_users",
            {"output_path": "o", "n_factors": 8},
        ),
        (
            "compare w 1 2 --min-overlap 5",
            "dashboards.compare_users",
            {"pairs": (1, 2), "min_overlap": 5},
        ),
        (
            "merge-retrain w r --rounds 2",
            "merge.merge_and_retrain",
            {"factors": FactorSettings(n_rounds=2)},
        ),
        ("merge-movies w m", "merge.merge_catalog", {"movie_files": "m"}),
        ("merge-ratings w r", "merge.merge_ratings", {"rating_files": "r"}),
        (
            "refresh w r --neighbors 5",
            "merge.refresh_recommendations",
            {"n_neighbors": 5},
        ),
        ("stream-ratings w a --means", "start_current_ratings", {"keep_means": True}),
        ("stream-star-errors w o a", "start_half_star_errors", {"output_path": "o"}),
        ("stream-daily-errors w o a", "start_daily_errors", {"output_path": "o"}),
        ("stream-logins w o a --top-n 3", "start_login_answers", {"top_n": 3}),
    ],
)
def test_cli_forwards_arguments_to_job(spark, command, job, expected):
    signature = inspect.signature(attrgetter(job)(cli))
    with mock.patch(f"reelkin.cli.{job}") as mock_job:
        assert cli.main(command.split()) == 0
    assert (
        expected.items() <= signature.bind(*mock_job.call_args.args).arguments.items()
    )
