"""End-to-end CLI tests that run commands in sequence against a single warehouse."""

import json
from pathlib import Path

import pytest

from clippulse import Warehouse, schemas
from clippulse.cli.main import COMMANDS, main
from clippulse.cli.reports import REPORTS
from clippulse.cli.streams import STREAMS
from clippulse.jobs import training
from clippulse.jobs.gold import read_daily_labels
from clippulse.jobs.predictions import current_scores
from clippulse.jobs.summaries import rolling_authors
from clippulse.models.classifiers import LOGISTIC
from clippulse.plans import audits, bronze, dashboard, gold
from clippulse.sources.archive import AS_OF, load, table_path
from clippulse.sources.landing import write_records
from clippulse.support.threads import parallel_map
from tests.helpers import (
    T0_MILLIS,
    assert_matches_sql,
    assert_rows,
    land,
    post,
    to_sorted_rows,
)


@pytest.fixture
def run(warehouse):
    def run_command(*args):
        return main([*args, "--root", warehouse.root, "--now", "2024-01-01T03:00"])

    return run_command


def test_pipeline_end_to_end(run, warehouse, frame, tmp_path, capsys):
    # Synthetic test data.
    posts = [
        (f"p{n}", f"v{n % 3}", f"u{n % 7}", "hi", "en", T0_MILLIS) for n in range(40)
    ]
    watermark_post = (
        "closes the windows",
        "v9",
        "u0",
        "hi",
        "en",
        T0_MILLIS + 7_200_000,
    )
    frame(schemas.POST, [*posts, watermark_post]).write.parquet(
        str(tmp_path / "fetched")
    )
    for command in (
        ["land", str(tmp_path / "fetched")],
        ["check-landing"],
        ["ingest", "--sample-size", "2", "--source", "api"],
        ["stream", "silver", "--once", "--watermark-delay", "10 minutes"],
        ["features", "--quantile", "0.9"],
        ["score"],
        ["summarize", "--keep-days", "7"],
        ["dashboard", "--search", "v1", "--keyword", "hi"],
        ["export", "bronze", str(tmp_path / "export"), "--rows", "1"],
    ):
        assert run(*command) == 0
    expected_features = [("v0", 168, 7, 1), ("v1", 156, 7, 0), ("v2", 156, 7, 0)]
    assert_rows(warehouse.features.read(), expected_features)
    expected_scores = [
        ("v0", 168.7 / 169.7),
        ("v1", 156.7 / 157.7),
        ("v2", 156.7 / 157.7),
    ]
    assert_rows(current_scores(warehouse).read().drop("event_time"), expected_scores)
    assert_rows(
        rolling_authors(warehouse).select("authors_7d_est"), [(7,), (7,), (7,), (1,)]
    )
    assert "'v1' is among the recent videos" in capsys.readouterr().out
    [export_file] = Path(tmp_path, "export").glob("*.json")
    assert json.loads(export_file.read_text())["source"] == "api"

    assert [run("backfill"), run("merge-features"), run("compact"), run("refresh")] == [
        0
    ] * 4
    assert_rows(warehouse.features.read().filter("video_id = 'v9'"), [("v9", 12, 1, 0)])
    capsys.readouterr()
    assert run("unused", "features") == 0
    unused_dirs = capsys.readouterr().out.split()
    assert len(unused_dirs) == 2 and all(
        Path(directory).is_dir() for directory in unused_dirs
    )

    values_path = str(tmp_path / "values")
    features_before = to_sorted_rows(warehouse.features.read())
    assert [
        run("load-values", values_path),
        run("repair", "2024-01-01", "2024-01-02"),
    ] == [0, 0]
    assert warehouse.spark.read.parquet(values_path).count() == 41 * 6
    assert [run("fold", "--keep-days", "-1"), run("features")] == [0, 0]
    assert (
        warehouse.silver.read().isEmpty()
        and to_sorted_rows(warehouse.features.read()) == features_before
    )


def test_streams_and_reports_run_on_populated_warehouse(spark, small_archive, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def run_parallel(*commands):
        common_args = ["--root", warehouse.root, "--now", AS_OF.isoformat()]
        exit_codes = parallel_map(
            spark, lambda command: main([*command, *common_args]), commands
        )
        assert exit_codes == [0] * len(commands)

    downstream_jobs = [
        "running-scores",
        "model-scores",
        "breakout-alerts",
        "model-front",
    ]
    write_records(load(spark, small_archive, "posts"), warehouse.landing)
    run_parallel(
        *(["stream", job, "--once"] for job in STREAMS if job not in downstream_jobs)
    )
    run_parallel(["features"], ["summarize"], ["label-days"], ["check-landing"])
    training.promote_best_model(warehouse, [LOGISTIC])
    training.publish_logistic(warehouse)
    run_parallel(
        ["score", "--model"], *(["stream", job, "--once"] for job in downstream_jobs)
    )
    for job in STREAMS.keys() - {"late-posts"}:
        assert not warehouse.table(job.replace("-", "_")).read().isEmpty()

    run_parallel(["rebuild-bronze"])
    reports = REPORTS.keys() - {"model-latency"}
    run_parallel(
        *(["report", name, "--output", str(tmp_path / name)] for name in reports)
    )
    empty_reports = {
        name for name in reports if spark.read.parquet(str(tmp_path / name)).isEmpty()
    }
    assert empty_reports <= {"late-posts", "label-changes", "telling-words"}
    for result_df, sql in (
        (spark.read.parquet(str(tmp_path / "funnel")), audits.CLEANING_FUNNEL_SQL),
        (warehouse.bronze.read(), bronze.BRONZE_DAILY_REPLAY_SQL),
        (read_daily_labels(warehouse), gold.DAILY_TOP_TENTH_LABELS_SQL),
    ):
        assert_matches_sql(result_df, small_archive, sql)


def test_land_appends_json_on_each_run(run, warehouse, tmp_path):
    land(tmp_path / "fetched", [post("a", text="hi", likes=3)])
    for _ in range(2):
        assert run("land", str(tmp_path / "fetched"), "--format", "json") == 0
    assert_rows(
        warehouse.landed_posts().select("post_id", "ts"), [("a", T0_MILLIS)] * 2
    )


def test_adopt_creates_table_and_fails_if_it_exists(
    run, warehouse, small_archive, capsys
):
    source_path = table_path(small_archive, "video_features")
    assert [
        run("adopt", "features", source_path),
        run("adopt", "features", source_path),
    ] == [0, 1]
    assert "exists already" in capsys.readouterr().err
    assert_matches_sql(warehouse.features.read(), small_archive, "FROM video_features")


def test_lookup_methods(run, spark, small_archive, tmp_path):
    for table, name in (("features", "video_features"), ("silver", "window_metrics")):
        assert run("adopt", table, table_path(small_archive, name)) == 0

    def run_lookup(method):
        requests = table_path(small_archive, "lookup_requests")
        output = str(tmp_path / method)
        assert run("lookup", requests, "--method", method, "--output", output) == 0
        return spark.read.parquet(output)

    assert_matches_sql(
        run_lookup("substring"), small_archive, dashboard.SEARCH_LOOKUPS_SQL
    )
    exact_matches = set(to_sorted_rows(run_lookup("exact").filter("present")))
    assert exact_matches and exact_matches <= set(to_sorted_rows(run_lookup("filter")))


def test_sampling_and_deduplication_commands(run, warehouse, tmp_path, capsys):
    land(
        warehouse.landing,
        [post("first post", video="007"), post("second post", video="7")],
    )
    assert [run("ingest"), run("show-sample", "007")] == [0, 0]
    stdout = capsys.readouterr().out
    assert "first post" in stdout and "second post" not in stdout
    land(warehouse.landing, [post("third post", video="7")])
    assert [
        run("screen"),
        run("sample", str(tmp_path / "sample"), "--sample-size", "1"),
    ] == [0, 0]
    assert_rows(
        warehouse.table("screened_posts").read().select("post_id"), [("third post",)]
    )
    sample_df = warehouse.spark.read.json(str(tmp_path / "sample"))
    assert_rows(sample_df.select("video_id", "key_rows"), [("007", 1), ("7", 2)])


def test_cli_options_override_config_file(run, warehouse, tmp_path):
    land(tmp_path / "feed", [post("a")])
    config = tmp_path / "settings.toml"
    config.write_text(
        f'landing = "{tmp_path}/feed"\nsource = "file"\nsample_size = 0\nwatermark_delay = 60\n'
    )
    assert run("ingest", "--config", str(config), "--source", "option") == 0
    assert_rows(warehouse.bronze.read().select("post_id", "source"), [("a", "option")])
    assert not Path(warehouse.samples).exists()


def test_unknown_config_key_raises_usage_error(run, tmp_path, capsys):
    config = tmp_path / "settings.toml"
    config.write_text("quantil = 0.5\n")
    with pytest.raises(SystemExit):
        run("features", "--config", str(config))
    assert "unknown keys: quantil" in capsys.readouterr().err


def test_refresh_only_ingests_when_no_window_has_closed(run, warehouse):
    land(warehouse.landing, [post("a")])
    assert run("refresh") == 0
    assert warehouse.bronze.exists() and not warehouse.predictions.exists()


def test_missing_data_prints_error_and_exits_nonzero(run, capsys):
    assert run("dashboard") == 1
    assert "there is no data yet" in capsys.readouterr().err


def test_invalid_settings_raise_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("stream", "silver", "--window-slide", "2h")
    assert "window_slide" in capsys.readouterr().err


def test_plan_runs_by_name(run, small_archive, capsys):
    assert run("plan", "dashboard.dashboard_headline", small_archive) == 0
    assert "recent_videos" in capsys.readouterr().out


def test_readme_lists_every_command_stream_and_report():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    names = [*(command.name for command in COMMANDS), *STREAMS, *REPORTS]
    assert [name for name in names if f"`{name}" not in readme] == []
