from dataclasses import replace

import pytest
from pyarrow import csv

from parcelworth import cli
from parcelworth.models.settings import FULL_SIZE
from parcelworth.models.store import load_model
from parcelworth.sources.csv_tables import read_csv
from parcelworth.sources.schemas import EXTRACT_COLUMNS


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_job_accepts_options_and_writes_result(spark, small, tmp_path):
    options = ["--count", "2", "--validation-months", "1", "--disjoint"]
    cli.main(["fold_summary", small.path, str(tmp_path), *options])
    assert spark.read.parquet(f"{tmp_path}/results/fold_summary").count() == 6


def test_model_settings_default_to_full_size_unless_overridden(spark, small, tmp_path):
    options = [
        "--regions",
        "wake",
        "--max-rounds",
        "2",
        "--max-depth",
        "2",
        "--pipelines",
        "0",
    ]
    cli.main(["run_all_regions", small.path, str(tmp_path), *options])
    settings = load_model(spark, f"{tmp_path}/wake/models/fold_1").settings
    assert (settings.max_rounds, settings.pipelines) == (2, 0)
    assert settings.learning_rate == FULL_SIZE.learning_rate
    assert not (tmp_path / "dc").exists()


def test_nowcast_reads_custom_input_paths_and_exports_predictions(
    spark, small, tmp_path
):
    options = [
        "--regions",
        "dc",
        "wake",
        "--quick",
        "--max-rounds",
        "2",
        "--low",
        "300000",
    ]
    for index, name in enumerate(
        n for n in EXTRACT_COLUMNS if n.startswith(("dc", "wake"))
    ):
        csv.write_csv(small.arrow(name), tmp_path / f"Download {index}.txt")
        options += ["--path", name, str(tmp_path / f"Download {index}.txt")]
    cli.main(["nowcast_all_regions", str(tmp_path), str(tmp_path), *options])

    result_df = spark.read.parquet(f"{tmp_path}/results/nowcast_all_regions")
    assert result_df.filter("price <= 300000").isEmpty()
    for region in ("dc", "wake"):
        nowcast_df = read_csv(
            spark, f"{tmp_path}/{region}/{region}_nowcast_predictions.csv"
        )
        assert (
            nowcast_df.count()
            == result_df.filter(result_df.region == region).count()
            > 0
        )
        assert not read_csv(spark, f"{tmp_path}/{region}/{region}_errors.csv").isEmpty()
