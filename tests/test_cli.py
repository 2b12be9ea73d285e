"""End-to-end tests of each CLI command's output files or printed report."""

import json

import pytest

from platework import session
from platework.cli import main
from tests.support.compare import read_tree, settings, write_tree
from tests.support.odd_tables import annotation, box, flower_sheets
from tests.support.pictures import gradient

EXPECTED_FILES = {
    "crops/disc/1_1.jpg",
    "segmentation/images/1.jpg",
    "segmentation/labels/1.json",
}


@pytest.fixture
def run(spark, tmp_path, pictures):
    """Yield a CLI runner that expands ``@`` to a temp directory with one valid and one invalid sample."""
    image_bytes = pictures.encode(gradient(64, 64))
    write_tree(
        tmp_path / "in",
        {"a/1.json": annotation(1, box()), "a/1.jpg": image_bytes, "b/2.json": "{}"},
    )
    with settings(spark, session.DEFAULTS):
        yield lambda command: main(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        )


@pytest.mark.parametrize(
    "command",
    [
        "prepare",
        "batches --ledger @ledger",
        "splits --seed 7",
        "stream --checkpoint @progress",
    ],
)
def test_all_prepare_modes_write_same_files_and_outcomes(spark, run, tmp_path, command):
    assert run(f"{command} @in @out --outcomes @outcomes --target-size 32x16") == 0
    output_files = read_tree(tmp_path / "out")
    assert output_files.keys() == EXPECTED_FILES
    assert json.loads(output_files["segmentation/labels/1.json"])["labels"] == [
        box(1, "disc", 5, 3, 10, 4)
    ]
    lines = spark.read.parquet(str(tmp_path / "outcomes")).select("line").collect()
    assert {row.line for row in lines} == {"OK: 1", "ERROR en 2: no image at b/2.jpg"}


def test_report_includes_counts_and_errors(spark, run, tmp_path, capsys):
    inventory_df = spark.createDataFrame(
        [("a/1.json",), ("b/2.json",)], "object_key string"
    )
    inventory_df.write.parquet(str(tmp_path / "keys"))
    run(
        "prepare @in @out --outcomes @outcomes --datasets classification --inventory @keys"
    )
    stdout = capsys.readouterr().out
    assert (
        stdout
        == "planned 2, succeeded 1, failed 1\n  ERROR en 2: no image at b/2.jpg\n"
    )
    assert read_tree(tmp_path / "out").keys() == {"crops/disc/1_1.jpg"}


def test_unmatched_prefix_returns_exit_code_one(run, capsys):
    assert run("prepare @in @out --outcomes @outcomes --prefix c/") == 1
    assert "no annotation" in capsys.readouterr().err


def test_rejects_invalid_target_size(run):
    with pytest.raises(SystemExit):
        run("prepare @in @out --outcomes @outcomes --target-size 0x5")


def test_check_reports_missing_file(run, tmp_path, capsys):
    run("prepare @in @out --outcomes @outcomes")
    (tmp_path / "out/crops/disc/1_1.jpg").unlink()
    run("check @out --outcomes @outcomes --save @faults")
    assert "|missing|1      |crops/disc/1_1.jpg|" in capsys.readouterr().out


def test_crop_table(run, capsys):
    run("crop-table @in @crops")
    assert capsys.readouterr().out == "1 crops\n"


def test_inventory_identifies_pending_samples(spark, run, tmp_path):
    def get_pending_samples():
        run("inventory @store @tables/store_objects.parquet")
        run("query pending_samples @tables --save @pending")
        return spark.read.parquet(str(tmp_path / "pending")).collect()

    write_tree(tmp_path / "store/plates", read_tree(tmp_path / "in"))
    assert get_pending_samples() == [("plates/a/1.json", "new")]
    run("prepare @store @store/output --prefix plates/ --outcomes @outcomes")
    assert get_pending_samples() == []


def test_flower_report(run, tmp_path, capsys):
    write_tree(tmp_path / "sheets", flower_sheets())
    run("flower-report @sheets")
    stdout = capsys.readouterr().out
    assert all(
        substring in stdout
        for substring in ("plot: int", "stddev", "position", "Iris setosa")
    )


def test_named_query_prints_or_saves_results(spark, run, odd_dir, tmp_path, capsys):
    run(f"query status_summary {odd_dir}")
    assert "n_failed" in capsys.readouterr().out
    run(f"query status_summary {odd_dir} --save @summary")
    assert spark.read.parquet(str(tmp_path / "summary")).count() == 4
