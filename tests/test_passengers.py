"""Tests for the passenger jobs. All passenger data is synthetic."""

import pytest

from martwright.errors import (
    JobError,
    MissingColumnError,
    MissingInputError,
    UnreadableValueError,
)
from martwright.plans import passengers
from martwright.sources import large_csv
from martwright.sources.listing import list_files_at_path
from tests import made_up
from tests.comparison import assert_rows
from tests.made_up import write_files

PASSENGERS_CSV = '''PassengerId,Survived,Name,Sex,Age
1,0,"Orlam, Mr. Tev",male,20
2,1,"Brask, Mrs. Ila ""Lala""",female,41.5
3,1, Quen ,Female,
4,2,NA,female,old
'''


def test_export_selects_four_columns_imputes_ages_and_relabels_survival(
    spark, tmp_path
):
    source = write_files(tmp_path / "in", {"list.csv": PASSENGERS_CSV})
    target = tmp_path / "out"
    write_files(target, {"part-from-an-earlier-run.csv": "Name\nOld"})

    assert passengers.export_clean(spark, f"{source}/list.csv", str(target)) == 4

    (output_file,) = target.glob("*.csv")
    assert output_file.read_text().splitlines() == [
        "Name,Sex,Age,Survived",
        '"Orlam, Mr. Tev",male,20.0,No',
        '"Brask, Mrs. Ila ""Lala""",female,41.5,Yes',
        " Quen ,,30.75,Yes",
        ",female,30.75,",
    ]


def test_ages_are_not_imputed_when_all_are_missing(spark):
    df = made_up.table(spark, "passengers", [(1, "Tev", "male", "NA", "1")])
    assert_rows(
        passengers.clean_passengers(df, strict=True), [("Tev", "male", None, "Yes")]
    )


def test_export_raises_validation_errors_before_writing(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"list.csv": PASSENGERS_CSV, "short.csv": "Name,Sex\nTev,male"}
    )
    target = str(tmp_path / "out")
    with pytest.raises(MissingInputError):
        passengers.export_clean(spark, f"{source}/absent.csv", target)
    with pytest.raises(MissingColumnError, match="Age, Survived"):
        passengers.export_clean(spark, f"{source}/short.csv", target)
    with pytest.raises(UnreadableValueError, match="'old'"):
        passengers.export_clean(spark, f"{source}/list.csv", target, strict=True)
    with pytest.raises(JobError, match="destroy the input"):
        passengers.export_clean(spark, f"{source}/list.csv", source)
    assert [entry.name for entry in tmp_path.iterdir()] == ["in"]


def test_file_with_missing_columns_is_rejected_and_reported(warehouse, tmp_path):
    folder = write_files(
        tmp_path,
        {"a/passengers.csv": PASSENGERS_CSV, "b/passengers.csv": "name,SEX\nTev,male"},
    )
    assert passengers.load_files(folder, warehouse) == 4
    report_df = warehouse.read(passengers.REJECTED_FILES_TABLE)
    assert_rows(
        report_df.select("path", "missing_columns"),
        [("b/passengers.csv", ["Age", "Survived"])],
    )
    with pytest.raises(
        MissingColumnError, match="b/passengers.csv lacks the columns Age, Survived"
    ):
        passengers.load_files(folder, warehouse, strict=True)


def test_malformed_records_are_quarantined_or_raise_in_strict_mode(
    spark, warehouse, tmp_path
):
    folder = write_files(
        tmp_path / "in",
        {"passengers.csv": "Name,Sex,Age,Survived\nTev,male,20,1\nCut off\nIla,,,,1"},
    )
    target = str(tmp_path / "out")
    malformed = [(2, "Cut off"), (3, "Ila,,,,1")]
    with pytest.raises(UnreadableValueError, match="of passengers.csv is malformed"):
        passengers.export_clean(spark, folder, target, strict=True)
    with pytest.raises(UnreadableValueError, match="is malformed"):
        passengers.load_files(folder, warehouse, strict=True)
    assert (
        not (tmp_path / "out").exists()
        and not warehouse.table(passengers.PASSENGERS_TABLE).exists()
    )
    assert (
        passengers.export_clean(spark, folder, target)
        == passengers.load_files(folder, warehouse)
        == 1
    )
    for quarantine_df in (
        spark.read.json(f"{target}/_malformed/part-*"),
        warehouse.read(passengers.MALFORMED_TABLE),
    ):
        assert_rows(quarantine_df.select("record_number", "raw_record"), malformed)
    assert_rows(passengers.read_clean(spark, target), [("Tev", "male", 20.0, "Yes")])


def test_large_csv_is_read_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_csv, "PART_BYTES", 1_000)
    source = (
        write_files(
            tmp_path,
            {"list": "Name,Sex,Age,Survived\n" + '"Orlam,\nTev",male,20,1\n' * 1_000},
        )
        + "/list"
    )
    assert (
        large_csv.read_parts(list_files_at_path(spark, source, "*"))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )
    assert (
        passengers.export_clean(spark, source, str(tmp_path / "out"), strict=True)
        == 1_000
    )
