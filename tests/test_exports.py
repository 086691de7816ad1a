"""Tests for CSV and JSON Lines exports: validation, cleanup and round-tripping."""

import json
from datetime import date

import pytest
from hypothesis import strategies as st

from ledgermill.sinks.exports import export_csv, export_json_lines, read_json_lines
from ledgermill.sources.schemas import columns, get_schema
from tests.support import assert_rows, at, make_dataframe

_any_text = st.none() | st.text()


def test_csv_export_rejects_nested_columns(spark, folder):
    with pytest.raises(ValueError, match="withdrawals"):
        export_csv(make_dataframe(spark, get_schema("chain_blocks"), []), folder)


@pytest.mark.parametrize("name", ["notes.csv", "older/part-0.csv"])
def test_export_does_not_overwrite_directory_with_unrelated_files(spark, folder, name):
    (folder / name).create("precious")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(3), folder)
    assert (folder / name).read_text() == "precious"


def test_removing_export_preserves_files_added_later(spark, folder):
    export = export_csv(spark.range(3), folder)
    (folder / "part-theirs.csv").create()
    export.remove()
    assert [entry.name for entry in folder.entries()] == ["part-theirs.csv"]


def test_json_lines_have_iso_timestamps_explicit_nulls_and_nested_objects(
    spark, folder
):
    conf = '{"a":[1.0,null,100000000000000000000000000000000000000001],"b":"🜁\\u001f"}'
    schema = "t timestamp, note string, conf string"
    input_df = make_dataframe(
        spark, schema, [(at("2023-12-17 23:59:59.999999"), None, conf)]
    )
    export_json_lines(input_df.coalesce(1), folder, ["conf"])
    (file,) = folder.data_files()
    written = json.loads((folder / file.name).read_text())
    assert written == {
        "t": "2023-12-17T23:59:59.999Z",
        "note": None,
        "conf": json.loads(conf),
    }
    for nested_column in (None, "conf"):
        result_df = read_json_lines(folder, input_df.schema, nested_column)
        assert_rows(result_df, [(at("2023-12-17 23:59:59.999"), None, conf)])
