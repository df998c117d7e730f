"""Tests for ingesting workbooks and CSV exports into the landing folder and bronze. Malformed lines are synthetic."""

import json
import os
from pathlib import Path

import pytest

from tests.odd_data import SPECIAL_CHARS_TEXT
from tests.support import NOON, collect_multiset, make_df, collect_list
from tillroll import schemas
from tillroll.jobs import ingest
from tillroll.sources import csv_files, landing


def parse_bodies(spark, *bodies):
    return landing.parse_events(
        make_df(
            spark,
            "file_name string, body string",
            [("a.json", body) for body in bodies],
        )
    )


def write_landing_file(home, name, *events):
    Path(home.landing).mkdir(parents=True, exist_ok=True)
    Path(home.landing, name).write_text(
        "".join(f"{json.dumps(event)}\n" for event in events)
    )


def test_parsing_preserves_raw_value_text(spark):
    values = [
        "3.50",
        "1e2",
        "-0",
        "12345678901234567890.10",
        "true",
        '[1.50, {"a": "]"}]',
        '{ "b" : 2.0 }',
    ]
    events = parse_bodies(
        spark,
        *(
            f'{{"Description": "\\"x\\": 1.50", "UnitPrice" : {value} }}'
            for value in values
        ),
    )
    assert collect_list(events, "unitprice", "description") == [
        (value, '"x": 1.50') for value in values
    ]


def test_parsing_handles_whitespace_deep_nesting_and_same_named_nested_keys(spark):
    nested_json = '{"a": ' * 50 + "1.50" + " }" * 50
    padding = " " * 100
    cases = {
        f'{{"Description"{padding}:{padding}3.50{padding}}}': "3.50",
        f'{{"Description": {nested_json}{padding}, "Quantity": 1.0}}': nested_json,
        '{"Voucher":{"Description":["x"]},"Description":"[SALE] mug"}': "[SALE] mug",
        '{"Description":[1, ",}"],"Voucher":{"Description":["x"]}}': '[1, ",}"]',
        '{"Country":"\\\\","\\u0044escription":[ 1.0 ]}': "[ 1.0 ]",
        '{"Country":"' + "\\n" * 50_000 + '","Description":1.10}': "1.10",
        '{"Description": 01.5}': None,
    }
    assert collect_list(parse_bodies(spark, *cases), "description") == list(
        cases.values()
    )


def test_ingests_single_and_multipart_files_together(spark, home, caplog):
    archived = [
        ("a.json", 1, '{"InvoiceNo": 1}'),
        ("b.json.tmp", 1, '{"InvoiceNo": 2}'),
    ]
    landing.restore_landing_files(
        make_df(spark, "file_name string, line_no bigint, body string", archived),
        home.landing,
    )
    for name in ("new%20.json", "file_name=c.json", "_hidden.json"):
        write_landing_file(home, name, {"InvoiceNo": 3})
    ingest.ingest_landed_files(home)
    assert collect_multiset(home.bronze.read(), "source_file") == collect_multiset(
        ["a.json", "new%20.json", "file_name=c.json"]
    )
    assert "_hidden.json" in caplog.text
    assert all("/ingest_date=" in file for file in home.bronze.read().inputFiles())


def test_malformed_or_non_object_line_yields_one_null_row(spark):
    valid = '{"InvoiceNo": "1"}'
    bodies = [
        valid[:-1],
        f"[{valid}]",
        "[]",
        f"{valid} x",
        f"{valid},{valid}",
        f"{valid}]",
        "{'InvoiceNo': '1'}",
        "7",
    ]
    assert collect_list(
        parse_bodies(spark, "", " \t", *bodies), *schemas.EVENT_COLUMNS
    ) == [(None,) * 9] * len(bodies)


def test_completed_files_are_ingested_exactly_once(home):
    assert ingest.ingest_landed_files(home) == 0
    write_landing_file(home, "first a+b.json", {"InvoiceNo": 1}, {"InvoiceNo": 1})
    write_landing_file(home, "second.json.tmp", {"InvoiceNo": 2})
    assert ingest.ingest_landed_files(home) == 2
    initial_files = set(home.bronze.read().inputFiles())

    Path(home.landing, "second.json.tmp").rename(Path(home.landing, "second.json"))
    assert ingest.ingest_landed_files(home) == ingest.ingest_landed_files(home) == 3
    bronze = home.bronze.read().filter("ingested_at IS NOT NULL")
    assert collect_multiset(bronze, "source_file", "invoiceno") == {
        ("first a+b.json", "1"): 2,
        ("second.json", "2"): 1,
    }
    assert initial_files < set(bronze.inputFiles())


def test_ingests_file_with_old_modification_time(home):
    write_landing_file(home, "new.json", {"InvoiceNo": 1})
    ingest.ingest_landed_files(home)
    write_landing_file(home, "from a backup.json", {"InvoiceNo": 2})
    os.utime(
        Path(home.landing, "from a backup.json"), (NOON.timestamp(), NOON.timestamp())
    )
    assert ingest.ingest_landed_files(home) == 2


def test_files_per_trigger_splits_backlog_into_batches(home):
    for number in range(3):
        write_landing_file(home, f"{number}.json", {"InvoiceNo": number})
    ingest.ingest_landed_files(home, files_per_trigger=2)
    assert collect_multiset(home.bronze.read(), "batch_id") == {1: 2, 2: 1}


def test_new_field_evolves_bronze_schema(home):
    write_landing_file(home, "1.json", {"InvoiceNo": "1", "Till": "not kept yet"})
    ingest.ingest_landed_files(home)
    write_landing_file(home, "2.json", {"InvoiceNo": "2", "Till": "T2"})
    ingest.ingest_landed_files(home, [*schemas.EVENT_FIELDS, "Till"])
    assert collect_multiset(
        home.bronze.read(), "invoiceno", "till"
    ) == collect_multiset([("1", None), ("2", "T2")])


def test_csv_replay_uses_per_file_headers_and_limits_events_per_file(
    spark, home, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "64")
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        "InvoiceNo,Country\r\n" + '1," a, ""b"" "\r\n' * 20
    )
    (export_dir / "b.csv").write_text("Country,InvoiceNo\n\n,2,surplus\nSpain\n")

    assert (
        ingest.replay_csv(
            home, csv_files.read_lines(spark, str(export_dir)), events_per_file=3
        )
        == 22
    )
    landed = collect_multiset(
        landing.read_landed(spark, home.landing), "invoiceno", "country", "quantity"
    )
    assert landed == {
        ("1", ' a, "b" ', None): 20,
        ("2", "", None): 1,
        (None, "Spain", None): 1,
    }
    assert (
        max(
            len(file.read_text().splitlines())
            for file in Path(home.landing).glob("*.json")
        )
        == 3
    )


def test_csv_replay_rejects_export_without_records(spark, home):
    lines = make_df(
        spark,
        "file_name string, line_no bigint, body string",
        [("a.csv", 1, "InvoiceNo"), ("a.csv", 2, "")],
    )
    with pytest.raises(ingest.NoRecords):
        ingest.replay_csv(home, lines)
    assert not Path(home.landing).exists()


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_text(spark, tmp_path, single_file):
    texts = [
        SPECIAL_CHARS_TEXT,
        " padded ",
        '"',
        '""',
        "\\",
        '\\"',
        "#",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "",
        None,
    ]
    df = make_df(
        spark, "text string, position int", zip(texts, range(len(texts)), strict=True)
    )
    csv_files.write(df, str(tmp_path / "out"), single_file)
    assert collect_multiset(
        csv_files.read(spark, str(tmp_path / "out"), df.schema)
    ) == collect_multiset(df)
    assert not single_file or len(list((tmp_path / "out").glob("*.csv"))) == 1


def test_previous_export_survives_failed_write_and_is_archived_on_overwrite(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    df = spark.range(1, numPartitions=1)
    csv_files.write(df, output_dir)
    with pytest.raises(Exception, match="lost"):
        csv_files.write(
            df.selectExpr("IF(id = 0, raise_error('lost'), id) AS id"), output_dir
        )
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert collect_list(csv_files.read(spark, output_dir, "id bigint")) == [0]

    csv_files.write(spark.range(1, 2), output_dir)
    assert collect_list(csv_files.read(spark, output_dir, "id bigint")) == [1]
    (previous_export,) = csv_files.replaced(spark, str(tmp_path))
    assert [file.read_text() for file in Path(previous_export).glob("*.csv")] == [
        "id\n0\n"
    ]


def test_sheets_are_unioned_by_name_and_overwrite_previous_workbook(spark, home):
    first = make_df(
        spark, schemas.SHEET, [("1", "MUG", "", 2, NOON, 2.5, 12_345_678.0, "Spain")]
    )
    second = first.select(*reversed(first.columns)).withColumnRenamed(
        "customer_id", "Customer ID"
    )
    ingest.conform_workbook(home, first)
    ingest.conform_workbook(home, first, second)

    assert collect_multiset(ingest.read_conformed_workbook(home)) == {
        ("1", "MUG", None, "2", str(NOON), "2.5", "12345678", "Spain"): 2
    }
    headers = {
        file.read_text().splitlines()[0]
        for file in Path(home.workbook_csv).glob("*.csv")
    }
    assert headers == {
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    }
