"""End-to-end CLI tests, from workbook ingestion to query results."""

import json
import shutil

import pytest

from tillroll import cli

SHEET_CSV = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1,MUG,"Mug, large",2,2022-01-01 10:00:00,2.5,7.0,France
1,MUG,"Mug, large",2,2022-01-01 10:00:00,2.5,7.0,France
2,PIN,Pin,1000,2022-01-02 10:00:00,0.004,,Spain
3,MUG,Recount,5,2022-01-02 11:00:00,0,,
"""


@pytest.fixture
def run(spark, home, capsys):
    """Provide a CLI runner that returns the parsed JSON output, or stderr if the command fails."""

    def run_command(*args):
        exit_code = cli.main(["--home", home.path, *map(str, args)], spark)
        captured = capsys.readouterr()
        return (
            captured.err
            if exit_code
            else [json.loads(line) for line in captured.out.splitlines()]
        )

    return run_command


@pytest.fixture
def landed(run, tmp_path):
    (tmp_path / "sheet.csv").write_text(SHEET_CSV)
    run("workbook", tmp_path / "sheet.csv")
    assert run("replay") == [{"events": 4}]


def test_maintain_lists_superseded_table_versions(run, home):
    run("star")
    run("star")
    expired_paths = {
        report["expired"] for report in run("maintain", "--retain-hours", 0)
    }
    assert (
        len(expired_paths) == 16
        and f"{home.path}/gold/fact_sales/table_version=1" in expired_paths
    )


def test_change_feed_with_purge_subscribe_and_expire(run, landed, home):
    run("bronze")
    run("silver")
    run("subscribe", home.path)
    assert run("purge") == [{"purged_lines": 1}]
    assert sorted(row["change_type"] for row in run("feed", "--from-version", 1)) == [
        "delete",
        "insert",
        "insert",
    ]
    assert "more than 2 rows" in run("feed", "--max-rows", 2)
    run("subscribe", home.path)
    assert [row["stock_code"] for row in run("report", "replica")] == ["MUG"]
    run("expire", "--retain-hours", 0)
    assert "have expired" in run("feed", "--from-version", 1)


def test_rollup_runs_standalone(run, landed):
    run("rollup", "country_rollup", "--once")
    assert {
        row["country"]: row["revenue"] for row in run("report", "country_rollup")
    } == {"France": 5.0, "Spain": 4.0}


def test_stream_and_downstream_commands(spark, run, landed, tmp_path):
    assert "no snapshot" in run("snapshot")
    rule = {
        "rule_no": 1,
        "column_name": "customer_id",
        "check_name": "not_null",
        "dimension": "completeness",
    }
    (tmp_path / "rules.json").write_text(json.dumps(rule))
    assert run("stream", "--once", "--rules", tmp_path / "rules.json") == [
        {"snapshot_version": 1}
    ]
    (rule_result,) = run("snapshot")[0]["data_quality"]["current"]["rules"]
    assert (rule_result["rule_id"], rule_result["rows_failed"]) == (
        "not_null::customer_id::completeness",
        2,
    )

    assert run("maintain", "--whole") == []
    for report in run("maintain", "--retain-hours", 0):
        shutil.rmtree(report["expired"])
    assert run("rebuild") == [{"invoices": 2, "products": 2}]
    assert run("ask", "totals") == [
        {"total_revenue": 9.0, "total_orders": 2, "avg_order_value": 4.5}
    ]
    assert "not a single read-only query" in run("sql", "DROP VIEW kpi_country")
    assert "UNRESOLVED_COLUMN" in run("sql", "SELECT profit FROM kpi_country")
    run("sql", "SELECT * FROM kpi_country", "--output", tmp_path / "answer")
    assert spark.read.parquet(str(tmp_path / "answer")).count() == 2
