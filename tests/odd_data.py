"""Small datasets in which nearly every row is an edge case. All data, including the malformed text, is synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    NOON,
    make_arrow_table,
    make_change,
    event,
    make_bronze_rows,
    make_line,
    result,
)
from tillroll import schemas
from tillroll.sources import datasets

WEB_EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"

# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TS = datetime(2024, 3, 10, 2, 30)
LAST_YEAR = datetime(2023, 12, 31, 23, 59, 59)
SPECIAL_CHARS_TEXT = 'a,"b" \\n \xa0日本 😀'
PRICE_RULE = "min_value::unit_price::accuracy"
COUNTRY_RULE = "in_set::country::validity"


def _landed_events() -> list[dict]:
    null_fields = dict.fromkeys(schemas.EVENT_COLUMNS)
    late_batch = {
        "batch_id": 53,
        "ingested_at": NOON + timedelta(hours=18, minutes=30, seconds=1),
    }
    rows = make_bronze_rows(
        [
            event(batch_id=48),
            event(
                " 1 ",
                " MUG",
                batch_id=48,
                quantity="\t2.9 ",
                unitprice="2.50",
                country="Spain",
            ),
            event(
                "1",
                "mug",
                batch_id=48,
                invoicedate="2024-07-03 00:00:00",
                description=SPECIAL_CHARS_TEXT,
            ),
            event("C2", batch_id=48, quantity="-1", customerid="guest"),
            event(
                "c2",
                batch_id=48,
                quantity="+3",
                customerid="9007199254740993",
                country="france",
            ),
            event(
                "3",
                batch_id=48,
                quantity="-4",
                customerid=" ",
                customername=None,
                country=None,
            ),
            event("", " ", batch_id=48, country="", invoicedate=str(DST_GAP_TS)),
            event(
                "4",
                batch_id=48,
                unitprice="0.0005",
                quantity="10001",
                country="Atlantis",
            ),
            event(
                "5", batch_id=48, unitprice="1e7", quantity="1", country="France\xa0"
            ),
            event("6", batch_id=48, unitprice=".125", quantity="1"),
            event(None, "7", batch_id=48),
            event("7", None, batch_id=48),
            *(
                event(batch_id=49, quantity=text)
                for text in ("0", "0.9", "-.5", "1e3", "2147483648", "two", "")
            ),
            *(
                event(batch_id=49, unitprice=text)
                for text in ("0", "-1", "NaN", "Infinity", "1e999", "1,5", "2d")
            ),
            *(
                event(batch_id=49, invoicedate=text)
                for text in ("2023-02-29 10:00:00", "2024-07-01", f" {NOON}")
            ),
            event(batch_id=49) | null_fields,
            event(batch_id=49) | null_fields,
            event(
                "4", batch_id=51, unitprice="0.0005", quantity="10001", country="Spain"
            ),
            event("old", batch_id=51, invoicedate=str(LAST_YEAR), customerid="8"),
            event(
                **late_batch,
                description=None,
                customerid=None,
                customername=None,
                country=None,
            ),
            event("3", **late_batch, quantity="4"),
            event("old", **late_batch, invoicedate=str(LAST_YEAR), customerid="9"),
            event("8", **late_batch, country="EIRE"),
        ]
    )
    return [*rows, rows[1], rows[10], rows[-1]]


def _stored_lines() -> list[dict]:
    basket_lines = (
        make_line(
            f"b{i}",
            stock_code,
            invoice_ts=NOON - timedelta(days=29 * i),
            customer_id=i % 4,
        )
        for i in range(12)
        for stock_code in ("JAM", "TEA", "tea", "😀")[: 3 + i % 2]
    )
    return [
        *basket_lines,
        make_line(country="Belgium"),
        make_line("old", invoice_ts=LAST_YEAR),
        make_line(
            "old",
            "TEA",
            -1,
            invoice_ts=LAST_YEAR + timedelta(seconds=1),
            customer_id=8,
            country="france",
        ),
        make_line(
            "old",
            "JAM",
            customer_id=None,
            customer_name=None,
            country=None,
            description=None,
        ),
        make_line(
            "C9", "GONE", -3, customer_id=99, customer_name=None, description=None
        ),
        make_line("C10", quantity=5, invoice_ts=datetime(2022, 2, 2), country=""),
        make_line(
            "c11",
            "",
            20_000,
            0.004,
            DST_GAP_TS,
            description=SPECIAL_CHARS_TEXT,
            customer_name="two\nlines",
        ),
        make_line("12", quantity=-10_000, description="", country=SPECIAL_CHARS_TEXT),
        make_line("13", "FREE", 1, 0.001, country="Nowhere", line_key="short"),
        make_line(
            "keyed as another line",
            invoice_ts=LAST_YEAR,
            line_key=make_line("8")["line_key"],
        ),
    ]


def _line_changes() -> list[dict]:
    def make_customer_update(
        version: int,
        invoice_no: str,
        old_id: int | None,
        new_id: int | None,
        commit_ts: datetime,
    ) -> list[dict]:
        before, after = (
            make_line(invoice_no, customer_id=customer_id)
            for customer_id in (old_id, new_id)
        )
        return [
            make_change(version, "update_preimage", before, commit_ts),
            make_change(version, "update_postimage", after, commit_ts),
        ]

    week_ago = NOON - timedelta(hours=168)
    expired_ts = week_ago - timedelta(microseconds=1)
    return [
        make_change(1, "insert", make_line("1"), expired_ts),
        make_change(1, "insert", make_line("C2", quantity=-1), expired_ts),
        make_change(1, "INSERT", make_line("ignored"), expired_ts),
        make_change(2, "delete", make_line("1"), expired_ts),
        make_change(
            2,
            "delete",
            make_line("held", "TEA", -(2**31), invoice_ts=LAST_YEAR),
            week_ago,
        ),
        *make_customer_update(2, "a", 5, 4, week_ago),
        *make_customer_update(4, "b", 3, 4, NOON),
        *make_customer_update(4, "c", 3, None, NOON),
        *make_customer_update(4, "d", 20, 21, NOON),
        make_change(4, "insert", make_line("brief")),
        make_change(4, "delete", make_line("brief")),
        *make_customer_update(5, "d", 21, 20, DST_GAP_TS),
        *make_customer_update(5, "e", 6, 6, DST_GAP_TS),
        make_change(
            5,
            "insert",
            make_line("1", description=None, country=None, customer_name=None),
            DST_GAP_TS,
        ),
        make_change(7, "touch", make_line("1"), week_ago),
    ]


def _landing_json() -> list[tuple]:
    sale_fields = (
        '"InvoiceNo": "1", "StockCode": "MUG", "InvoiceDate": "2024-09-01 10:00:00"'
    )
    pre_rollout_ts = datetime(2024, 9, 19, 23, 59, 59)
    rollout_ts = datetime(2024, 9, 20)
    valid_json = f'{{{sale_fields}, "Quantity": 2, "UnitPrice": 2.5, "Till": "T1"}}'
    files = {
        "a b+c%20=:é.json": [
            (pre_rollout_ts, body)
            for body in (
                valid_json,
                valid_json,
                "",
                " \t",
                "{}",
                "till restarted",
                valid_json[:40],
            )
        ],
        "_spans.json": [
            (pre_rollout_ts, f"[{valid_json}]"),
            (rollout_ts, f'{{{sale_fields}, "Quantity": "-1", "UnitPrice": 0.004}}'),
        ],
        "later.json": [
            (rollout_ts, valid_json),
            (rollout_ts, f"{valid_json} {valid_json}"),
            (rollout_ts, "null"),
            (
                rollout_ts,
                '{"invoiceno": "2", "Country": " \\u00e9\\"", "CustomerID": true, "Voucher": {"Till": 1}}',
            ),
            (rollout_ts, '{"InvoiceNo": null, "Description": "", "Till": ""}'),
        ],
        "later.json.tmp": [(rollout_ts, valid_json)],
        "blank.json": [(pre_rollout_ts, "")],
    }
    return [
        (name, line_no, *entry)
        for name, entries in files.items()
        for line_no, entry in enumerate(entries, 1)
    ]


def _export_csv() -> list[tuple]:
    record = '1,MUG," a, ""b"" \\",2,2022-01-01 10:00:00,2.5,,"", France '
    files = {
        "full.csv": [
            ",".join(schemas.EVENT_FIELDS),
            record,
            record,
            "",
            " ",
            "2,TEA",
            f"{record},surplus",
            ",,,",
        ],
        "other.csv": ['Country,"InvoiceNo",quantity,Till', "日本,3,4,T1"],
        "header.csv": ["InvoiceNo"],
    }
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 5)
    ][::-1]


def _workbook_rows() -> list[tuple]:
    sale = ("1", "MUG", " Mug ", 2, NOON, 2.5, 12_345_678.0, "France")
    return [
        ("first", *sale),
        ("second", *sale),
        (
            "second",
            " 1",
            "MUG ",
            "",
            2,
            NOON + timedelta(microseconds=999_999),
            2.5,
            None,
            None,
        ),
        ("first", None, None, SPECIAL_CHARS_TEXT, 1, DST_GAP_TS, 0.0001, 7.0, ""),
        ("first", "C2", "#TEA", "two\nlines", -1, LAST_YEAR, 1e7, 7.0, "Spain"),
        ("first", "#3", "TEA", '"', 2**31, NOON, 1.0, 7.0, "Spain"),
        ("first", "4", "TEA", "\\", 1, NOON, float("inf"), 7.0, "Spain"),
        ("third", *[None] * 8),
    ]


def _quality_runs() -> list[dict]:
    day = "2024-06-01 23:59:00"
    next_day = "2024-06-02 00:01:00"
    return [
        result(1, PRICE_RULE, 800, 1, day),
        result(1, PRICE_RULE, 800, 1, day),
        result(1, COUNTRY_RULE, 800, 9, day, critical=True),
        result(1, COUNTRY_RULE, 801, 3, next_day, critical=True),
        result(1, "not_null::retired::Completeness", 800, 0, day, critical=True),
        result(3, PRICE_RULE, 3, 1, next_day, critical=True, dimension="renamed"),
        result(3, COUNTRY_RULE, 3, 0, next_day),
        result(9, PRICE_RULE, 5, 5, "2024-05-31 09:00:00", critical=True),
        result(
            9,
            PRICE_RULE,
            0,
            0,
            "2024-05-31 10:00:00",
            critical=True,
            dimension="renamed",
        ),
        result(9, "unique::added::uniqueness", 0, 0, day),
    ]


def _build_datasets() -> dict[str, list]:
    day = date(2024, 1, 31)
    return {
        "landed_events": _landed_events(),
        "landing_json": _landing_json(),
        "export_csv": _export_csv(),
        "workbook_rows": _workbook_rows(),
        "stored_lines": _stored_lines(),
        "line_changes": _line_changes(),
        "invoice_state": [
            ("held", "Spain", 5, "zed", True, date(2024, 9, 30), 0.1 + 0.2),
            ("emptied", "", 5, "Zed", False, day, 0.0),
            ("guest", None, None, None, False, day, 10.0),
            ("C3", "spain", 3, None, True, day, -7.5),
            *(
                (f"tie{i}", f"Land {i}", i, "Namesake", False, day, 10.0)
                for i in range(6, 21)
            ),
        ],
        "product_state": [
            ("MUG", "Mug", 0.1 + 0.2, 3),
            ("TEA", None, -1.0, -1),
            *((f"tie{i}", "", 5.0 + i * 1e-12, i) for i in range(11)),
        ],
        "quality_runs": _quality_runs(),
        "quality_rules": [
            (1, "finance", "line_key", "unique", "uniqueness", None, None),
            (2, "finance", "customer_name", "unique", "uniqueness", True, None),
            (
                3,
                "buying",
                "description",
                "length",
                "validity",
                False,
                {"exact_length": len(SPECIAL_CHARS_TEXT)},
            ),
            (
                4,
                "buying",
                "description",
                "length",
                "validity",
                True,
                {"exact_length": 0},
            ),
            (
                5,
                "buying",
                "country",
                "in_set",
                "validity",
                None,
                {"allowed": [SPECIAL_CHARS_TEXT, "", None]},
            ),
            (
                6,
                "buying",
                "customer_name",
                "regex",
                "validity",
                None,
                {"regex_text": "o\\nl"},
            ),
            (
                7,
                "buying",
                "quantity",
                "between",
                "accuracy",
                None,
                {"min_value": -10_000, "max_value": 2},
            ),
            (8, "buying", "quantity", "between", "accuracy", None, None),
            (9, "buying", "quantity", "in_set", "accuracy", None, {"allowed": ["2"]}),
            (10, "buying", "`; no such column", "not_null", "it's", None, None),
        ],
        "events": [
            (1, NOON, 1, "view", 0.01, '{"k": 42}'),
            (1, NOON, 1, "view", 0.01, '{"k": 42}'),
            (2, None, None, None, None, None),
            (3, NOON, 2, "View", float("nan"), "4 2 ٤٢"),
            (4, NOON, 2, "signup", 200.0, "x\n99"),
        ],
    }


def write(data_dir: Path, empty: bool = False) -> Path:
    """Write every dataset to ``data_dir`` as Parquet. If ``empty`` is set, write the schemas with no rows."""
    for name, rows in _build_datasets().items():
        table = make_arrow_table(
            datasets.SCHEMAS.get(name, WEB_EVENT_SCHEMA), [] if empty else rows
        )
        pq.write_table(table, datasets.path(str(data_dir), name))
    return data_dir
