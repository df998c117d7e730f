"""DuckDB SQL fragments shared by the ``*_SQL`` reference queries.

They are implemented independently of the Spark code and use exact decimals, so the two can be cross-checked.
"""

from tillroll import schemas

LINE_COLUMNS = """line_key, invoice_no, stock_code, description, quantity, unit_price, line_amount, invoice_ts,
    customer_id, customer_name, country, is_cancellation"""
IDENTITY = "invoice_no, stock_code, quantity, unit_price, invoice_ts"
LATEST_FIRST = "batch_id DESC, source_file DESC, line_no DESC"

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"


def exact_sum(amount_expr: str, predicate: str = "true") -> str:
    return f"coalesce(sum(({amount_expr})::DECIMAL(30, 8)) FILTER ({predicate}), 0)"


def money(amount_expr: str, predicate: str = "true") -> str:
    """Return SQL for a sum rounded to cents, or 0 if no rows match."""
    return f"round({exact_sum(amount_expr, predicate)}, 2)::DOUBLE"


def quotient(dividend: str, divisor: str, otherwise: str = "0") -> str:
    """Return SQL dividing an exact number by a count in integer arithmetic, rounded half away from zero to 2 places."""
    scaled = f"(abs({dividend}) * 100000000)::HUGEINT"
    cents = f"({scaled} + 500000 * {divisor}) // nullif(1000000 * {divisor}, 0)"
    return f"coalesce(sign({dividend}) * ({cents}) / 100, {otherwise})::DOUBLE"


def percent(numerator: str, denominator: str) -> str:
    return quotient(
        f"100 * ({numerator})::HUGEINT", f"({denominator})::HUGEINT", otherwise="100"
    )


def _parse_integer(column: str, data_type: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, '{_WHITESPACE_PATTERN}*[+-]?(\d+\.?\d*|\.\d+){_WHITESPACE_PATTERN}*')
        THEN try_cast(regexp_extract({column}, '-') || '0' || regexp_extract({column}, '^[^.\d]*(\d*)', 1) AS {data_type})
        END"""


def cleaning_ctes(events_table: str) -> str:
    """Return the bronze cleaning CTEs: ``typed`` (all rows), ``valid`` (valid rows) and ``lines`` (latest per key)."""
    return rf"""
    parsed AS (
        SELECT source_file, line_no, batch_id, ingested_at,
            regexp_replace(invoiceno, '^ +| +$', '', 'g') AS invoice_no,
            regexp_replace(stockcode, '^ +| +$', '', 'g') AS stock_code,
            regexp_replace(description, '^ +| +$', '', 'g') AS description,
            {_parse_integer("quantity", "INTEGER")} AS quantity,
            CASE WHEN regexp_full_match(unitprice, '{_WHITESPACE_PATTERN}*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?{_WHITESPACE_PATTERN}*')
                AND isfinite(try_cast(unitprice AS DOUBLE)) THEN try_cast(unitprice AS DOUBLE) END AS unit_price,
            CASE WHEN strftime(try_strptime(invoicedate, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = invoicedate
                AND length(invoicedate) = 19 AND invoicedate >= '0001' THEN invoicedate::TIMESTAMP END AS invoice_ts,
            {_parse_integer("customerid", "BIGINT")} AS customer_id,
            regexp_replace(customername, '^ +| +$', '', 'g') AS customer_name,
            regexp_replace(country, '^ +| +$', '', 'g') AS country
        FROM {events_table}
    ),
    typed AS (
        SELECT *,
            round((quantity * unit_price)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS line_amount,
            invoice_no LIKE 'C%' OR quantity < 0 AS is_cancellation,
            sha256(concat_ws('||', invoice_no, stock_code, quantity,
                CASE WHEN unit_price = 0 OR abs(unit_price) >= 0.001 AND abs(unit_price) < 1e7 THEN unit_price::VARCHAR
                    ELSE regexp_replace(printf('%.14e', unit_price), '(\.\d+?)0*e\+?(-?)0*', '\1E\2') END,
                coalesce(strftime(invoice_ts, '%Y-%m-%d %H:%M:%S'), ''))) AS line_key,
            coalesce(invoice_no IS NOT NULL AND stock_code IS NOT NULL AND invoice_ts IS NOT NULL
                AND unit_price > 0 AND quantity <> 0, false) AS is_valid
        FROM parsed
    ),
    valid AS (SELECT * FROM typed WHERE is_valid),
    lines AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY {IDENTITY} ORDER BY {LATEST_FIRST}) = 1)
    """


LANDED_CTES = cleaning_ctes("landed_events")

IS_BLANK = f"regexp_full_match(body, '{_WHITESPACE_PATTERN}*')"
JSON_OBJECT = "CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END"
BRONZE_CTE = f"""
    bronze AS (
        SELECT file_name AS source_file, line_no, 1 AS batch_id, ingested_at,
            {", ".join(f"event ->> '{field}' AS {field.lower()}" for field in (*schemas.EVENT_FIELDS, "Till"))}
        FROM (
            SELECT *, {JSON_OBJECT} AS event, max(landed_at) OVER (PARTITION BY file_name) AS ingested_at
            FROM landing_json
        )
        WHERE ends_with(file_name, '.json') AND NOT {IS_BLANK}
    )
"""

SIGNED_CHANGES_CTE = """
    signed AS (
        SELECT *, 1 AS sign FROM line_changes WHERE change_type IN ('insert', 'update_postimage')
        UNION ALL
        SELECT *, -1 FROM line_changes WHERE change_type IN ('delete', 'update_preimage')
    )
"""

DEDUPLICATED_RUNS_CTE = """
    counted AS (
        SELECT * FROM quality_runs
        QUALIFY row_number() OVER (PARTITION BY batch_id, rule_id ORDER BY generated_ts DESC) = 1
    )
"""


def feed(target_table: str) -> str:
    """Return CTEs defining ``feed``, the signed changes from upserting batches in order. Use after ``LANDED_CTES``."""
    return f"""
    written AS (
        SELECT batch_id, {LINE_COLUMNS} FROM valid
        QUALIFY row_number() OVER (PARTITION BY batch_id, {IDENTITY} ORDER BY {LATEST_FIRST}) = 1
    ),
    replaced AS (
        SELECT written.batch_id, held.* EXCLUDE (batch_id)
        FROM written
        JOIN (SELECT * FROM written UNION ALL SELECT NULL, {LINE_COLUMNS} FROM {target_table}) AS held
            ON held.line_key = written.line_key AND (held.batch_id IS NULL OR held.batch_id < written.batch_id)
        QUALIFY row_number() OVER (
            PARTITION BY written.batch_id, written.line_key ORDER BY held.batch_id DESC NULLS LAST) = 1
    ),
    feed AS (
        SELECT *, 'insert' AS change_type, 1 AS sign FROM written ANTI JOIN replaced USING (batch_id, line_key)
        UNION ALL SELECT *, 'update_postimage', 1 FROM written SEMI JOIN replaced USING (batch_id, line_key)
        UNION ALL SELECT *, 'update_preimage', -1 FROM replaced
    )
    """


def prefer_new_value(column: str) -> str:
    """Return SQL for the maximum non-null value among a group's added rows, falling back to its removed rows."""
    return f"coalesce(max({column}) FILTER (sign = 1), max({column})) AS {column}"
