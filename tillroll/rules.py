"""Default data quality rules. Any job can be configured with a different list."""

from tillroll.operators.quality import Rule

# The countries that the shop sells to, spelled as in the point-of-sale data.
KNOWN_COUNTRIES = (
    "United Kingdom",
    "Germany",
    "France",
    "EIRE",
    "Spain",
    "Netherlands",
    "Australia",
    "Belgium",
    "Switzerland",
    "Portugal",
)

# The nine standard rules for sales lines.
LINE_RULES = (
    Rule("not_null", "invoice_no", "completeness", critical=True),
    Rule("not_null", "stock_code", "completeness", critical=True),
    Rule("not_null", "invoice_ts", "completeness"),
    Rule("not_null", "customer_id", "completeness"),
    Rule(
        "min_value", "unit_price", "accuracy", critical=True, params={"min_value": 0.01}
    ),
    Rule(
        "between",
        "quantity",
        "accuracy",
        params={"min_value": -10000, "max_value": 10000},
    ),
    Rule("in_set", "country", "validity", params={"allowed": KNOWN_COUNTRIES}),
    Rule("length", "line_key", "validity", params={"exact_length": 64}),
    Rule("unique", "line_key", "uniqueness"),
)

ACCURACY_RULES = tuple(rule for rule in LINE_RULES if rule.dimension == "accuracy")

# Rules for the web shop's event log.
WEB_EVENT_RULES = (
    Rule("not_null", "user_id", "completeness", critical=True),
    Rule("not_null", "ts", "completeness", critical=True),
    Rule("min_value", "value", "accuracy", params={"min_value": 0.01}),
    Rule("max_value", "value", "accuracy", params={"max_value": 200}),
    Rule(
        "in_set",
        "event_type",
        "validity",
        params={"allowed": ("view", "click", "purchase", "signup")},
    ),
    Rule("regex", "props", "validity", params={"regex_text": "[0-9]{2}"}),
    Rule("unique", "event_id", "uniqueness", critical=True),
)
