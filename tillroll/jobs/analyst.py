"""SQL access for analysts: named views, standard queries and validation of user-supplied statements."""

from collections.abc import Collection, Iterator, Mapping
from functools import cache

from py4j.java_gateway import JavaObject, JVMView
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.functions import money
from tillroll.jobs import star_schema, totals
from tillroll.jobs.home import Home
from tillroll.operators import live, star

# Predefined Spark SQL queries over the live KPI views.
STANDARD_QUERIES = {
    "totals": "SELECT total_revenue, total_orders, avg_order_value FROM kpi_overview",
    "average_order_value": "SELECT avg_order_value FROM kpi_overview",
    "revenue_per_customer": "SELECT revenue_per_customer FROM kpi_overview",
    "overview": "SELECT * FROM kpi_overview",
    "countries": "SELECT * FROM kpi_country ORDER BY revenue DESC, country",
    "top_products": "SELECT * FROM kpi_top_products ORDER BY revenue DESC, stock_code LIMIT 10",
    "top_customers": "SELECT * FROM kpi_customers ORDER BY lifetime_value DESC, customer_id LIMIT 10",
}

MONTHLY_REVENUE = f"""
    SELECT left(string(trunc(date, 'month')), 7) AS month, {money.total_sql("line_amount")} AS revenue
    FROM fact_sales
    WHERE NOT is_cancellation
    GROUP BY trunc(date, 'month')
    ORDER BY month
"""

# Allowlist of logical plan node types. Anything else, such as a script or a table function, is rejected.
ALLOWED_PLAN_NODES = frozenset(
    """Aggregate Distinct Except Filter Generate GlobalLimit Intersect Join LateralJoin LocalLimit LocalRelation Offset
    OneRowRelation PipeOperator Pivot Project ResolvedInlineTable Sample Sort SubqueryAlias Union Unpivot
    UnresolvedHaving UnresolvedHint UnresolvedInlineTable UnresolvedRelation UnresolvedSubqueryColumnAliases
    UnresolvedWith WithWindowDefinition""".split()
)
_LOGICAL_PLAN_CLASS = "org.apache.spark.sql.catalyst.plans.logical.LogicalPlan"
# Dynamic identifiers and Java reflection would let an expression access more than the allowed views.
_DYNAMIC_IDENTIFIER_NODE = "ExpressionWithUnresolvedIdentifier"
_BLOCKED_FUNCTIONS = ("reflect", "try_reflect", "java_method")


class QueryRefused(ValueError):
    """A statement is not a single read-only query on the offered views."""


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register DataFrames as temporary SQL views, replacing any with the same names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def get_live_views(home: Home) -> dict[str, DataFrame]:
    """Return the four live KPI views over a home's running totals."""
    return live.build_views(totals.invoices(home), totals.products(home))


def get_star_views(home: Home) -> dict[str, DataFrame]:
    """Return the latest versions of a home's eight star schema tables."""
    return {name: star_schema.read(home, name) for name in star.TABLE_BUILDERS}


def ask(
    spark: SparkSession, question: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Run one of ``STANDARD_QUERIES`` on the given live views, replacing any existing views with the same names."""
    return run_sql(spark, STANDARD_QUERIES[question], views)


def run_sql(
    spark: SparkSession, statement: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate a statement with ``check``, then register the views and run it."""
    check(spark, statement, views)
    register_views(views)
    return spark.sql(statement)


def check(spark: SparkSession, statement: str, views: Collection[str]) -> None:
    """Raise ``QueryRefused`` unless the statement is a single query that reads only the named views.

    Validation uses Spark's own parser, so it cannot be bypassed with comments, quoting or keywords inside
    string literals. Nothing is resolved or executed.
    """
    if "${" in statement:
        raise QueryRefused(
            "a query may not use ${...}, which Spark fills from its settings and environment"
        )
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parseQuery(statement.strip().rstrip(";"))
        plan = parser.parsePlan(statement)
    except AnalysisException as error:
        raise QueryRefused(f"not a single read-only query: {statement!r}") from error
    _validate_node(spark._jvm, plan, {name.lower() for name in views})


def _validate_node(jvm: JVMView, node: JavaObject, allowed_views: set[str]) -> None:
    """Recursively validate a parsed node and all its fields, since a subquery can appear almost anywhere."""
    node_type = node.getClass().getSimpleName()
    if (
        node_type == _DYNAMIC_IDENTIFIER_NODE
        or node_type not in ALLOWED_PLAN_NODES
        and _load_java_class(jvm, _LOGICAL_PLAN_CLASS).isInstance(node)
    ):
        raise QueryRefused(f"a query may not use {node_type}")
    if (
        node_type == "UnresolvedFunction"
        and node.nameParts().last().lower() in _BLOCKED_FUNCTIONS
    ):
        raise QueryRefused(f"a query may not call {node.nameParts().last()}")
    if node_type == "UnresolvedRelation":
        identifier = node.multipartIdentifier()
        if identifier.size() > 1 or identifier.head().lower() not in allowed_views:
            raise QueryRefused(
                f"unknown view {node.tableName()}; offered: {', '.join(sorted(allowed_views))}"
            )
    if node_type == "UnresolvedWith":
        for cte in _iter_children(jvm, node.cteRelations()):
            _validate_node(jvm, cte._2(), allowed_views)
            allowed_views = allowed_views | {cte._1().lower()}
        _validate_node(jvm, node.child(), allowed_views)
    else:
        for child in _iter_children(jvm, node):
            _validate_node(jvm, child, allowed_views)


def _iter_children(jvm: JVMView, node: JavaObject) -> Iterator[JavaObject]:
    """Yield the elements of a Scala collection or the fields of a ``Product``, skipping primitive values."""
    for interface, method in (
        ("scala.collection.IterableOnce", "iterator"),
        ("scala.Product", "productIterator"),
    ):
        if _load_java_class(jvm, interface).isInstance(node):
            children = getattr(node, method)()
            while children.hasNext():
                if isinstance(child := children.next(), JavaObject):
                    yield child
            return


@cache
def _load_java_class(jvm: JVMView, name: str) -> JavaObject:
    return jvm.java.lang.Class.forName(name)
