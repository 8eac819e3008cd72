"""Run user- or model-written SQL with read-only access to an allowlist of tables."""

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from macroframe.operators.statements import (
    InvalidStatementError,
    Statement,
    summarize_error,
)
from macroframe.session import create_isolated_session

# An analysed plan may contain only Spark's relational operators and built-in expressions.
# Data sources and external functions are either defined in other packages or denylisted below.
_ALLOWED_PACKAGES = tuple(
    f"org.apache.spark.sql.catalyst.{name}."
    for name in ("plans.logical", "expressions")
)
_CODE_EXECUTION_NODES = {
    "CallMethodViaReflection",
    "TryReflect",
    "ScriptTransformation",
    "ScalaUDF",
    "PythonUDF",
    "View",
}


class QueryGuard:
    """Validates a query by inspecting its analysed plan rather than its SQL text.

    The query is analysed with the allowed tables replaced by constant stubs and with SQL on files disabled. Any data
    source left in the plan is therefore outside the allowlist.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        self._spark = create_isolated_session(
            spark, {"spark.sql.runSQLOnFiles": "false"}
        )
        self._stand_ins = {
            name: "SELECT "
            + ", ".join(
                f"cast(null AS {dtype}) AS {column}" for column, dtype in df.dtypes
            )
            for name, df in tables.items()
        }

    def admit(
        self, sql: str, parameters: dict | None = None
    ) -> tuple[Statement, list[str]]:
        """Validate ``sql`` and return the parsed statement and its column names.

        Raises ``InvalidStatementError`` if the query is rejected, or Spark's own error if it is otherwise invalid.
        """
        statement = Statement(self._spark, sql)
        try:
            dry_run_df = self._spark.sql(
                with_table_definitions(self._stand_ins, statement.text), args=parameters
            )
        except AnalysisException as error:
            if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
                raise InvalidStatementError(summarize_error(error)) from None
            raise
        json.loads(
            dry_run_df._jdf.queryExecution().analyzed().toJSON(),
            object_hook=_check_node,
        )
        return statement, dry_run_df.columns


def _check_node(node: dict) -> None:
    name = node["class"].rpartition(".")[2] if "num-children" in node else None
    if name and (
        name in _CODE_EXECUTION_NODES or not node["class"].startswith(_ALLOWED_PACKAGES)
    ):
        raise InvalidStatementError(
            f"a query may not run code or read other data, as {name} does"
        )


def with_table_definitions(definitions: dict[str, str], query: str) -> str:
    """Wrap the query in a ``WITH`` clause that defines each table as a CTE."""
    ctes = ", ".join(f"{name} AS ({sql})" for name, sql in definitions.items())
    return f"WITH {ctes} SELECT * FROM (\n{query}\n)"


def escape_braces(sql: str) -> str:
    """Escape braces so ``spark.sql`` does not treat them as DataFrame placeholders."""
    return sql.replace("{", "{{").replace("}", "}}")


def run_read_only_query(
    spark: SparkSession,
    sql: str,
    tables: dict[str, DataFrame],
    parameters: dict | None = None,
) -> DataFrame:
    """Validate and run a query against the named ``tables``, binding ``:name`` markers from ``parameters``."""
    statement, _ = QueryGuard(spark, tables).admit(sql, parameters)
    definitions = {name: f"SELECT * FROM {{{name}}}" for name in tables}
    return spark.sql(
        with_table_definitions(definitions, escape_braces(statement.text)),
        args=parameters,
        **tables,
    )


def limit_and_number_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the first ``max_rows`` rows in their existing order, with a 1-based ``row_no``."""
    row_no = (monotonically_increasing_id() + 1).cast("int").alias("row_no")
    return df.limit(max_rows).coalesce(1).select(row_no, "*")
