"""Locate and rewrite parts of a SQL query using Spark's own parser."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

SCALAR = "SubqueryExpressionContext"
IN = "PredicateContext"
EXISTS = "ExistsContext"


class InvalidStatementError(ValueError):
    """Raised when the SQL is not a single read-only query on the allowed tables."""


@dataclass(frozen=True)
class SortKey:
    sql: str
    descending: bool
    nulls_first: bool


class Statement:
    """A single parsed query; anything else is rejected. ``text`` excludes surrounding comments and semicolons."""

    def __init__(self, spark: SparkSession, sql: str):
        try:
            spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
        except PySparkException as error:
            raise InvalidStatementError(
                f"not a single read-only query: {summarize_error(error)}"
            ) from None
        self._sql = sql
        self._antlr = spark._jvm.org.antlr.v4.runtime
        self._grammar = spark._jvm.org.apache.spark.sql.catalyst.parser
        char_stream = self._antlr.CharStreams.fromString(
            sql.translate(str.maketrans(ascii_lowercase, ascii_uppercase))
        )
        parser = self._grammar.SqlBaseParser(
            self._antlr.CommonTokenStream(self._grammar.SqlBaseLexer(char_stream))
        )
        parser.removeErrorListeners()
        statement = parser.singleStatement().statement()
        if (
            parser.getNumberOfSyntaxErrors()
            or _node_type(statement) != "StatementDefaultContext"
        ):
            raise InvalidStatementError("not a single read-only query")
        self._query = statement.query()
        self.text = self._text(self._query)

    def sort_keys(self) -> list[SortKey]:
        """Return the sort keys of the outermost ``ORDER BY``."""
        ordering = self._query.queryOrganization()
        keys = []
        for item in ordering.sortItem() if ordering.ORDER() else []:
            descending = bool(item.DESC())
            nulls_first = bool(item.FIRST()) if item.NULLS() else not descending
            keys.append(SortKey(self._text(item.expression()), descending, nulls_first))
        return keys

    def also_selecting(self, expressions: list[str]) -> str:
        """Return the query with ``expressions`` appended to its select list."""
        extra_columns = "".join(
            f", {expression} AS _added_{index}"
            for index, expression in enumerate(expressions)
        )
        node = self._query.queryTerm()
        while node.getChildCount() == 1:
            node = node.getChild(0)
        if _node_type(node) != "RegularQuerySpecificationContext":
            return f"SELECT *{extra_columns} FROM ({self.text})"
        _, end = _node_span(node.selectClause())
        return self._edited([(end, end, extra_columns)])

    def with_values_from(self, alias: str) -> tuple[str, list[tuple[str, str]]]:
        """Replace ``:area`` with ``<alias>._area`` and the n-th subquery expression with ``<alias>._value_<n>``.

        Returns the rewritten query and the extracted subqueries, each as its kind and its standalone SQL.
        """
        edits, subqueries, replaced = [], [], []
        for query in self._find("query"):
            parent, (start, end) = query.getParent(), _node_span(query)
            if (kind := _node_type(parent)) not in (SCALAR, IN, EXISTS) or any(
                start in span for span in replaced
            ):
                continue
            value = f"{alias}._value_{len(subqueries)}"
            if kind == IN:
                offset, _ = _node_span(parent.getParent())
                edits += [
                    (
                        offset,
                        offset,
                        f"({'NOT ' if parent.errorCapturingNot() else ''}array_contains({value}, ",
                    )
                ]
            edits.append((*_node_span(parent), "))" if kind == IN else f"({value})"))
            subqueries.append((kind, self._on_its_own(query)))
            replaced.append(range(start, end))
        for start, end in map(_node_span, self._find("constant")):
            if self._sql[start:end] == ":area" and not any(
                start in span for span in replaced
            ):
                edits.append((start, end, f"({alias}._area)"))
        return self._edited(edits), subqueries

    def _on_its_own(self, query: JavaObject) -> str:
        """Return a subquery as standalone SQL, prefixed with the CTEs in its scope."""
        text, (start, _), ancestor = self._text(query), _node_span(query), query
        while ancestor := ancestor.getParent():
            ctes = (
                ancestor.ctes().namedQuery()
                if _node_type(ancestor) == "QueryContext" and ancestor.ctes()
                else []
            )
            if visible_ctes := [
                self._text(cte) for cte in ctes if _node_span(cte)[1] <= start
            ]:
                text = f"WITH {', '.join(visible_ctes)} SELECT * FROM ({text})"
        return text

    def _find(self, rule: str) -> list[JavaObject]:
        rule_index = getattr(self._grammar.SqlBaseParser, f"RULE_{rule}")
        return list(self._antlr.tree.Trees.findAllRuleNodes(self._query, rule_index))

    def _text(self, node: JavaObject) -> str:
        return self._sql[slice(*_node_span(node))]

    def _edited(self, edits: list[tuple[int, int, str]]) -> str:
        fragments, (position, query_end) = [], _node_span(self._query)
        for start, end, replacement in sorted(edits):
            fragments += [self._sql[position:start], replacement]
            position = end
        return "".join([*fragments, self._sql[position:query_end]])


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, without the query plan or stack trace that follows it."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def _node_type(node: JavaObject | None) -> str | None:
    return node and node.getClass().getSimpleName()


def _node_span(node: JavaObject) -> tuple[int, int]:
    return node.getStart().getStartIndex(), node.getStop().getStopIndex() + 1
