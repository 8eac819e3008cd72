"""Single-pass text-to-SQL: a model generates SQL, Spark runs it, and the model answers from the result."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    nullif,
    regexp_extract,
    when,
)

from macroframe.defaults import TODAY
from macroframe.functions.text import fill_template, has_text, concat_in_order, strip
from macroframe.offline_models import keyword_sql_model
from macroframe.operators.area_sql import LIMITATIONS, StatementRunner
from macroframe.operators.inference import CallPolicy, Completer, Model
from macroframe.plans.reports.adhoc import describe_tables
from macroframe.sources.scratch import job_folder
from macroframe.sources.tables import queryable_tables, read_table
from macroframe.sources.versioned import overwrite_table

SQL_TEMPERATURE = 0.2

SQL_RULES = (
    "Write one read-only Spark SQL query. The tables hold only the rows of the area that asks. "
    f"{LIMITATIONS} Write :today for today's date."
)
SQL_PROMPT_TEMPLATE = "{rules} Write nothing if the tables cannot answer.\n\n{tables}\n\nQuestion: {question}\nSQL:"
ANSWER_PROMPT_TEMPLATE = (
    "Answer the question from the result of its query.\n\n"
    "Question: {question}\nSQL: {sql}\nResult: {result}\nAnswer:"
)


def table_descriptions(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Describe each of the four tables, with one line per column giving its type and sample values."""
    sample = coalesce("text_value", col("number_value").cast("string"), lit("null"))
    line = format_string("  %s %s, such as %s", "column_name", "data_type", "samples")
    tables = (
        describe_tables(spark, data_dir)
        .groupBy("table_name", "column_no", "column_name", "data_type")
        .agg(concat_in_order(sample, ["sample_no"], ", ").alias("samples"))
        .groupBy("table_name")
        .agg(concat_in_order(line, ["column_no"], "\n"))
    )
    return {name: f"Table {name}\n{lines}" for name, lines in sorted(tables.collect())}


def extract_sql(completion: Column) -> Column:
    """Extract the SQL from a completion's fenced code block, falling back to the whole completion."""
    fenced_sql = regexp_extract(completion, r"(?is)```(?:sql)?(.*?)```", 1)
    return strip(when(fenced_sql != "", fenced_sql).otherwise(completion))


def format_result_for_prompt(cap: int | None) -> Column:
    """Format a query's ``result`` for a prompt, adding a note if it was truncated."""
    if cap is None:
        return col("result")
    truncation_note = format_string(f" (only the first {cap} of %d rows)", "row_count")
    return concat("result", when(col("row_count") > cap, truncation_note).otherwise(""))


def text_to_sql_answers(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    model: Model = keyword_sql_model,
    temperature: float = SQL_TEMPERATURE,
    policy: CallPolicy = CallPolicy(),
    today: date = TODAY,
    cap: int | None = None,
) -> DataFrame:
    """Write each question with the generated SQL, the query result for its area, and the answer.

    The SQL prompt does not mention the area, so a question asked in many areas needs one call and one query.
    ``status`` is answered, skipped (no text), declined (the model generated no query), model_failed or
    sql_failed, the last two with the reason in ``error``. The result has all ``row_count`` rows, or the first ``cap``.
    """
    location = job_folder(spark, location)
    completer = Completer(spark, location, model, temperature, policy)
    questions = read_table(spark, data_dir, "user_questions").select(
        "question_id", "area_id", "question"
    )
    question = col("question")
    sql = col("sql")
    result = col("result")

    tables = lit("\n\n".join(table_descriptions(spark, data_dir).values()))
    sql_prompt = fill_template(
        SQL_PROMPT_TEMPLATE, rules=lit(SQL_RULES), tables=tables, question=question
    )
    generated = completer.complete(
        questions.withColumn("prompt", when(has_text(question), sql_prompt))
    )
    statement = nullif(extract_sql(col("completion")), lit(""))
    requests = generated.select(
        *questions.columns, statement.alias("sql"), col("error").alias("writing_error")
    )
    executed = StatementRunner(
        spark, queryable_tables(spark, data_dir), today, cap
    ).run(requests)

    answer_prompt = fill_template(
        ANSWER_PROMPT_TEMPLATE,
        question=question,
        sql=sql,
        result=format_result_for_prompt(cap),
    )
    answer_completions = completer.complete(
        executed.withColumn("prompt", when(result.isNotNull(), answer_prompt))
    )
    status = (
        when(~has_text(question), "skipped")
        .when(sql.isNull() & col("writing_error").isNull(), "declined")
        .when(col("sql_error").isNotNull(), "sql_failed")
        .when(col("completion").isNull(), "model_failed")
        .otherwise("answered")
    )
    answers = answer_completions.select(
        "question_id",
        "area_id",
        status.alias("status"),
        "sql",
        "row_count",
        "result",
        strip(col("completion")).alias("answer"),
        coalesce("writing_error", "sql_error", "error").alias("error"),
    )
    return overwrite_table(answers, location, "sql_answers")
