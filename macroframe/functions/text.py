"""String expressions for tokenization, templating and ordered concatenation."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    collect_list,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
)

# A token is a maximal run of Unicode letters and decimal digits.
TOKEN = r"[\p{L}\p{Nd}]+"


def has_text(text: Column) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def strip(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def tokens(text: Column) -> Column:
    """Lowercase and tokenize the text, preserving token order. Null text yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN), 0)


def fill_template(template: str, **values: Column) -> Column:
    """Substitute column values for the template's ``{name}`` placeholders.

    Only the template is parsed, so braces in the values are literal text. Nulls are treated as empty strings.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            if name not in values:
                raise ValueError(
                    f"unknown template field {name!r}; choose from {sorted(values)}"
                )
            parts.append(values[name])
    return concat_ws("", *parts)


def concat_in_order(text: Column, order_by: list[str], separator: str) -> Column:
    """Aggregate a group's texts into one string, sorted by ``order_by``.

    The whole group is held in memory, as is the result, so callers must limit its size or aggregate in stages.
    """
    ordered = sort_array(collect_list(struct(*order_by, text.alias("text"))))
    return array_join(ordered["text"], separator)


def json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
