"""Deterministic language model stubs, used by default in jobs that take a ``model``.

They let a job run end to end for cluster sizing or deployment testing, with no model service or API
cost. Their responses are rule-based; pass a real model for meaningful answers.
"""

import hashlib
import re

SHORT_PROMPT_LIMIT = 500

LAST_YEAR = "obs_date >= add_months(trunc(:today, 'year'), -12) AND obs_date < trunc(:today, 'year')"

# Maps keyword patterns to canned queries. The first match wins.
QUERIES_BY_KEYWORDS = {
    "qatar": f"SELECT area_id, max(qatngdpmombd) AS peak FROM production_data WHERE {LAST_YEAR} GROUP BY area_id",
    "saudi|kingdom": "SELECT area_id, max_by(saungdpmombd, obs_date) AS latest FROM production_data GROUP BY area_id",
    "participation|workforce|worked": (
        f"SELECT area_id, avg(civpart) AS mean FROM economic_indicators WHERE {LAST_YEAR} GROUP BY area_id"
    ),
    "expansion|upswing|boom|growth": (
        "SELECT DISTINCT area_id, start_date, end_date, datediff(end_date, start_date) AS days "
        "FROM business_cycles WHERE phase = 'Expansion' AND start_date >= '2000-01-01' "
        "ORDER BY days DESC, start_date"
    ),
    "median|midpoint|middle|short": (
        "SELECT area_id, median(dgs1mo) AS dgs1mo, median(dgs3mo) AS dgs3mo, median(dgs6mo) AS dgs6mo, "
        f"median(dgs1) AS dgs1 FROM yield_curve_prices WHERE {LAST_YEAR} GROUP BY area_id"
    ),
    "curve|maturity|tenor|structure|cycle": (
        "SELECT area_id, avg(dgs3mo) AS dgs3mo, avg(dgs2) AS dgs2, avg(dgs10) AS dgs10, avg(dgs30) AS dgs30 "
        "FROM yield_curve_prices JOIN (SELECT area_id, max(start_date) AS since FROM business_cycles "
        "WHERE phase = 'Contraction' GROUP BY area_id) USING (area_id) WHERE obs_date >= since GROUP BY area_id"
    ),
    "recession|contraction|downturn|slump": (
        "SELECT area_id, obs_date, unrate FROM economic_indicators JOIN (SELECT area_id, "
        "max(start_date) AS began, max(end_date) AS ended FROM business_cycles WHERE phase = 'Contraction' "
        "GROUP BY area_id) USING (area_id) WHERE obs_date IN (began, ended) ORDER BY obs_date"
    ),
    "unemployment|jobless": (
        f"SELECT area_id, max(unrate) AS peak FROM economic_indicators WHERE {LAST_YEAR} GROUP BY area_id"
    ),
    "quarter|q1|indicator|claims": (
        "SELECT area_id, obs_date, unrate, payems, icsa, civpart, indpro FROM economic_indicators "
        "WHERE obs_date >= trunc(:today, 'year') AND quarter(obs_date) = 1 ORDER BY obs_date"
    ),
    "ten-year|10-year|10y|long bond": (
        "SELECT area_id, obs_date, dgs10 FROM yield_curve_prices WHERE obs_date >= trunc(:today, 'year') "
        "ORDER BY dgs10 NULLS LAST, obs_date"
    ),
    "two-year|2-year|2y": (
        "SELECT area_id, max_by(dgs2, obs_date) - min_by(dgs2, obs_date) AS change FROM yield_curve_prices "
        "WHERE obs_date >= add_months(:today, -6) AND dgs2 IS NOT NULL GROUP BY area_id"
    ),
    "drilling|industrial|wells": (
        "SELECT area_id, avg(ipn213111s) AS mean FROM production_data WHERE obs_date < trunc(:today, 'month') "
        "AND obs_date >= add_months(trunc(:today, 'month'), -1) GROUP BY area_id"
    ),
}


def digest_model(prompt: str, temperature: float) -> str:
    """Return the prompt's SHA-256 digest, so callers can verify exactly what was sent."""
    return hashlib.sha256(prompt.encode()).hexdigest()


def short_prompt_model(prompt: str, temperature: float) -> str:
    """Call ``digest_model`` with a small context window, so long prompts fail as they would with a real service."""
    if len(prompt) > SHORT_PROMPT_LIMIT:
        raise ValueError(
            f"the prompt has {len(prompt)} characters, more than {SHORT_PROMPT_LIMIT}"
        )
    return digest_model(prompt, temperature)


def keyword_sql_model(prompt: str, temperature: float) -> str:
    """Return the query matching the question's keywords, or echo the query result when prompted for an answer."""
    if prompt.endswith("\nAnswer:"):
        return (
            "The data shows "
            + prompt.removesuffix("\nAnswer:").rpartition("\nResult: ")[2]
        )
    question, _ = _parse_prompt(prompt)
    return _match_query(question) or ""


def scripted_sql_agent(prompt: str, temperature: float) -> str:
    """Simulate an agent that fetches examples and table descriptions, then checks and runs a keyword-matched query."""
    question, observations = _parse_prompt(prompt)
    query = _match_query(question)
    if query is None:
        return "Final Answer: The tables do not cover this question."
    tool_calls = [
        ("similar_examples", question),
        ("describe_tables", ", ".join(re.findall(r"FROM (\w+)", query))),
        ("check_query", query),
        ("run_query", query),
    ]
    if len(observations) < len(tool_calls):
        return "Action: {}\nAction Input: {}".format(*tool_calls[len(observations)])
    return f"Final Answer: The data shows {observations[-1]}"


def scripted_chat_agent(prompt: str, temperature: float) -> str:
    """Simulate an agent that looks up SQL examples for table questions, searches otherwise, and quotes the result."""
    question, observations = _parse_prompt(prompt.removesuffix("Final Answer:"))
    if not observations:
        return f"Action: {'SQL' if _match_query(question) else 'Search'}\nAction Input: {question}"
    return "Final Answer: This may help: " + " - ".join(
        observations[-1].splitlines()[:2]
    )


def _match_query(question: str) -> str | None:
    text = question.lower()
    return next(
        (
            query
            for pattern, query in QUERIES_BY_KEYWORDS.items()
            if re.search(pattern, text)
        ),
        None,
    )


def _parse_prompt(prompt: str) -> tuple[str, list[str]]:
    """Extract the question, collapsed to one line, and the observations that follow it."""
    question, *steps = re.split(r"\n ?Action: ", prompt.rpartition("\nQuestion: ")[2])
    return " ".join(question.split()), [
        step.partition("\nObservation:")[2].strip() for step in steps
    ]
