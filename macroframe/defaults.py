"""Default values for parameters shared across jobs."""

from datetime import date, datetime, timezone

# Default as-of date and time for jobs called from Python, fixed so that reruns are reproducible.
# The CLI, download folder loads and live streams use the system clock instead.
TODAY = date(2023, 8, 2)
NOW = datetime(2023, 8, 2, 12)

# Start date of the daily tables.
LOAD_START = date(2000, 12, 31)

# Chat history expires after this many seconds without a message.
HISTORY_TTL_SECONDS = 600

# Question embedding size, number of similar examples retrieved per question, and the maximum
# squared distance at which an example still matches a question.
QUESTION_DIMENSIONS = 32
EXAMPLES_PER_QUESTION = 4
MAX_ROUTING_DISTANCE = 1.0

# Maximum number of query result rows shown to a user or a model.
MAX_RESULT_ROWS = 10


def run_time() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def run_date() -> date:
    return run_time().date()
