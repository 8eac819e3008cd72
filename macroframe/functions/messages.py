"""JSON serialization and transcript formatting for chat messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    to_json,
    when,
    xxhash64,
)

from macroframe.functions.arrays import let

# Message types stored in chat memory, mapped to their transcript prefixes.
ROLE_PREFIXES = {"human": "Human: ", "ai": "AI: ", "system": "System: "}

# ``content`` is read as a variant because a string field would also accept numbers and objects.
PAYLOAD_SCHEMA = "struct<type: string, data: struct<content: variant>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_payload(payload: Column) -> Column:
    """Parse a payload into a ``(role, content)`` struct, or null if it is not exactly one complete JSON object.

    ``content`` is null unless it is a JSON string.
    """
    # The JSON parser ignores trailing content after the first value. To detect it, parse the payload as the
    # first element of an array and accept it only if the second element is the sentinel appended here.
    sentinel = xxhash64(payload).cast("string")
    wrapped_json = concat(lit("["), payload, lit(', {"type": "'), sentinel, lit('"}]'))

    def extract_message(elements: Column) -> Column:
        message = get(elements, 0)
        content = message["data"]["content"]
        text = when(schema_of_variant(content) == "STRING", content.cast("string"))
        is_valid = message.isNotNull() & (get(elements, 1)["type"] == sentinel)
        return when(
            is_valid, struct(message["type"].alias("role"), text.alias("content"))
        )

    return let(
        from_json(wrapped_json, f"array<{PAYLOAD_SCHEMA}>", STRICT_JSON),
        extract_message,
    )


def encode_payload(role: Column, content: Column) -> Column:
    """Serialize a message to a JSON payload. Inverse of ``decode_payload``."""
    return to_json(
        struct(role.alias("type"), struct(content.alias("content")).alias("data"))
    )


def format_transcript_line(role: Column, content: Column) -> Column:
    """Format a message with its role prefix for the chat history passed to a model."""
    role_prefix = coalesce(
        *(when(role == name, prefix) for name, prefix in ROLE_PREFIXES.items())
    )
    return concat(role_prefix, content)
