"""Finding licence notices with ordered signature rules, in SQL functions alone and without a shuffle."""

from collections.abc import Sequence
from dataclasses import asdict
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from macroframe.functions.arrays import let
from macroframe.llm.expressions import (
    nested_literal,
    find_match_spans,
    prefix_scan,
    temp_column_name,
    sanitize_text,
)
from macroframe.llm.license_signatures import SIGNATURES, Signature

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_SCHEMA = "array<struct<rule:int,label:string,keywords:array<string>,pattern:string,priority:int>>"


def scan_licenses(
    docs: DataFrame, text: str = "text", signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Run on each text the signatures that one of its words calls for, and settle their overlaps. Adds:

    * ``n_words``, and ``detections`` in text order: ``start`` and exclusive ``end`` in words from 0, ``rule`` (the
      signature's index), its ``label`` and ``priority``;
    * ``notices``, the detections that stand. One that lies inside another falls, so "CC BY" is not reported within
      "CC BY-NC". So does one that overlaps one of higher priority. Of those on the same words with the same
      priority, the earliest signature stands;
    * ``licenses``, the notices' sorted labels, and ``score``, their highest priority as a share of 100.

    A null or empty text has no words, no detections and score 0. The package's rules for repeated rows and other
    columns apply.
    """
    lowered = translate(sanitize_text(text), ascii_uppercase, ascii_lowercase)
    words = array_remove(split(lowered, _SEPARATORS), "")

    def examine(words: Column) -> Column:
        def summarize(found: Column) -> Column:
            notices = when(
                size(found) > 1,
                _resolve_overlaps_by_priority(_drop_nested_matches(found)),
            ).otherwise(found)
            return struct(
                size(words).alias("n_words"),
                found.alias("detections"),
                notices.alias("notices"),
            )

        return let(_detect(words, signatures), summarize)

    # As a generator's output, the scan is not copied into each filter or projection that uses it.
    packed = temp_column_name()
    scanned = docs.withColumn(packed, explode(array(let(words, examine))))
    scan = col(packed)
    results = {
        "n_words": scan["n_words"].cast("bigint"),
        "detections": scan["detections"],
        "notices": scan["notices"],
        "licenses": sort_array(array_distinct(scan["notices"]["label"])),
        "score": coalesce(array_max(scan["notices"]["priority"]), lit(0)) / 100,
    }
    return scanned.withColumns(results).drop(packed)


def _detect(words: Column, signatures: Sequence[Signature]) -> Column:
    """All matches of the rules that pass the keyword gate: by start, then the longest and the highest first."""
    whole_words = "(?<![^ ])(?:{})(?![^ ])"
    table = [
        asdict(s) | {"rule": n, "pattern": whole_words.format(s.pattern)}
        for n, s in enumerate(signatures)
    ]
    keywords = nested_literal(
        sorted({keyword for s in signatures for keyword in s.keywords}), "array<string>"
    )

    def spaces(piece: Column) -> Column:
        return octet_length(piece) - octet_length(replace(piece, lit(" ")))

    def run(rule: Column, line: Column) -> Column:
        def detection(match: Column) -> Column:
            about = (rule[name].alias(name) for name in ("rule", "label", "priority"))
            found = struct(
                match["start"].alias("start"), (match["end"] + 1).alias("end"), *about
            )
            return struct(
                match["start"], -match["end"], -rule["priority"], found.alias("found")
            )

        return transform(find_match_spans(line, rule["pattern"], spaces), detection)

    def run_gated(present: Column) -> Column:
        gated = F.filter(
            nested_literal(table, _RULES_SCHEMA),
            lambda rule: arrays_overlap(rule["keywords"], present),
        )
        found = let(
            array_join(words, " "),
            lambda line: flatten(transform(gated, lambda rule: run(rule, line))),
        )
        return when(size(present) > 0, sort_array(found)["found"]).otherwise(array())

    return let(array_intersect(words, keywords), run_gated)


def _drop_nested_matches(found: Column) -> Column:
    """In their order, a detection lies inside another exactly if an earlier one reaches as far."""

    def uncovered(reach: Column) -> Column:
        return F.filter(
            found, lambda each, i: each["end"] > coalesce(get(reach, i - 1), lit(0))
        )

    return let(prefix_scan(found["end"], greatest), uncovered)


def _resolve_overlaps_by_priority(outermost: Column) -> Column:
    """Starts and ends now both rise, so a detection of n words can overlap only its n neighbours on either side."""

    def settle(found: Column) -> Column:
        def stands(each: Column, i: Column) -> Column:
            length = each["end"] - each["start"]

            def beats(rival: Column) -> Column:
                overlaps = (rival["start"] < each["end"]) & (
                    each["start"] < rival["end"]
                )
                return overlaps & (rival["priority"] > each["priority"])

            return ~exists(
                F.slice(found, greatest(i - length, lit(0)) + 1, 2 * length + 1), beats
            )

        return F.filter(found, stands)

    return let(outermost, settle)
