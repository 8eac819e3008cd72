"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much content."""

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macroframe.llm.batches import apply_kernel, to_list_array
from macroframe.llm.expressions import sanitize_text
from macroframe.llm.words import Words, mix64

REPEAT_WINDOW = 5
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

# Punctuation that ends a sentence or introduces the next line in Latin, CJK, Arabic, Indic and Ethiopic scripts.
_TERMINAL_PUNCTUATION = ".!?:;…。！？：؟۔।።"
_CLOSING_PUNCTUATION = "\"'”’»)]」』"

# Navigation and boilerplate phrases. A menu entry must match the whole line; a notice may match part of a short line.
_MENU_ENTRIES = (
    "home|menu|search|next|previous|next page|previous page|back to top|skip to (main )?content|read more|learn more|"
    "log ?in|log ?out|sign (in|up|out)|register|share( this)?|print|contact( us)?|about us|sitemap|"
    "startseite|anmelden|weiterlesen|impressum|accueil|lire la suite|se connecter|inicio|leer más|iniciar sesión"
)
_NOTICES = (
    "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados|"
    "(uses?|accept|use of) (all )?cookies|cookie (policy|settings)|verwendet cookies|utilise des cookies|"
    "utiliza cookies|privacy policy|terms of (use|service)|(enable|requires) javascript|javascript is (dis|en)abled|"
    "subscribe to our|follow us on|click here|lorem ipsum|^powered by |^©"
)
MAX_NOTICE_CHARS = 300


class Lines:
    """The lines of a batch of texts, with the metrics shared by the rules. Each array has one entry per line."""

    def __init__(self, texts: pa.Array):
        lines_per_text = pc.split_pattern(texts, "\n")
        self.raw = lines_per_text.flatten()
        self.owner = lines_per_text.value_parent_indices().to_numpy().astype(np.int64)
        self.text = pc.ascii_trim_whitespace(self.raw)
        self._encoded = self.raw.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        self.chars = pc.utf8_length(self.raw).to_numpy() - self.count(SPACES)

        line_codes = self.raw.dictionary_encode().indices.to_numpy()
        self.is_repeat = self.chars > 0
        self.is_repeat[
            np.unique(self.owner * len(line_codes) + line_codes, return_index=True)[1]
        ] = False

    def count(self, characters: bytes) -> np.ndarray:
        """Count the occurrences of the given ASCII characters in each line."""
        return np.fromiter(
            (
                len(line) - len(line.translate(None, characters))
                for line in self._encoded
            ),
            np.int64,
        )

    def match(self, pattern: str) -> np.ndarray:
        """Return a mask of the trimmed lines that contain a match for an RE2 pattern."""
        return pc.match_substring_regex(self.text, pattern).to_numpy(
            zero_copy_only=False
        )


LineRule = Callable[[Lines], np.ndarray]


def lacks_punctuation(lines: Lines) -> np.ndarray:
    """Flag lines that do not end in terminal punctuation and have under half their text in complete sentences."""
    last_char = pc.utf8_slice_codeunits(
        pc.utf8_rtrim(lines.text, _CLOSING_PUNCTUATION), -1
    )
    failed = ~pc.is_in(
        last_char, pa.array(list(_TERMINAL_PUNCTUATION), last_char.type)
    ).to_numpy(zero_copy_only=False)
    unterminated = lines.text.filter(failed).to_pylist()
    failed[failed] = [
        2 * max(map(line.rfind, _TERMINAL_PUNCTUATION)) < len(line)
        for line in unterminated
    ]
    return failed


def is_navigation(lines: Lines) -> np.ndarray:
    """Flag lines that are a menu entry, or a delimited row of three or more short entries."""
    entry = r"[^\s|>»·•]+( [^\s|>»·•]+){0,3}"
    row_pattern = rf"^{entry}( [|>»·•] {entry}){{2,}}( [|>»·•])?$"
    return lines.match(row_pattern) | lines.match(
        rf"(?i)^[^\pL\pN]*({_MENU_ENTRIES})[^\pL\pN]*$"
    )


def is_boilerplate(lines: Lines) -> np.ndarray:
    """Flag short legal or technical notices, and duplicates of an earlier line with three or more words."""
    is_notice = (lines.chars <= MAX_NOTICE_CHARS) & lines.match(f"(?i){_NOTICES}")
    return is_notice | (lines.is_repeat & lines.match(r"^\S+\s+\S+\s+\S"))


def is_symbol_heavy(lines: Lines) -> np.ndarray:
    """Flag lines with at least three symbols that make up over 10% of the non-whitespace characters."""
    symbol_counts = lines.count(SYMBOLS)
    return (symbol_counts >= 3) & (10 * symbol_counts > lines.chars)


def is_shouting(lines: Lines) -> np.ndarray:
    """Flag lines that contain ``!!`` and uppercase letters but no lowercase letters."""
    return ~lines.match(r"\p{Ll}") & lines.match(r"\p{Lu}") & lines.match("!!")


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "symbols": is_symbol_heavy,
    "shouting": is_shouting,
    "punctuation": lacks_punctuation,
}


def clean_lines(
    docs: DataFrame,
    text: str = "text",
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.4,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Remove lines that fail a rule and flag the documents that meet the quality thresholds. Adds:

    * ``clean_text``: the remaining lines, unchanged and including blank lines;
    * ``removed_lines``: a count per rule, with each line attributed to the first rule it fails;
    * ``lost_share``: the fraction of non-whitespace characters removed (0 if there are none);
    * metrics of the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
      ``n_repeat_words`` (the number of words covered by 5-grams that occur more than once);
    * ``base_failed``: true if the original text is too short (including null or empty) or too repetitive;
    * ``kept``: true if ``base_failed`` is false and ``lost_share`` is at most ``max_lost_share``.

    A text exactly at a threshold passes. Duplicate rows and other columns follow the package conventions.
    """
    count_fields = ", ".join(f"`{name}`: bigint" for name in rules)
    result_schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        f"clean_text string, removed_lines struct<{count_fields}>, lost_share double"
    )
    metrics_df = apply_kernel(
        docs,
        sanitize_text(text),
        partial(_clean_and_measure, rules=rules),
        result_schema,
    )
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return metrics_df.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("lost_share") <= max_lost_share)}
    )


def _clean_and_measure(
    texts: pa.Array, rules: Mapping[str, LineRule]
) -> dict[str, object]:
    lines, words = Lines(texts), Words.of(texts)

    def sum_by_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(lines.owner, values, len(texts)).astype(np.int64)

    keep = np.ones(len(lines.raw), bool)
    removed_counts = []
    for rule in rules.values():
        failed = keep & (lines.chars > 0) & rule(lines)
        removed_counts.append(sum_by_doc(failed))
        keep &= ~failed

    word_chars = sum_by_doc(lines.chars)
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": sum_by_doc(lines.count(SYMBOLS)),
        "n_dup_lines": sum_by_doc(lines.is_repeat),
        "n_repeat_words": _count_repeated_words(words),
        "clean_text": pc.binary_join(
            to_list_array(lines.raw.filter(keep).cast(pa.string()), sum_by_doc(keep)),
            "\n",
        ),
        "removed_lines": pa.StructArray.from_arrays(removed_counts, list(rules)),
        "lost_share": sum_by_doc(lines.chars * ~keep) / np.maximum(word_chars, 1),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    ngram_hashes = (words.grams(REPEAT_WINDOW) ^ mix64(words.owner.astype(np.uint64)))[
        starts
    ]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    duplicate_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[duplicate_starts + offset] = True
    return np.bincount(words.owner[covered], minlength=len(words.counts))
