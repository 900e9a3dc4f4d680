"""Line-level quality filters: remove non-prose lines, then assess documents by the share removed."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    lit,
    lower,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
)

from shelfmark.llm.columns import with_struct_fields, let, sanitize_text
from shelfmark.llm.workers import map_text_batches, prepare_workers
from shelfmark.schemas import BIGINT, schema

# Rules in evaluation order. A line is counted under the first rule it fails.
LINE_RULES = ("boilerplate", "navigation", "punctuation")

SYMBOLS = "#*$%&|<>"
# Lowercase regex patterns for legal, consent and placeholder notices.
BOILERPLATE_NOTICES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "©",
    r"copyright (\(c\)|\d{4})",
    "(licensed|released) under",
    "privacy policy",
    "cookie policy",
    "uses? cookies",
    "terms of (use|service)",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
)
# Lowercase regex patterns for link and button labels that make up a whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "(next|previous)( page| post)?",
    "back to top",
    "read more",
    "skip to( main)? content",
    "(log|sign) ?(in|out|up)",
    "(about|contact) us",
    "share( this)?",
)

_SPACE = r"\x20\x09-\x0D"
_SEPARATOR = rf"[|»›•·>/](?<![^{_SPACE}].)(?![^{_SPACE}])"
_SENTENCE_END = rf"""[.!?…।؟]["'”’»)\]]*+(?![^{_SPACE}])|[。！？]"""
_NOISE = f"[{SYMBOLS}!?](?<![^!?][!?])"

_STATISTICS_SCHEMA = schema(
    n_words=BIGINT,
    word_chars=BIGINT,
    n_symbols=BIGINT,
    n_dup_lines=BIGINT,
    n_repeat_words=BIGINT,
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    max_notice_chars: int = 200
    max_chars_per_menu_item: int = 40
    max_noise_share: float = 0.1
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeated_percent: int = 50


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule that a line fails, or null. Whitespace-only lines pass all rules.

    * ``boilerplate``: a short line containing one of the ``BOILERPLATE_NOTICES``.
    * ``navigation``: one of the ``NAVIGATION_LABELS``, or short items between separators.
    * ``punctuation``: no sentence-ending punctuation, or too many symbols and repeated marks.
    """
    length = F.length(line)
    is_short = length <= rules.max_notice_chars
    label_pattern = rf"\A\W*+({'|'.join(NAVIGATION_LABELS)})\W*+\z"
    is_menu = let(
        regexp_count(line, lit(_SEPARATOR)),
        lambda num_separators: (num_separators >= 2)
        & (length / (num_separators + 1) <= rules.max_chars_per_menu_item),
    )
    is_noisy = regexp_count(line, lit(_NOISE)) > length * rules.max_noise_share
    return (
        when(~line.rlike(f"[^{_SPACE}]"), lit(None))
        .when(
            is_short & lower(line).rlike("|".join(BOILERPLATE_NOTICES)), "boilerplate"
        )
        .when(is_short & lower(line).rlike(label_pattern) | is_menu, "navigation")
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Clean each text line by line and flag whether to keep it, without a shuffle.

    Adds ``clean_text``, counts of removed lines per rule (``n_boilerplate``, ``n_navigation``,
    ``n_punctuation``) and ``lost_share``, the fraction of characters removed, excluding newlines.
    Also adds statistics for the uncleaned text (see ``text_statistics``) and ``base_failed``, which
    flags texts with too few words or too much repetition. ``kept`` is true unless ``base_failed``
    is set or ``lost_share`` is too high; values exactly at a threshold pass. A null or empty text
    has all-zero statistics and is rejected, and long texts are evaluated in full.

    Duplicate rows get identical results, empty input produces empty output, and other columns are
    preserved unless an output column has the same name.
    """
    prepare_workers(documents.sparkSession)
    text_col = sanitize_text(text)
    stats = map_text_batches(
        lambda texts: list(map(text_statistics, texts)), _STATISTICS_SCHEMA, text_col
    )
    rows = with_struct_fields(
        with_struct_fields(documents, stats), _clean_text(text_col, rules)
    )

    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    should_keep = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    return rows.withColumns({"base_failed": base_failed, "kept": should_keep})


def _clean_text(text: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column) -> Column:
        return struct(line.alias("line"), first_failed_rule(line, rules).alias("rule"))

    def count_chars(lines: Column) -> Column:
        return aggregate(
            lines, lit(0), lambda total, entry: total + F.length(entry.line)
        )

    def summarize(lines: Column) -> Column:
        def filter_by_rule(rule: str | None) -> Column:
            return F.filter(lines, lambda entry: entry.rule.eqNullSafe(rule))

        removed_chars = count_chars(
            F.filter(lines, lambda entry: entry.rule.isNotNull())
        )
        return struct(
            *(
                size(filter_by_rule(rule)).cast("bigint").alias(f"n_{rule}")
                for rule in LINE_RULES
            ),
            when(removed_chars > 0, removed_chars / count_chars(lines))
            .otherwise(0.0)
            .alias("lost_share"),
            array_join(filter_by_rule(None).line, "\n").alias("clean_text"),
        )

    return let(transform(split(text, "\n"), classify_line), summarize)


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Compute quality statistics for a text, splitting words on ASCII whitespace.

    Returns the counts of words, characters in words, ``SYMBOLS`` characters, non-blank lines that
    duplicate an earlier line, and words covered by a repeated word trigram.
    """
    encoded = text.encode()
    words = encoded.split()
    num_spaces = len(encoded) - sum(map(len, words))
    lines = [line for line in encoded.split(b"\n") if line.strip()]

    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = set()
    if len(counts) < len(trigrams):
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        repeated_positions = {start + offset for start in starts for offset in range(3)}

    num_symbols = len(encoded) - len(encoded.translate(None, SYMBOLS.encode()))
    return (
        len(words),
        len(text) - num_spaces,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
