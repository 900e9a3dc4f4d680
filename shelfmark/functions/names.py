"""Column expressions for parsing file names. Images are named ``<product id>.<extension>``.

These run on every entry of every scan, so each has a fast path for ASCII names.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    contains,
    isnotnull,
    least,
    left,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rlike,
    substring_index,
    when,
)

from shelfmark.functions import ColumnOrName, as_column


def _build_character_class(predicate: Callable[[str], bool]) -> str:
    """Build a regex class of the characters in Unicode planes 0-1 that satisfy ``predicate``."""

    def format_ranges(candidates: Iterable[int]) -> str:
        code_points = {cp for cp in candidates if predicate(chr(cp))}
        starts = sorted(cp for cp in code_points if cp - 1 not in code_points)
        ends = sorted(cp for cp in code_points if cp + 1 not in code_points)
        return "".join(
            rf"\x{{{start:X}}}-\x{{{end:X}}}" for start, end in zip(starts, ends)
        )

    # Java tests character ranges sequentially; the intersection lets ASCII input skip most of them.
    return rf"[{format_ranges(range(0x80))}[\P{{ASCII}}&&[{format_ranges(range(0x80, 0x20000))}]]]"


# Characters of Unicode numeric type Decimal or Digit.
DIGIT = _build_character_class(str.isdigit)
# Unicode whitespace and the separators U+001C to U+001F.
SPACE = _build_character_class(str.isspace)

# A number with at most this many digits always fits in a bigint.
_MAX_SAFE_DIGITS = 18
_END_OF_STEM = r"(?:\.[^.]*+)?\z"


def _matches(text: ColumnOrName, pattern: str) -> Column:
    return rlike(text, lit(pattern))


def _parse_digits(digits: Column) -> Column:
    """Parse decimal digits as a bigint, returning null on overflow or for digits above U+FFFF."""
    # Unlike the bigint cast, the decimal cast accepts digits from any script. With a narrower
    # decimal, Spark would assume that the second cast cannot overflow to null.
    unicode_fallback = digits.try_cast("decimal(38,0)").try_cast("bigint")
    is_short_ascii = octet_length(digits) <= least(
        F.length(digits), lit(_MAX_SAFE_DIGITS)
    )
    return when(is_short_ascii, digits.try_cast("bigint")).otherwise(unicode_fallback)


def _has_extension_dot(name: ColumnOrName) -> Column:
    """Check for a non-leading dot. The appended slash prevents trailing dots from being trimmed."""
    dot = lit(".")
    return contains(btrim(concat(name, lit("/")), dot), dot)


def file_stem(name: ColumnOrName) -> Column:
    """Strip the extension. Leading dots are not separators, so ``.10`` is returned unchanged."""
    length = F.length(name) - F.length(substring_index(name, ".", -1)) - 1
    return when(_has_extension_dot(name), left(name, length)).otherwise(as_column(name))


def file_extension(name: ColumnOrName) -> Column:
    """Return the raw extension without its dot, or an empty string if there is none."""
    return when(_has_extension_dot(name), substring_index(name, ".", -1)).otherwise("")


def file_type(name: ColumnOrName) -> Column:
    """Return the extension as a report grouping key: lowercase, untrimmed, empty if missing."""
    return lower(file_extension(name))


def empty_as_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null, which is how the catalogs store a missing extension."""
    return nullif(text, lit(""))


def normalized_extension(name: ColumnOrName) -> Column:
    """Return the extension in mirror catalog format: lowercase, untrimmed, null if empty."""
    return empty_as_null(file_type(name))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` only strips spaces."""
    return regexp_replace(text, rf"\A{SPACE}++|{SPACE}++\z", "")


def is_digits(text: ColumnOrName) -> Column:
    """Check whether the text is one or more digits, including Arabic-Indic, superscript, etc."""
    return _matches(text, rf"\A{DIGIT}++\z")


def has_numeric_stem(name: ColumnOrName, *, trimmed: bool = False) -> Column:
    """Check whether the stem is all digits, ignoring surrounding whitespace if ``trimmed``."""
    padding = f"{SPACE}*+" if trimmed else ""
    return _matches(name, rf"\A{padding}{DIGIT}++{padding}{_END_OF_STEM}")


def parse_product_id(text: ColumnOrName) -> Column:
    """Parse Unicode decimal digits as a product id; return null for other text or on overflow."""
    return when(_matches(text, r"\A\p{Nd}++\z"), _parse_digits(as_column(text)))


def is_product_name(name: ColumnOrName) -> Column:
    """Check whether ``parse_product_id`` accepts the untrimmed stem."""
    is_short_ascii = _matches(name, rf"\A[0-9]{{1,{_MAX_SAFE_DIGITS}}}+{_END_OF_STEM}")
    is_numeric = _matches(name, rf"\A\p{{Nd}}++{_END_OF_STEM}")
    return (
        when(is_short_ascii, True)
        .when(is_numeric, isnotnull(product_id_from_name(name)))
        .otherwise(False)
    )


def product_id_from_name(name: ColumnOrName) -> Column:
    """Extract the product id without validation. The name must satisfy ``is_product_name``."""
    return _parse_digits(substring_index(name, ".", 1))


def leading_product_id(name: ColumnOrName) -> Column:
    """Extract a product id from a name's leading ASCII digits, as in ``0123 (1).JPG``."""
    return parse_product_id(regexp_extract(name, r"\A[0-9]+", 0))


def name_shape(text: ColumnOrName) -> Column:
    """Replace each word with ``a`` and each ASCII number with ``9``: ``IMG_0042`` -> ``a_9``."""
    return regexp_replace(regexp_replace(text, r"[\p{L}\p{M}]+", "a"), "[0-9]+", "9")
