"""Cluster rejected file names into families produced by the same tool or naming convention.

Uses frequent-pattern clustering, as in log template mining (Vaarandi, 2003). Names with the same
*layout* of numbers, words and punctuation are compared word by word. A word that occurs at the
same position in a large enough fraction of their files is a fixed part of the template, like
``img`` in ``IMG_0042.jpg``; other words are variable. A family is a layout plus its fixed words.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    count,
    expr,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from shelfmark.functions.names import SPACE
from shelfmark.operators.inventory import get_rejected_files
from shelfmark.operators.skew import adaptive_lookup
from shelfmark.schemas import LISTING
from shelfmark.sources.published import publish
from shelfmark.sources.scratch import materialize
from shelfmark.sources.tables import Source, read_table

_LETTER = r"[\p{L}\p{M}]"
_HEX_CODE = rf"(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{{8,}}+(?!{_LETTER})"
_WORD_PLACEHOLDER = "<word>"

# Token types in a lowercased name, in order of matching precedence. Any other character is
# a literal token.
_TOKEN_PATTERNS = {
    ".<picture>": rf"\.(?:avif|bmp|gif|heic|jfif|jpe?g|png|psd|svg|tiff?|webp)(?!{_LETTER})",
    "<code>": _HEX_CODE,
    "<number>": r"\p{N}+",
    _WORD_PLACEHOLDER: rf"{_LETTER}++(?: (?!{_HEX_CODE}){_LETTER}++)*+",
    " ": f"{SPACE}+",
}


def _classify_token(token: Column) -> Column:
    matches = [
        when(token.rlike(rf"\A{pattern}\z"), kind)
        for kind, pattern in _TOKEN_PATTERNS.items()
    ]
    return coalesce(*matches, token)


def _part_to_regex(part: Column) -> Column:
    """Convert one part of a family template to a regex, with a capture group for numbers."""
    patterns = {**_TOKEN_PATTERNS, "<number>": f"({_TOKEN_PATTERNS['<number>']})"}
    matches = [when(part == kind, pattern) for kind, pattern in patterns.items()]
    return coalesce(*matches, regexp_replace(part, r"\p{Punct}", r"\\$0"))


def _find_fixed_words(tokenized_names: DataFrame, min_support: float) -> DataFrame:
    """Return each layout's ``fixed`` words and positions, at most ``1 / min_support`` per position."""
    words = tokenized_names.selectExpr(
        "layout", "files", "kinds", "posexplode(tokens) AS (place, word)"
    ).filter(f"kinds[place] = '{_WORD_PLACEHOLDER}'")
    word_counts = words.groupBy("layout", "place", "word").agg(
        F.sum("files").alias("files")
    )
    layout_counts = tokenized_names.groupBy("layout").agg(
        F.sum("files").alias("layout_files")
    )
    return (
        adaptive_lookup(
            word_counts.filter("files > 1"), layout_counts, ["layout"], "inner"
        )
        .filter(f"files >= layout_files * {min_support}")
        .groupBy("layout")
        .agg(expr("collect_list(struct(place, word)) AS fixed"))
    )


def name_families(listing: DataFrame, min_support: float = 0.15) -> DataFrame:
    """Return each distinct rejected ``name`` with its ``files`` count, ``family`` and ``pattern``.

    A family is a template such as ``prod_<number>.<picture>``. Its pattern is a regex that matches
    all of its lowercased names and captures their numbers, for use in a rename rule.
    """
    token_regex = "(?s)" + "|".join([*_TOKEN_PATTERNS.values(), "."])
    tokenized_names = materialize(
        get_rejected_files(listing)
        .groupBy("name")
        .agg(count("*").alias("files"))
        .withColumn("tokens", regexp_extract_all(lower("name"), lit(token_regex), 0))
        .withColumn("kinds", transform("tokens", _classify_token))
        .withColumn("layout", array_join("kinds", ""))
    )
    is_fixed = "array_contains(fixed, named_struct('place', place, 'word', word))"
    parts_sql = (
        f"transform(tokens, (word, place) -> if({is_fixed}, word, kinds[place]))"
    )
    pattern = array_join(transform("parts", _part_to_regex), "")
    return (
        adaptive_lookup(
            tokenized_names,
            _find_fixed_words(tokenized_names, min_support),
            ["layout"],
            "left",
        )
        .withColumn("parts", expr(parts_sql))
        .select(
            "name",
            "files",
            array_join("parts", "").alias("family"),
            format_string(r"\A%s\z", pattern).alias("pattern"),
        )
    )


def run_name_families(spark: SparkSession, listing: Source, target: str) -> DataFrame:
    """Publish each rejected name with its family as ``members``, and a summary as ``families``."""
    members = publish(
        name_families(read_table(spark, listing, LISTING)), f"{target}/members"
    )
    summary = members.groupBy("family", "pattern").agg(
        expr("count(*) AS names"),
        expr("sum(files) AS files"),
        expr("min(name) AS example"),
    )
    publish(summary, f"{target}/families")
    return members
