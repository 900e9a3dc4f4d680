"""Tests comparing the file name expressions with a Python reference implementation."""

import itertools
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, when

from shelfmark.functions import names
from shelfmark.schemas import TEXT, schema
from shelfmark.sources.scratch import create_local_df
from tests.odd_tables import INVALID_STEMS, VALID_STEMS, SUFFIXES


def parse_name_in_python(name):
    stem, suffix = os.path.splitext(name)
    is_valid_id = stem.isdecimal() and max(stem) <= "\uffff" and int(stem) < 2**63
    product_id = int(stem) if is_valid_id else None
    return {
        "name": name,
        "stem": stem,
        "extension": suffix[1:],
        "normalized": suffix[1:].lower() or None,
        "trimmed": stem.strip(),
        "is_digits": stem.isdigit(),
        "numeric": stem.isdigit(),
        "numeric_if_trimmed": stem.strip().isdigit(),
        "key": product_id,
        "is_product": is_valid_id,
        "product": product_id,
    }


def assert_matches_python_parser(spark, samples):
    stem = names.file_stem("name")
    is_product = names.is_product_name("name")
    names_df = create_local_df(spark, zip(samples), schema(name=TEXT)).repartition(4)
    parsed_df = names_df.withColumns(
        {
            "stem": stem,
            "extension": names.file_extension("name"),
            "normalized": names.normalized_extension("name"),
            "trimmed": names.strip_whitespace(stem),
            "is_digits": names.is_digits(stem),
            "numeric": names.has_numeric_stem("name"),
            "numeric_if_trimmed": names.has_numeric_stem("name", trimmed=True),
            "key": names.parse_product_id(stem),
            "is_product": is_product,
            "product": when(is_product, names.product_id_from_name("name")),
        }
    )
    rows = parsed_df.toArrow().to_pylist()
    assert len(rows) == len(samples)
    for row in rows:
        assert row == parse_name_in_python(row["name"])


def test_all_short_names(spark):
    names_by_length = (
        itertools.product(".7a \n", repeat=length) for length in range(7)
    )
    assert_matches_python_parser(
        spark, ["".join(name) for name in itertools.chain(*names_by_length)]
    )


def test_single_character_stems(spark):
    code_points = [*range(ord("/")), *range(ord("0"), 0xD800), *range(0xE000, 0x20000)]
    assert_matches_python_parser(
        spark, [f"{chr(code_point)}.jpg" for code_point in code_points]
    )


def test_edge_case_names(spark):
    stems = [
        *VALID_STEMS,
        *INVALID_STEMS,
        "9" * 18,
        "9" * 19,
        "9" * 39,
        "٠" * 200 + "٧",
        "1_000",
    ]
    suffixes = [*SUFFIXES, ".İ", ".ΟΔΟΣ", ".jpg\n"]
    assert_matches_python_parser(
        spark, [stem + suffix for stem in stems for suffix in suffixes]
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("0019..٣²𝟗 \xa0\x85-+eÉ商", max_size=24), min_size=30, max_size=60)
)
def test_random_names(spark, samples):
    assert_matches_python_parser(spark, samples)


@pytest.mark.parametrize(
    ("text", "shape"),
    [("IMG_0042", "a_9"), ("12 - Co\u0301pia", "9 - a"), ("商品7²", "a9²"), ("", "")],
)
def test_name_shape(spark, text, shape):
    assert spark.range(1).select(names.name_shape(lit(text))).first()[0] == shape
