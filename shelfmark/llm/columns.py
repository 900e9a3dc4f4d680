"""Column expressions that the corpus operators share. All are built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)


def named(name: str) -> Column:
    """The column of exactly this name, even if it holds dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """A text column with null read as empty and malformed UTF-8 as the replacement character."""
    return make_valid_utf8(coalesce(named(name), lit("")))


def digest(text: Column) -> Column:
    """128 bits that stand for a text in shuffles."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it inside lambdas."""
    return transform(array(value), body)[0]


def with_struct_fields(rows: DataFrame, results: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any that have the same names.

    A generator unpacks the struct, so it is computed once even if a later filter uses its fields.
    """
    fields = inline(array(results))
    kept = rows.drop(*rows.select(fields).columns).columns
    return rows.select(*map(named, kept), fields)


def pack_rows(rows: DataFrame, **working: Column) -> DataFrame:
    """Put each row into the struct ``row``, so that no working column can clash with its own."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in working.items())
    )


def unpack_rows(packed: DataFrame, *results: str) -> DataFrame:
    """Undo ``pack``, keeping the working columns in ``results``."""
    replaced = {name.lower() for name in results}
    kept = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in kept), *map(named, results)
    )
