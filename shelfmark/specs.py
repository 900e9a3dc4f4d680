"""Reference implementations of the exact queries in plain DuckDB SQL.

Each package keeps these statements in its ``sql`` folder, and the tests compare the Spark results
against them. They favour clarity and correctness over performance.
"""

import sys
import unicodedata
from functools import cache
from importlib.resources import files
from string import Template

_STORED_LISTING_SQL = "SELECT * FROM file_listing"
_TOP_LEVEL_NODES_SQL = """
SELECT root, rel_path AS name, true AS is_file FROM disk_nodes WHERE NOT contains(rel_path, '/')
"""


def _read_sql_file(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


@cache
def _build_character_tables() -> dict[str, str]:
    """Build the character lookup tables for the naming rules from the Unicode database."""
    all_chars = [chr(code_point) for code_point in range(sys.maxunicode + 1)]
    decimals = [
        c for c in all_chars[:0x10000] if unicodedata.decimal(c, None) is not None
    ]
    return {
        "digits": "".join(
            c for c in all_chars if unicodedata.digit(c, None) is not None
        ),
        "decimals": "".join(decimals),
        "decimal_values": "".join(str(unicodedata.decimal(c)) for c in decimals),
    }


def with_definitions(query: str, listing_sql: str = _STORED_LISTING_SQL) -> str:
    """Prepend the shared definitions to a query to make it self-contained."""
    classify_template = Template(_read_sql_file("shelfmark", "classify_entries"))
    definitions = Template(_read_sql_file("shelfmark", "definitions")).substitute(
        listed=classify_template.substitute(
            _build_character_tables(), entries=listing_sql
        ),
        snapshots=classify_template.substitute(
            _build_character_tables(), entries="SELECT * FROM snapshot_entries"
        ),
        top_nodes=classify_template.substitute(
            _build_character_tables(), entries=_TOP_LEVEL_NODES_SQL
        ),
    )
    return f"{definitions}\nSELECT * FROM (\n{query}\n)"


def spec_sql(package: str, name: str, listing_sql: str = _STORED_LISTING_SQL) -> str:
    """Return the reference SQL for a subpackage's query, optionally over a custom listing."""
    return with_definitions(_read_sql_file(f"shelfmark.{package}", name), listing_sql)


def list_spec_queries() -> list[tuple[str, str]]:
    """Return the subpackage and name of every query that has reference SQL."""
    return sorted(
        (package.name, spec.name.removesuffix(".sql"))
        for package in files("shelfmark").iterdir()
        if (package / "sql").is_dir()
        for spec in (package / "sql").iterdir()
    )
