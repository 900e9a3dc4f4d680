"""Generators for small synthetic versions of the standard tables, filled with edge cases.

Values are sampled from short lists so that ties, duplicates, nulls and name collisions are common.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from shelfmark.schemas import TABLES
from tests.support import write_table

# Synthetic filename stems that are deliberately malformed.
PADDED_STEMS = [" 3", "4\t", "\x1f5\u2003", "77\n"]
UNPARSABLE_DIGIT_STEMS = ["²", "𝟗", "9223372036854775808"]
MALFORMED_NUMBER_STEMS = [
    "6\u200b",
    "-1",
    "+2",
    "1e1",
    "½",
    ".7",
    "..8",
    "8.tar",
    "",
    " ",
]
TEXT_STEMS = [
    "0123 (1)",
    "123_front",
    "2 - Cópia",
    "Thumbs",
    "99999999999999999999 old",
]
INVALID_STEMS = (
    PADDED_STEMS + UNPARSABLE_DIGIT_STEMS + MALFORMED_NUMBER_STEMS + TEXT_STEMS
)
VALID_STEMS = [
    *map(str, range(12)),
    "00",
    "007",
    "١٠",
    "１1",
    "0" * 60 + "5",
    "9223372036854775807",
]
SUFFIXES = [".jpg", ".jpg", ".JPG", ".png", "", ".", ".jpg ", ". ", ".CÓPIA"]
ROOTS = ["/a", "/a ", "/a/B", "/a/B/c [50%]", "/～", "/\U0001f4e6"]
EXTENSIONS = ["jpg", "jpg", "JPG", "png", "jpg ", " ", "", "cópia", None]
TIMES = [
    None,
    datetime(1913, 5, 1, 2, 0, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2018, 2, 18, 2, 30),
    datetime(2018, 11, 3, 23),
    datetime(2024, 2, 10, 12),
    datetime(2024, 2, 10, 12, 0, 0, 1),
    datetime(2024, 3, 10, 2, 30, 0, 250_000),
    datetime(2024, 3, 10, 11, 30),
    datetime(2024, 3, 10, 13, 45, 0, 900_000),
    datetime(2037, 6, 30),
]
PRODUCT_IDS = [*range(-1, 15), 77, 123, 2**63 - 1]

Tables = dict[str, list[tuple]]


def _random_entry(rng: Random, stems: list[str]) -> tuple:
    name = rng.choice(stems) + rng.choice(SUFFIXES)
    return rng.choice(ROOTS), name, rng.random() < 0.9, rng.choice(TIMES)


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.sample(rows, len(rows) // 5)
    return rng.sample(all_rows, len(all_rows))


def _random_catalog(rng: Random, product_ids: list[int | None]) -> list[tuple]:
    timestamps = [ts and ts.replace(microsecond=0) for ts in TIMES]
    return [
        (product_id, rng.choice(EXTENSIONS), rng.choice(timestamps))
        for product_id in product_ids
    ]


def _mutate_listing(rng: Random, listing: list[tuple], stems: list[str]) -> list[tuple]:
    """Return the next file share listing, with some files renamed, modified, replaced or added."""
    next_listing = [_random_entry(rng, stems)]
    for root, name, is_file, mtime in listing:
        replacement = _random_entry(rng, stems)
        roll = rng.random()
        if roll < 0.15:
            name = replacement[1]
        elif roll < 0.25:
            mtime = replacement[3]
        next_listing.append(
            replacement if roll > 0.95 else (root, name, is_file, mtime)
        )
    return next_listing


def _random_snapshots(
    rng: Random, stems: list[str], count: int
) -> tuple[list[tuple], list[tuple]]:
    """Generate markers and entries, with late, empty, partial, unmarked and redelivered snapshots."""
    listing = [_random_entry(rng, stems) for _ in range(30)]
    markers, entries = [], []
    snapshot_id = rng.choice([-4, 2**31 - 6])
    for index in range(count):
        snapshot_id += rng.choice([1, 1, 3])
        taken_at = datetime(2024, 3, 10, 8) + timedelta(
            minutes=30 * index, microseconds=index % 2
        )
        finished_at = taken_at + timedelta(minutes=rng.choice([0, 0, 0, 30, 60, 90]))
        if rng.random() < 0.9:
            markers.append((snapshot_id, taken_at, f"pass-{snapshot_id}", finished_at))
        listing = _mutate_listing(rng, listing, stems)
        missing_roots = rng.sample(ROOTS, rng.choice([0, 0, 0, 0, 1, 1, 3, len(ROOTS)]))
        scanned = [entry for entry in listing if entry[0] not in missing_roots]
        rescanned = [(*entry[:3], rng.choice(TIMES)) for entry in scanned[::15]]
        entries += [(snapshot_id, *entry) for entry in scanned + rescanned]
    return _with_duplicates(rng, markers), _with_duplicates(rng, entries)


def make_dirty_tables(
    seed: int, stems: list[str] = VALID_STEMS + INVALID_STEMS, passes: int = 32
) -> Tables:
    """Generate random edge-case rows for every standard table."""
    rng = Random(seed)
    listing = _with_duplicates(
        rng, [_random_entry(rng, stems) for _ in range(rng.randint(60, 200))]
    )
    markers, entries = _random_snapshots(rng, stems, passes)
    nullable_bools = [True, False, None]
    return {
        "file_listing": listing
        + [(*entry[:3], rng.choice(TIMES)) for entry in listing[:20]],
        "image_catalog": _with_duplicates(
            rng, _random_catalog(rng, _sample_product_ids(rng, 30))
        ),
        "staged_images": _random_catalog(rng, rng.sample(PRODUCT_IDS, 12)),
        "seen_catalog": _with_duplicates(
            rng, _random_catalog(rng, _sample_product_ids(rng, 70))
        ),
        "snapshot_markers": markers,
        "snapshot_entries": entries,
        "product_master": [
            (
                product_id,
                rng.choice(["Food", "food ", "", None]),
                rng.choice([True, *nullable_bools]),
            )
            for product_id in rng.sample(PRODUCT_IDS, 14)
        ],
        "cleanup_reviews": [
            (
                review_id,
                root,
                name,
                datetime(2023, rng.choice([6, 12]), 1),
                rng.choice(nullable_bools),
            )
            for review_id, (root, name, *_) in enumerate(rng.choices(listing, k=120))
        ],
        "disk_nodes": [
            node for root in "abcdefgh" for node in _random_symlink_nodes(rng, root)
        ],
    }


def _random_symlink_nodes(rng: Random, root: str) -> list[tuple]:
    """Generate a directory with symlink chains and cycles over valid, misnamed and nested files."""
    paths = [
        f"{product_id}.{ext}" for product_id in rng.sample(range(25), 5) for ext in "ab"
    ]
    paths += ["junk", "old 1.a", " 2.a", "sub/junk", "sub/3.a"]
    nodes = [(root, "sub", "dir", None, None, datetime(2024, 1, 1))]
    for path in paths:
        kind = rng.choice(["file", "link", "link"])
        target = rng.choice([*paths, "sub", "gone", None]) if kind == "link" else None
        nodes.append(
            (root, path, kind, target, None, datetime(2024, 1, rng.randint(1, 3)))
        )
    return nodes


def _sample_product_ids(rng: Random, count: int) -> list[int | None]:
    return rng.choices([*PRODUCT_IDS, None], k=count)


def make_outage_tables(seed: int) -> Tables:
    """Generate populated catalogs, an empty staging table and listings with no valid files."""
    return {**make_dirty_tables(seed, INVALID_STEMS), "staged_images": []}


def write_tables(output_dir: Path, tables: Tables) -> Path:
    """Write every standard table as Parquet; any missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        write_table(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return output_dir
