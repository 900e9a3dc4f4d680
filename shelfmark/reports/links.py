"""Reports on non-regular files: entries skipped by a scan and symlinks broken by a cleanup."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from shelfmark.functions import names
from shelfmark.operators.cleanup import is_removable
from shelfmark.operators.inventory import get_products_with_images, get_valid_files
from shelfmark.operators.ranking import newest_first
from shelfmark.operators.skew import lookup
from shelfmark.sources.scratch import materialize


def skipped_entries(listing: DataFrame) -> DataFrame:
    """Return the entries skipped as ``folder`` or ``unreachable``, with the affected products.

    ``product_id`` is parsed from the entry name as if it were a file. ``has_picture`` indicates
    whether that product still has a valid file.
    """
    skipped = listing.filter("NOT is_file").select(
        "root",
        "name",
        expr("if(mtime IS NULL, 'unreachable', 'folder') AS reason"),
        when(names.is_product_name("name"), names.product_id_from_name("name")).alias(
            "product_id"
        ),
    )
    products_with_images = get_products_with_images(listing).withColumn(
        "pictured", lit(True)
    )
    joined = lookup(skipped, products_with_images, ["product_id"])
    return joined.selectExpr(*skipped.columns, "pictured IS NOT NULL AS has_picture")


def cleanup_impact(nodes: DataFrame) -> DataFrame:
    """Return products with a valid file that is a symlink to, or through, a cleanup candidate.

    The ``outcome`` is ``lost`` if no valid file would remain, ``replaced`` if the latest file would
    break, and ``kept`` otherwise. ``root`` and ``name`` identify the latest file after the cleanup.
    """
    regular_files = nodes.filter("kind = 'file'").selectExpr(
        "root", "rel_path", "mtime", "false AS breaks"
    )
    files = (
        regular_files.unionByName(
            _resolve_file_links(nodes).select(regular_files.columns)
        )
        .filter("NOT contains(rel_path, '/')")
        .selectExpr("root", "rel_path AS name", "true AS is_file", "mtime", "breaks")
    )
    return (
        get_valid_files(files)
        .withColumn("file", newest_first("mtime", "name", "root", "breaks"))
        .groupBy("product_id")
        .agg(
            expr("count_if(breaks) AS broken_links"),
            expr("min(file) AS before"),
            expr("min(if(breaks, NULL, file)) AS after"),
        )
        .filter("broken_links > 0")
        .selectExpr(
            "product_id",
            "broken_links",
            "if(after IS NULL, 'lost', if(before.breaks, 'replaced', 'kept')) AS outcome",
            "after.root",
            "after.name",
        )
    )


def _resolve_file_links(nodes: DataFrame) -> DataFrame:
    """Resolve symlinks to files, with the target ``mtime`` and whether a cleanup ``breaks`` them.

    Uses pointer jumping: each link inherits its target's progress, doubling the hops per iteration.
    If an iteration resolves no new links, the remaining ones lead into cycles.
    """
    join_keys = ["root", "link_to"]
    targets = nodes.filter("kind <> 'dir'").select(
        "root",
        col("rel_path").alias("link_to"),
        expr("kind = 'file' AS arrived"),
        "mtime",
        (~col("rel_path").contains("/") & is_removable("rel_path")).alias("breaks"),
    )
    links = lookup(
        nodes.filter("kind = 'link'").select(*join_keys, "rel_path"),
        targets,
        join_keys,
        "inner",
    )
    prev_resolved_count = 0
    while True:
        links = materialize(links)
        resolved_count, total_count = links.selectExpr(
            "count_if(arrived)", "count(*)"
        ).first()
        if resolved_count in (total_count, prev_resolved_count):
            return links.filter("arrived")
        next_hops = links.selectExpr("root", "rel_path AS link_to", "struct(*) AS next")
        advanced_links = lookup(
            links.filter("NOT arrived"), next_hops, join_keys, "inner"
        ).selectExpr(
            "root",
            "rel_path",
            "next.link_to",
            "next.arrived",
            "next.mtime",
            "breaks OR next.breaks AS breaks",
        )
        links = links.filter("arrived").unionByName(advanced_links)
        prev_resolved_count = resolved_count
