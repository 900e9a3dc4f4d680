"""Fingerprint documents with closed syncmers (Edgar, 2021), using only Spark built-in functions.

A k-mer (k consecutive bytes) is a closed syncmer if its smallest s-mer, in byte order, is its first
or last. Selection depends only on the k-mer, so a passage has the same anchors wherever it is
copied, and any shared passage of 2k - s bytes is guaranteed to contain one. About 2 in k - s + 1
k-mers are selected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from shelfmark.llm.columns import let, named, pack_rows, unpack_rows, sanitize_text


@dataclass(frozen=True)
class SyncmerLengths:
    """The k-mer (anchor) and s-mer lengths, in UTF-8 bytes."""

    k: int = 40
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k - 1:
            raise ValueError("k must exceed s by at least 2, and s must be positive")


def fingerprint_documents(
    documents: DataFrame,
    lengths: SyncmerLengths = SyncmerLengths(),
    text: str = "text",
    output: str = "anchors",
    partitioned_by: str | None = None,
) -> DataFrame:
    """Add each full text's sorted anchors: the byte ``offset`` and ``hash`` of its syncmers.

    An s-mer tied for smallest counts as smallest. A syncmer that also starts in the preceding k
    bytes is skipped, so long repeats do not produce an anchor at every byte. Text without a syncmer
    gets a single anchor covering all of it, and null or empty text gets none.

    K-mers are exploded into rows so that the search uses Spark code generation. Documents are
    shuffled once up front, and their anchors are then aggregated within the same task. If the input
    is already hash-partitioned by a column, pass it as ``partitioned_by`` to avoid the shuffle.

    Duplicate rows get the same result, empty input gives empty output, and other columns are
    preserved unless an output column has the same name.
    """
    text_bytes = sanitize_text(text).cast("binary")
    # The source partition ID spreads out duplicate texts and is stable across task retries.
    partition_key = (
        named(partitioned_by)
        if partitioned_by
        else xxhash64(text_bytes, spark_partition_id())
    )
    packed = pack_rows(documents, data=text_bytes, share=partition_key).repartition(
        "share"
    )
    syncmers = _find_syncmers(
        packed.withColumn("serial", monotonically_increasing_id()), lengths
    )

    # Only a document's head row carries its original columns and fallback anchor.
    is_head = col("offset") < 0
    offset = col("offset")
    fallback_anchors = when(
        F.length("data") > 0, array(_build_anchor(lit(0), F.length("data")))
    )
    projected = syncmers.select(
        "serial",
        "share",
        when(
            is_head, struct("row", fallback_anchors.otherwise(array()).alias("whole"))
        ).alias("head"),
        when(~is_head, _build_anchor(offset, lengths.k)).alias("anchor"),
    )
    # Avoid the ``first`` aggregate, which would copy the head struct for every anchor.
    aggregated = projected.groupBy("serial", "share").agg(
        collect_list("head")[0].alias("head"), collect_list("anchor").alias("found")
    )
    anchors = when(size("found") > 0, sort_array("found")).otherwise(col("head.whole"))
    output_columns = {
        output: anchors,
        **({partitioned_by: col("share")} if partitioned_by else {}),
    }
    aliased_columns = (column.alias(name) for name, column in output_columns.items())
    return unpack_rows(aggregated.select("head.row", *aliased_columns), *output_columns)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""

    def compute_jaccard(hash_sets: Column) -> Column:
        total_size = size(hash_sets[0]) + size(hash_sets[1])
        return let(
            size(array_union(hash_sets[0], hash_sets[1])),
            lambda union_size: when(
                union_size > 0, (total_size - union_size) / union_size
            ).otherwise(1.0),
        )

    return let(
        array(array_distinct(left["hash"]), array_distinct(right["hash"])),
        compute_jaccard,
    )


def matching_offsets(left: Column, right: Column) -> Column:
    """Return each shared anchor's ``offset`` in ``left`` and first ``other_offset`` in ``right``.

    A copied passage appears as a run of matches with a constant offset difference. Anchors are
    matched by sorting to avoid quadratic time on long texts.
    """

    def tag_anchors(anchors: Column, is_left: bool) -> Column:
        side = lit(is_left).alias("ours")
        return transform(
            anchors, lambda a: struct(a.hash.alias("hash"), side, a.alias("at"))
        )

    def find_matches(anchors: Column) -> Column:
        def is_group_boundary(i: Column) -> Column:
            return ~get(anchors, i).hash.eqNullSafe(get(anchors, i - 1).hash)

        def match_group(start: Column, end: Column) -> Column:
            right_offset = anchors[start].at.offset.alias("other_offset")
            left_indices = F.filter(
                sequence(start, end - 1),
                lambda i: anchors[i].ours & ~anchors[start].ours,
            )
            return transform(
                left_indices,
                lambda i: struct(anchors[i].at.offset.alias("offset"), right_offset),
            )

        group_matches = let(
            F.filter(sequence(lit(0), size(anchors)), is_group_boundary),
            lambda boundaries: transform(
                boundaries, lambda end, i: match_group(get(boundaries, i - 1), end)
            ),
        )
        return sort_array(flatten(array_compact(group_matches)))

    return let(
        sort_array(concat(tag_anchors(right, False), tag_anchors(left, True))),
        find_matches,
    )


def format_fingerprint(anchors: Column) -> Column:
    """Format a fingerprint as ``<hashes>@<offsets>``, with each list comma-separated."""
    arrays = (anchors[field].cast("array<string>") for field in ("hash", "offset"))
    return concat_ws("@", *(array_join(values, ",") for values in arrays))


def _build_anchor(offset: Column, length: Column | int) -> Column:
    anchor_bytes = substring("data", offset + 1, length)
    return struct(offset.alias("offset"), xxhash64(anchor_bytes).alias("hash"))


def _find_syncmers(df: DataFrame, lengths: SyncmerLengths) -> DataFrame:
    """Return a row with the ``offset`` of each closed syncmer in ``data``, plus a head row at -1.

    Comparisons short-circuit at the first smaller s-mer, after about six on average.
    """
    k, s = lengths.k, lengths.s
    first_smer, *inner_smers, last_smer = (
        f"substring(data, offset + {i + 1}, {s})" for i in range(k - s + 1)
    )
    lookback = (
        f"substring(data, greatest(offset - {k}, 0) + 1, least(offset, {k}) + {k - 1})"
    )
    return (
        df.selectExpr(
            "*", f"explode(sequence(-1, greatest(length(data) - {k}, -1))) AS offset"
        )
        .selectExpr(
            "*",
            f"explode(array(if(offset < 0, X'', least({first_smer}, {last_smer})))) AS edge",
        )
        .filter(" AND ".join(f"edge <= {smer}" for smer in inner_smers))
        .filter(
            f"offset < 0 OR NOT contains({lookback}, substring(data, offset + 1, {k}))"
        )
    )
