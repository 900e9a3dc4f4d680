"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    expr,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelfmark.llm.columns import with_struct_fields, let, named, pack_rows, unpack_rows
from shelfmark.llm.joins import GroupSummary
from shelfmark.llm.sharding import text_size

# Documents with more copies than this are replicated across multiple tasks.
COPIES_PER_RUN = 256

# Maps a source's name and size in bytes to its weight.
Weighting = Callable[[Column, Column], Column]


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Weight sources explicitly. Weights need not sum to one, and unlisted sources get zero."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    return lambda source, _: coalesce(
        *(
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        lit(0.0),
    )


def tempered_weights(exponent: float) -> Weighting:
    """Weight sources by ``size ** exponent``: 1 keeps the input proportions, and 0 is uniform."""
    return lambda _, size: F.pow(size, exponent)


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``uniform``.

    Probability masses are tracked in log space to avoid underflow for large means. The search stops
    where the remaining tail probability is below the resolution of the uniform samples.
    """

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        return let(
            acc["below"] + exp(acc["log_mass"]),
            lambda cdf: struct(
                (acc["log_mass"] + log(mean / count)).alias("log_mass"),
                cdf.alias("below"),
                when(cdf <= uniform, count).otherwise(acc["count"]).alias("count"),
            ),
        )

    initial = struct(
        (-mean).alias("log_mass"), expr("0D AS below"), expr("0L AS count")
    )
    counts = sequence(lit(1), ceil(mean + 10 * sqrt(mean) + 10))
    return when(
        mean > 0, aggregate(counts, initial, accumulate_cdf)["count"]
    ).otherwise(0)


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    *,
    epochs: float = 1.0,
    seed: int = 0,
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Upsample or downsample documents so each source's share of the bytes matches its weight.

    The expected output size is ``epochs`` times the input size. A source's sampling ``rate`` is its
    target size divided by its input size. Each document's number of ``copies`` is drawn from a
    Poisson distribution with that mean, using a hash of the seed, id and text, so it is
    deterministic across retries and partitionings. The output has one row per ``copy``, numbered
    from 0, and is sorted by a random ``shuffle_key``.

    A null source is treated as a regular source, and a null or empty text has size 1. Rows with the
    same id (including null) and text get the same random draw. The result is empty if the input is
    empty or all weights are zero. Texts are copied in full, and other columns are preserved unless
    an output column has the same name.
    """
    rows = pack_rows(
        documents,
        source=struct(named(source).alias("name")),
        size=text_size(text),
        draw=xxhash64(lit(seed), named(doc_id), named(text)),
    )
    sizes = rows.groupBy("source").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("members")
    )
    weighted = sizes.withColumn("weight", weighting(col("source.name"), col("bytes")))
    sources = GroupSummary(weighted, "source")
    density = col("weight") / col("bytes")
    total_bytes, total_weight, max_density = sources.rows.agg(
        F.sum("bytes"), F.sum("weight"), F.max(density)
    ).head()
    scale = epochs * total_bytes / total_weight if total_weight else 0.0

    with_rates = sources.describe(rows, "draw").select(
        "row", "draw", (density * scale).alias("rate")
    )
    uniform = shiftrightunsigned("draw", 11) / 2.0**53
    with_counts = with_struct_fields(
        with_rates, struct(poisson_quantile(uniform, col("rate")).alias("copies"))
    )

    runs = with_counts.filter("copies > 0").selectExpr(
        "*",
        "spark_partition_id() AS origin",
        f"explode(sequence(0, copies - 1, {COPIES_PER_RUN})) AS run",
    )
    if scale and max_density * scale > COPIES_PER_RUN:
        runs = runs.repartition("draw", "run", "origin")
    replicated = runs.withColumn(
        "copy",
        expr(f"explode(sequence(run, least(run + {COPIES_PER_RUN}, copies) - 1))"),
    )
    # Duplicate rows share shuffle keys. Sorting by origin partition too spreads them across tasks.
    keyed = replicated.withColumn("shuffle_key", xxhash64("draw", "copy"))
    return unpack_rows(
        keyed.orderBy("shuffle_key", "origin"), "rate", "copies", "copy", "shuffle_key"
    )
