"""Mix the sources of a corpus to target weights using Poisson resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.llm.frames import (
    column,
    pack_columns,
    stable_id,
    text_or_empty,
    uniform,
    unpack_columns,
)
from weirflow.operators.joins import lookup_join
from weirflow.sources.tables import create_small_dataframe
from weirflow.workspace import checkpoint

# Maximum number of copies of a document generated in one batch.
COPY_BATCH_SIZE = 1024


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    size_col: str | None = None,
) -> DataFrame:
    """Resample and shuffle documents so that each source matches its target share in expectation.

    Shares are proportional to ``weights``, and sources without a weight are dropped. By default, each source is
    weighted by its size to the power ``1 / temperature``, which upsamples small sources. Size is the row count or the
    sum of ``size_col`` (e.g. token counts). The expected output size is ``epochs`` times the input size.

    A document's copy count is Poisson distributed with its source's ``repeat_rate`` as the mean, and is deterministic
    given its id and the seed. Each copy also has a zero-based ``copy`` index and its source's ``target_share``.

    A null source is treated as ``""``. A null or negative size counts as 0, and sources of size 0 are dropped. Rows
    with a null id are sampled by a hash of their text. Rows that share an id each get that id's copy count.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights finite and not negative."
        )
    size = F.greatest(column(size_col), F.lit(0)) if size_col else F.lit(1)
    packed_df = pack_columns(
        docs,
        id=stable_id(id_col, text_col),
        source=text_or_empty(source_col),
        size=size,
    )
    rates_df = _repeat_rates(packed_df, weights, temperature, epochs)

    copy_count = F.arrow_udf(_poisson_counts, "LONG")(
        "repeat_rate", uniform(F.lit(seed), F.col("id"))
    )
    copy_counts_df = lookup_join(packed_df, rates_df, ["source"]).withColumn(
        "copies", copy_count
    )
    batch_starts_sql = (
        f"if(copies > 0, sequence(0, copies - 1, {COPY_BATCH_SIZE}), array())"
    )
    batches_df = copy_counts_df.withColumn("first", F.explode(F.expr(batch_starts_sql)))
    if not rates_df.where(f"repeat_rate > {COPY_BATCH_SIZE}").isEmpty():
        # Avoid skew: a tiny source with a large weight would otherwise be replicated by the few tasks that read it.
        batches_df = batches_df.repartition(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "id",
            "first",
        )
    copies_df = batches_df.withColumn(
        "copy",
        F.expr(
            f"explode(sequence(first, least(first + {COPY_BATCH_SIZE}, copies) - 1))"
        ),
    )

    shuffle_key = F.xxhash64(F.lit(seed), "id", "copy")
    shuffled_df = copies_df.repartition(shuffle_key).sortWithinPartitions(shuffle_key)
    return unpack_columns(
        shuffled_df,
        **{name: F.col(name) for name in ("copy", "repeat_rate", "target_share")},
    )


def _repeat_rates(
    df: DataFrame,
    weights: Mapping[str, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Compute ``target_share`` and ``repeat_rate`` for each source with a positive size and weight."""
    sizes_df = checkpoint(
        df.groupBy("source")
        .agg(F.sum("size").cast("double").alias("size"))
        .where("size > 0")
    )
    if weights is None:
        weighted_df = sizes_df.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        source_weights_df = create_small_dataframe(
            df.sparkSession, weights.items(), "source STRING, weight DOUBLE"
        )
        weighted_df = sizes_df.join(source_weights_df, "source", "left")
    total_size, total_weight = weighted_df.select(
        F.sum("size"), F.sum("weight")
    ).first()
    share = F.col("weight") / F.lit(total_weight)
    rate = share * epochs * F.lit(total_size) / F.col("size")
    return weighted_df.where("weight > 0").select(
        "source", share.alias("target_share"), rate.alias("repeat_rate")
    )


def poisson_quantiles(mean: float, probs: np.ndarray) -> np.ndarray:
    """Return, for each probability, the smallest count at which the Poisson CDF exceeds it.

    The PMF is computed in log space, and only for counts whose probability is not negligible in double precision,
    so large means are fast and do not underflow.
    """
    half_width = 10 * math.sqrt(mean) + 20
    counts = np.arange(max(int(mean - half_width), 0), int(mean + half_width))
    log_weights = np.concatenate(([0], np.cumsum(np.log(mean / counts[1:]))))
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], probs, "right")]


def _poisson_counts(means: pa.Array, probs: pa.Array) -> pa.Array:
    means, probs = means.to_numpy(), probs.to_numpy()
    counts = np.zeros(len(means), np.int64)
    for mean in np.unique(means[means > 0]):
        counts[means == mean] = poisson_quantiles(mean, probs[means == mean])
    return pa.array(counts)
