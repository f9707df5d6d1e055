"""Count how often two labels occur in the same group.

A group's distinct labels are hash-partitioned into bands of bounded width; nearly all groups need only one. Pairs are
generated within each band and across every two bands of a group, so no row or task holds an entire large group. Small
groups with identical labels are pre-aggregated before pairs are generated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.functions.columns import column, columns
from tallymark.operators.lookup import Master
from tallymark.operators.relational import count_by, sum_by
from tallymark.operators.skew import with_group_aggregates
from tallymark.runtime.scratch import materialize
from tallymark.runtime.session import get_fixed_partition_count

BAND_WIDTH = 256


def compute_cooccurrence(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    band_width: int = BAND_WIDTH,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return one row per co-occurring pair of non-null string labels: ``first`` < ``second``, ``groups`` and ``lift``.

    ``lift`` is the number of groups containing both labels divided by the number expected under independence. A band
    holds about ``band_width`` labels. ``sample_from`` is used to detect skewed groups if ``df`` is costly to compute.
    """
    bands_df = materialize(
        _bands(
            df,
            group_cols,
            label_col,
            band_width,
            df if sample_from is None else sample_from,
        )
    )
    is_single_band = col("group").isNull()
    small_group_count, large_group_count = bands_df.agg(
        zeroifnull(F.sum(when(is_single_band, col("groups")))), count_distinct("group")
    ).first()
    pairs_df = _build_intra_band_pairs(bands_df)
    if large_group_count:
        pairs_df = pairs_df.union(
            _build_cross_band_pairs(bands_df.filter(~is_single_band))
        )

    label_counts_df = sum_by(
        bands_df.select(explode("labels").alias("label"), "groups"),
        ["label"],
        ["groups"],
    )
    label_frequencies = Master(label_counts_df, ["label"])
    enriched_df = pair_counts_df = materialize(
        sum_by(pairs_df, ["first", "second"], ["groups"])
    )
    for side in ("first", "second"):
        enriched_df = label_frequencies.lookup(
            enriched_df,
            [side],
            take={"groups": f"with_{side}"},
            sample_from=pair_counts_df,
        )
    marginal_product = col("with_first").cast("double") * col("with_second")
    lift = (
        col("groups").cast("double")
        * (small_group_count + large_group_count)
        / marginal_product
    )
    return enriched_df.select("first", "second", "groups", lift.alias("lift"))


def _bands(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    band_width: int,
    sample_from: DataFrame,
) -> DataFrame:
    """Return the sorted ``labels`` and ``groups`` count of each ``band``. ``group`` is null for single-band groups."""
    labels_df = (
        df.select(*columns(group_cols), column(label_col).alias("_label"))
        .dropna(subset=["_label"])
        .distinct()
    )
    with_counts_df = with_group_aggregates(
        labels_df, group_cols, {"_labels": count("*")}, sample_from
    )
    band_count = ceil(col("_labels") / band_width)
    grouped = with_counts_df.groupBy(
        *columns(group_cols),
        band_count.alias("_bands"),
        pmod(xxhash64("_label"), band_count).alias("_band"),
    )
    bands_df = grouped.agg(sort_array(collect_list("_label")).alias("_labels")).select(
        when(col("_bands") > 1, struct(*columns(group_cols))),
        "_bands",
        "_band",
        "_labels",
    )
    column_names = ["group", "bands", "band", "labels"]
    return count_by(bands_df.toDF(*column_names), column_names, "groups")


def _build_intra_band_pairs(bands_df: DataFrame) -> DataFrame:
    exploded_df = _spread(
        bands_df.filter(size("labels") > 1), "labels", "group"
    ).select("labels", "groups", posexplode("labels").alias("place", "first"))
    remaining_labels = F.slice("labels", col("place") + 2, size("labels"))
    return exploded_df.select(
        "first", explode(remaining_labels).alias("second"), "groups"
    )


def _build_cross_band_pairs(bands_df: DataFrame) -> DataFrame:
    band = col("band")
    other_band = col("other")
    join_keys = ["group", "low", "high"]
    replicated_df = bands_df.withColumn(
        "other", explode(sequence(lit(0), col("bands") - 1))
    )
    left_df = (
        replicated_df.filter(band < other_band)
        .select("group", band, other_band, "labels")
        .toDF(*join_keys, "ones")
    )
    right_df = (
        replicated_df.filter(band > other_band)
        .select("group", other_band, band, "labels")
        .toDF(*join_keys, "others")
    )
    joined_df = _spread(left_df, *join_keys).join(
        _spread(right_df, *join_keys).hint("merge"), join_keys
    )
    pairs_df = joined_df.withColumn("one", explode("ones")).select(
        "one", explode("others").alias("other")
    )
    return pairs_df.select(least("one", "other"), greatest("one", "other"), lit(1))


def _spread(bands_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so Spark does not coalesce small bands that explode into many pairs."""
    return bands_df.repartition(get_fixed_partition_count(bands_df.sparkSession), *keys)
