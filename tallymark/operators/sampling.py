"""Deterministic stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tallymark.functions.ordering import ascending, nulls_last_sort_key
from tallymark.operators.joins import join_null_safe
from tallymark.operators.ranking import get_top_n_per_group
from tallymark.operators.relational import count_by


def sample_per_stratum(
    df: DataFrame, strata_cols: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum without replacement, adding ``sample_no`` and ``stratum_rows``.

    Rows are ranked by a hash of their values and the seed, so the sample is independent of input order and
    partitioning. Identical rows have the same hash; add a copy number first to make every row equally likely.
    """
    row_hash = xxhash64(lit(seed), nulls_last_sort_key(*df.columns))
    sample_df = get_top_n_per_group(
        df, strata_cols, ascending(row_hash, *df.columns), sample_size, "sample_no"
    )
    return join_null_safe(
        sample_df, count_by(df, strata_cols, "stratum_rows"), strata_cols
    )
