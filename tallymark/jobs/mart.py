"""Star-schema data mart: a daily fact table, and location and item dimensions with stable surrogate keys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import DataType, DateType, LongType, StringType

from tallymark.errors import ConfigError, OutputError
from tallymark.functions.ordering import ascending
from tallymark.functions.times import to_calendar_date
from tallymark.operators.joins import exclude_keys
from tallymark.operators.lookup import Master
from tallymark.operators.ranking import rank_rows
from tallymark.operators.relational import COUNT, count_by
from tallymark.plans.network import clean_table
from tallymark.plans.stored import StoredTotals
from tallymark.runtime.scratch import materialize, materialize_with_metric
from tallymark.sources.keyed_table import KeyedTable
from tallymark.sources.tables import (
    DETECTED_AT,
    ITEM,
    LOCATION,
    LOCATION_ID,
    resolve_output_folder,
    build_schema,
)

_FACT_KEYS = {"day": DateType(), "location_key": LongType(), "item_key": LongType()}


class Dimension:
    """Dimension table at ``path``. The first of ``columns`` is the natural key; ``key`` is a 1-based surrogate key."""

    def __init__(
        self, spark: SparkSession, path: str, columns: dict[str, DataType], key: str
    ):
        self.key = key
        self._columns = list(columns)
        self.table = KeyedTable(
            spark, path, build_schema({**columns, key: LongType()}), self._columns[:1]
        )

    def admit(self, label: str, df: DataFrame) -> None:
        """Insert the new members in ``df``, assigning surrogate keys that continue the existing sequence."""
        if self.table.has(label):
            return
        existing_df = self.table.read()
        new_df = exclude_keys(
            df.select(self._columns).distinct(), existing_df.select(*self.table.keys)
        )
        ranked_df = rank_rows(new_df, ascending(*self.table.keys), self.key)
        self.table.upsert(
            label, ranked_df.withColumn(self.key, col(self.key) + existing_df.count())
        )

    def with_keys(self, df: DataFrame, sample_from: DataFrame) -> DataFrame:
        """Add the surrogate key to ``df`` by joining on the natural key. Unmatched rows get null."""
        return Master(self.table.read(), self.table.keys).lookup(
            df, take=[self.key], sample_from=sample_from
        )

    def with_members(self, facts_df: DataFrame, sample_from: DataFrame) -> DataFrame:
        """Add the dimension attributes to ``facts_df`` by joining on the surrogate key."""
        return Master(self.table.read(), [self.key]).lookup(
            facts_df, sample_from=sample_from
        )


class Mart:
    """Data mart stored in ``folder``. Facts are published after dimensions, so readers never see an orphaned key."""

    def __init__(self, spark: SparkSession, folder: str):
        location_columns = {LOCATION_ID: LongType(), LOCATION: StringType()}
        self.locations = Dimension(
            spark, f"{folder}/locations", location_columns, "location_key"
        )
        self.items = Dimension(
            spark, f"{folder}/items", {ITEM: StringType()}, "item_key"
        )
        self.facts = StoredTotals(spark, f"{folder}/facts", _FACT_KEYS, [COUNT])

    def load(self, label: str, counts_df: DataFrame) -> None:
        """Load counts by day, location (id and name) and item. Do nothing if ``label`` has already been loaded."""
        if self.facts.table.has(label):
            return
        facts_df = counts_df
        for dimension in (self.locations, self.items):
            dimension.admit(label, counts_df)
            facts_df = dimension.with_keys(facts_df, sample_from=counts_df)
        is_orphan = col(self.locations.key).isNull() | col(self.items.key).isNull()
        facts_df, orphan_count = materialize_with_metric(
            facts_df.select(*_FACT_KEYS, COUNT), count_if(is_orphan)
        )
        if orphan_count:
            raise OutputError(
                f"load {label} has {orphan_count} facts whose members no dimension has; none was published"
            )
        self.facts.add(label, facts_df)

    def read(self) -> DataFrame:
        """Return the fact table joined with its dimensions."""
        facts_df = self.facts.read()
        joined_df = self.items.with_members(
            self.locations.with_members(facts_df, facts_df), facts_df
        )
        return joined_df.select(*_FACT_KEYS, LOCATION_ID, LOCATION, ITEM, COUNT)


def detection_mart_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: date = date(2025, 3, 17),
) -> DataFrame:
    """Load the clean table into a mart in two runs (days before ``split``, then the rest), and return the mart."""
    mart = Mart(spark, resolve_output_folder(spark, data_dir, output))
    is_before_split = (col("day") < split).eqNullSafe(True)
    load_filters = {
        f"before-{split}": is_before_split,
        f"from-{split}": ~is_before_split,
    }
    if conflicting_labels := set(mart.locations.table.labels()) - set(load_filters):
        raise ConfigError(
            f"the mart holds the loads {sorted(conflicting_labels)}, which a split at {split} would count again"
        )
    if not all(map(mart.facts.table.has, load_filters)):
        table = clean_table(spark, data_dir)
        dated_df = table.valid.withColumn("day", to_calendar_date(col(DETECTED_AT)))
        counts_df = materialize(
            table.enrich(count_by(dated_df, ["day", LOCATION_ID, ITEM]))
        )
        for label, condition in load_filters.items():
            mart.load(label, counts_df.filter(condition))
    return mart.read()
