"""Jobs that derive, export and rank card features."""

from pyspark.sql import DataFrame, SparkSession

from arrears.features.cards import VERSIONS, CardFeatures
from arrears.operators.columns import project
from arrears.operators.parallel import map_concurrently
from arrears.operators.selection import rank_features
from arrears.operators.statistics import ColumnStats, column_stats
from arrears.plans.cards.accounts import card_clean
from arrears.plans.cards.inputs import read_accounts
from arrears.sources.csv import read_csv
from arrears.sources.output import Output
from arrears.sources.schemas import CARD_KEY, CARD_LABEL, CARD_TYPES
from arrears.sources.scratch import stage
from arrears.sources.tables import create_local_df

CARDS = CardFeatures()


def card_features_v0(spark: SparkSession, tables: str) -> DataFrame:
    """Select the baseline features: credit limit, demographics and six payment statuses."""
    return CARDS.versioned(read_accounts(spark, tables), "v0", [CARD_KEY])


def card_features_v1(spark: SparkSession, tables: str) -> DataFrame:
    """Derive status summaries, utilization, payment ratios and bill trends."""
    return CARDS.versioned(read_accounts(spark, tables), "v1", [CARD_KEY])


def card_features_v2(spark: SparkSession, tables: str) -> DataFrame:
    """Extend v1 with six-month statistics, payment stability and the bill amount slope."""
    return CARDS.versioned(read_accounts(spark, tables), "v2", [CARD_KEY])


def card_features_v3(spark: SparkSession, tables: str) -> DataFrame:
    """Extend v2 with risk indicators: severe and chronic arrears, debt growth and underpayment."""
    return CARDS.versioned(read_accounts(spark, tables), "v3", [CARD_KEY])


def card_features_compact(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the compact feature set, filling missing values with zero."""
    features_df = CARDS.compact(read_accounts(spark, tables), [CARD_KEY, CARD_LABEL])
    return project(features_df, dict.fromkeys([*CARD_TYPES, *features_df.columns]))


def card_features_stacking(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the twenty features for the boosted models, dropping accounts missing any of them."""
    features_df = CARDS.stacking(read_accounts(spark, tables), [CARD_KEY, CARD_LABEL])
    return project(features_df, [*features_df.drop(CARD_LABEL).columns, CARD_LABEL])


def card_features_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the feature sets as CSV, then read them back and return per-column statistics.

    v0 to v3 contain the cleaned accounts without the label; 'compact' has all accounts with it.
    A rerun overwrites the five output directories.
    """
    out = Output.at(spark, output, "replace")
    all_features_df = stage(
        CARDS.versioned(card_clean(spark, tables), VERSIONS[-1], [CARD_KEY])
    )
    feature_sets = {
        version: project(all_features_df, [CARD_KEY, *CARDS.names(version)])
        for version in VERSIONS
    }
    feature_sets["compact"] = card_features_compact(spark, tables)

    def export_and_profile(name: str) -> dict[str, ColumnStats]:
        out.csv(name, feature_sets[name])
        written_df = read_csv(
            spark, out.path(name), feature_sets[name].schema, free_text=False
        )
        return column_stats(written_df, written_df.columns)

    summary_rows = [
        (name, column, stats.n_values, stats.low, stats.high)
        for name, stats_by_column in map_concurrently(
            spark, export_and_profile, feature_sets
        ).items()
        for column, stats in stats_by_column.items()
    ]
    schema = """feature_set string, column_name string, n_values bigint, min_value double,
        max_value double"""
    return create_local_df(spark, summary_rows, schema)


def card_feature_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the v3 features by their univariate AUC for predicting default."""
    features_df = CARDS.versioned(
        stage(card_clean(spark, tables)), "v3", [CARD_KEY, CARD_LABEL]
    )
    return rank_features(features_df, [CARD_KEY], CARDS.names("v3"), CARD_LABEL)
