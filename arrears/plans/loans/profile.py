"""Profile the raw loan export, including duplicates and older snapshots."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from arrears.features.loan_states import STATUS_COLUMN, labelled_states
from arrears.functions.sql import literal
from arrears.operators import profiling
from arrears.operators.columns import numeric_columns, union_all
from arrears.operators.parallel import run_concurrently
from arrears.plans.loans.inputs import read_loan_snapshots
from arrears.sources.output import Output
from arrears.sources.schemas import LOAN_KEY, LOAN_LABEL
from arrears.sources.scratch import checkpoint
from arrears.sources.tables import create_local_df, read_table

# Categorical columns to include in the profile.
KEY_CATEGORIES = (
    "term",
    "grade",
    "sub_grade",
    "home_ownership",
    "verification_status",
    "purpose",
    "addr_state",
    "application_type",
    "hardship_flag",
    "debt_settlement_flag",
)


def loan_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """List the 30 columns with the most null or NaN values."""
    return profiling.null_profile(read_table(spark, tables, "loans_raw"))


def loan_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows per raw status value to show which values are available for labelling."""
    return profiling.value_counts(read_loan_snapshots(spark, tables), STATUS_COLUMN)


def loan_top_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 10 most frequent values of each ``KEY_CATEGORIES`` column in the export."""
    return profiling.top_categories(
        read_table(spark, tables, "loans_raw"), KEY_CATEGORIES
    )


def loan_numeric_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact summary statistics for each numeric column."""
    loans = read_table(spark, tables, "loans_raw")
    return profiling.numeric_summary(loans, _measure_columns(loans))


def loan_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quantiles (rank error 0.001) per numeric column to detect outliers."""
    loans = read_table(spark, tables, "loans_raw")
    return profiling.approximate_snapshot(loans, _measure_columns(loans)).drop(
        "n_missing"
    )


def loan_target_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Rank numeric columns by correlation with loan default to detect target leakage."""
    return _label_correlation(read_loan_snapshots(spark, tables))


def loan_profile(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Profile the export in one report of (section, column_name, item, value) rows.

    Sections whose columns are missing are skipped. A five-row preview with the column names is
    written alongside the report.
    """
    out = Output.at(spark, output)
    loans = read_table(spark, tables, "loans_raw")
    *sections, _ = run_concurrently(
        spark,
        lambda: _shape_sections(loans),
        lambda: _category_sections(loans),
        lambda: _numeric_sections(loans),
        lambda: out.report("first_rows", loans.limit(5)),
    )
    profile = union_all(section for group in sections for section in group)
    return out.report("profile", profile, ["section", "column_name", "item"])


def _measure_columns(loans: DataFrame) -> list[str]:
    return numeric_columns(loans, exclude=[LOAN_KEY])


def _label_correlation(loans: DataFrame) -> DataFrame:
    return profiling.label_correlation(
        labelled_states(loans), _measure_columns(loans), LOAN_LABEL
    )


def _build_section(rows: DataFrame, column: str, item: str, **values: str) -> DataFrame:
    """Build report rows from SQL expressions; ``values`` maps section names to their values."""
    entries = (
        f"'{name}', {column}, string({item}), double({values[name]})" for name in values
    )
    return rows.selectExpr(
        f"stack({len(values)}, {', '.join(entries)}) AS (section, column_name, item, value)"
    )


def _shape_sections(loans: DataFrame) -> list[DataFrame]:
    type_counts = Counter(
        profiling.column_kind(field.dataType) for field in loans.schema
    )
    null_counts = profiling.null_counts(loans)
    shape = {"rows": null_counts.first().n_rows, "columns": len(loans.columns)}
    rows = [
        (section, "", item, float(count))
        for section, counts in {"shape": shape, "types": type_counts}.items()
        for item, count in counts.items()
    ]
    schema = "section string, column_name string, item string, value double"
    return [
        create_local_df(loans.sparkSession, rows, schema),
        _build_section(
            profiling.most_gaps(null_counts),
            "column_name",
            "'fraction'",
            nulls="null_fraction",
        ),
    ]


def _category_sections(loans: DataFrame) -> list[DataFrame]:
    counts = checkpoint(
        profiling.category_counts(loans, [*KEY_CATEGORIES, STATUS_COLUMN])
    )
    is_status = counts.column_name == STATUS_COLUMN
    top_categories = profiling.most_frequent(counts.filter(~is_status))
    statuses = counts.filter(is_status).withColumnRenamed("category", STATUS_COLUMN)
    outcome_sections = (
        _outcome_sections(loans, statuses) if STATUS_COLUMN in loans.columns else []
    )
    return [
        _build_section(top_categories, "column_name", "category", category="n_rows"),
        *outcome_sections,
    ]


def _numeric_sections(loans: DataFrame) -> list[DataFrame]:
    summary = profiling.numeric_summary(loans, _measure_columns(loans))
    stats = summary.unpivot(
        "column_name", profiling.SUMMARY_STATISTICS, "statistic", "figure"
    )
    return [_build_section(stats, "column_name", "statistic", numeric="figure")]


def _outcome_sections(loans: DataFrame, statuses: DataFrame) -> list[DataFrame]:
    def build_frequency_sections(
        rows: DataFrame, column: str, prefix: str
    ) -> DataFrame:
        sections = {f"{prefix}_count": "n_rows", f"{prefix}_share": "share"}
        counts = profiling.value_counts(rows, column, weight="n_rows")
        return _build_section(counts, literal(column), column, **sections)

    return [
        build_frequency_sections(statuses, STATUS_COLUMN, "status"),
        build_frequency_sections(labelled_states(statuses), LOAN_LABEL, "label"),
        _build_section(
            _label_correlation(loans),
            "column_name",
            "'abs_corr'",
            correlation="abs_corr",
        ),
    ]
