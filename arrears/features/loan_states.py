"""Labels and model inputs derived from loan state records."""

from pyspark.sql import DataFrame

from arrears.functions.numeric import finite
from arrears.functions.sql import literal, quote
from arrears.functions.text import first_number, strip
from arrears.operators.cleaning import keep_latest
from arrears.operators.columns import project, with_columns
from arrears.sources.schemas import LOAN_KEY, LOAN_ORIGINATION_COLUMNS, LOAN_LABEL

STATUS_COLUMN = "loan_status"
# Terminal loan statuses and their labels.
STATUS_LABELS = {"Fully Paid": 0, "Charged Off": 1, "Default": 1}
_RETAINED_STRING_COLUMNS = ("grade", "purpose")


def with_label(states: DataFrame) -> DataFrame:
    """Add a label based on the trimmed status, or null if the status is not terminal."""
    cases = " ".join(
        f"WHEN {literal(status)} THEN {label}"
        for status, label in STATUS_LABELS.items()
    )
    return with_columns(
        states, {LOAN_LABEL: f"CASE {strip(STATUS_COLUMN)} {cases} END"}
    )


def labelled_states(states: DataFrame) -> DataFrame:
    """Return the records with a known outcome, including their label and trimmed status."""
    labelled_df = with_label(states).filter(f"{LOAN_LABEL} IS NOT NULL")
    return with_columns(labelled_df, {STATUS_COLUMN: strip(STATUS_COLUMN)})


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state record for each loan."""
    return keep_latest(states, [LOAN_KEY], ["updated_at"])


def model_inputs(states: DataFrame) -> DataFrame:
    """Return the status, label and origination features from each loan's latest record.

    The label is null for open loans. Columns are selected from an allowlist, so new source
    columns cannot introduce target leakage.
    """
    numeric_columns = [
        name for name in LOAN_ORIGINATION_COLUMNS if name in states.columns
    ]
    string_columns = [
        name for name in _RETAINED_STRING_COLUMNS if name in states.columns
    ]
    selected_df = project(
        states,
        [
            LOAN_KEY,
            "updated_at",
            STATUS_COLUMN,
            "term",
            *numeric_columns,
            *string_columns,
        ],
    )
    inputs = {
        "term": first_number("term"),
        **{name: finite(quote(name)) for name in numeric_columns},
        **{name: quote(name) for name in string_columns},
    }
    return project(
        with_label(latest_states(selected_df)),
        [LOAN_KEY, STATUS_COLUMN, LOAN_LABEL],
        inputs,
    )


def finished_loans(states: DataFrame) -> DataFrame:
    """Build the modelling table: one labelled row per loan whose latest status is terminal."""
    return model_inputs(states).filter(f"{LOAN_LABEL} IS NOT NULL").drop(STATUS_COLUMN)


def open_loans(states: DataFrame) -> DataFrame:
    """Return the status and model inputs of loans whose latest status is not terminal."""
    return model_inputs(states).filter(f"{LOAN_LABEL} IS NULL").drop(LOAN_LABEL)
