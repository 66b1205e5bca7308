"""Feature definitions with declared inputs, so features with missing inputs can be skipped."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from arrears.functions.numeric import finite
from arrears.functions.sql import quote
from arrears.operators.columns import numeric_columns, with_columns

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feature:
    """A named formula over numeric columns.

    ``formula`` is a Spark SQL template with ``{0}``, ``{1}`` and so on for the inputs, or a
    function that builds SQL from the input expressions. Inputs are cast to double, with NaN and
    infinities replaced by null.
    """

    name: str
    inputs: Sequence[str]
    formula: str | Callable[..., str]

    @property
    def expression(self) -> str:
        build_expr = (
            self.formula.format if isinstance(self.formula, str) else self.formula
        )
        return build_expr(*(finite(quote(name)) for name in self.inputs))


class FeatureOutcome(NamedTuple):
    """The outcome of deriving a feature, with the first unusable input if it was skipped."""

    feature: str
    outcome: Literal["added", "replaced", "skipped"]
    unusable_input: str | None = None


class DerivationResult(NamedTuple):
    """A DataFrame with the derived features, and the outcome of each definition."""

    rows: DataFrame
    outcomes: list[FeatureOutcome]

    @property
    def names(self) -> list[str]:
        """The names of the features that were added or replaced."""
        return list(
            dict.fromkeys(o.feature for o in self.outcomes if o.outcome != "skipped")
        )


def derive_features(df: DataFrame, features: Iterable[Feature]) -> DerivationResult:
    """Apply feature definitions in order; each may reference earlier ones.

    Features with a missing or non-numeric input are skipped and logged. Definitions that do not
    depend on each other share a projection.
    """
    existing_columns = set(df.columns)
    usable_columns = set(numeric_columns(df))
    pending_exprs: dict[str, str] = {}
    outcomes = []
    for feature in features:
        unusable_input = next(
            (name for name in feature.inputs if name not in usable_columns), None
        )
        if unusable_input is not None:
            logger.warning(
                "Skipping %s: there is no numeric column %s",
                feature.name,
                unusable_input,
            )
            outcomes.append(FeatureOutcome(feature.name, "skipped", unusable_input))
            continue
        if any(name in pending_exprs for name in feature.inputs):
            df, pending_exprs = with_columns(df, pending_exprs), {}
        pending_exprs[feature.name] = feature.expression
        outcomes.append(
            FeatureOutcome(
                feature.name,
                "replaced" if feature.name in existing_columns else "added",
            )
        )
        existing_columns.add(feature.name)
        usable_columns.add(feature.name)
    return DerivationResult(with_columns(df, pending_exprs), outcomes)
