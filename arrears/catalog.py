"""Registry of the available jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from arrears.plans import forests, imports, labels
from arrears.plans.applications import features as application_features
from arrears.plans.applications import model as application_model
from arrears.plans.cards import accounts, explanations, files, models, templates
from arrears.plans.cards import features as card_features
from arrears.plans.cards import studies as card_studies
from arrears.plans.loans import book, profile, sampling
from arrears.plans.loans import features as loan_features
from arrears.plans.loans import studies as loan_studies
from arrears.plans.scores import reports
from arrears.streaming import jobs as streams

_MODULES = (
    *(
        imports,
        labels,
        accounts,
        files,
        card_features,
        models,
        explanations,
        card_studies,
    ),
    *(templates, book, profile, loan_features, sampling, loan_studies),
    *(application_features, application_model, forests, reports, streams),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are (spark, tables)."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
    }
