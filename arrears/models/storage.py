"""Save and load forests as a Parquet table of nodes and a JSON model card of scoring metadata."""

import json
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from arrears.models.forest import Forest
from arrears.operators.columns import union_all
from arrears.operators.evaluation import MODEL
from arrears.sources.output import Output
from arrears.sources.tables import create_local_df


class SavedForest(NamedTuple):
    """A forest and its model card, which contains at least ``features`` and the ``label`` name."""

    forest: Forest
    card: dict[str, Any]


def save_model_card(output: Output, name: str, card: dict[str, Any]) -> None:
    """Write a model card as a single line of JSON."""
    output.report(
        name,
        create_local_df(output.spark, [[json.dumps(card)]], "json string"),
        kind="text",
    )


def load_model_card(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load a model card written by ``save_model_card``."""
    return json.loads(spark.read.text(path).first()[0])


def save_forest(output: Output, forest: Forest, label: str, **metadata: Any) -> None:
    """Save a forest to its own folder. The model card is written last as a completion marker."""
    output.table("nodes", forest.nodes)
    save_model_card(
        output, "card", {"features": list(forest.features), "label": label, **metadata}
    )


def load_forest(spark: SparkSession, folder: str) -> SavedForest:
    """Load a forest and model card written by ``save_forest``."""
    card = load_model_card(spark, f"{folder}/card")
    return SavedForest(
        Forest(spark.read.parquet(f"{folder}/nodes"), card["features"]), card
    )


def save_forests(output: Output, forests: Mapping[str, SavedForest]) -> DataFrame:
    """Save named forests and their model cards to one folder; return the combined nodes table."""
    node_dfs = (
        saved.forest.nodes.select(lit(name).alias(MODEL), "*")
        for name, saved in forests.items()
    )
    nodes = output.table("nodes", union_all(node_dfs))
    save_model_card(
        output, "cards", {name: saved.card for name, saved in forests.items()}
    )
    return nodes


def load_forests(spark: SparkSession, folder: str) -> dict[str, SavedForest]:
    """Load the forests written by ``save_forests``, keyed by name."""
    nodes = spark.read.parquet(f"{folder}/nodes")
    return {
        name: SavedForest(
            Forest(nodes.filter(col(MODEL) == name), card["features"]), card
        )
        for name, card in load_model_card(spark, f"{folder}/cards").items()
    }
