"""Mix sources to target weights with exact word budgets.

Each source is range-sorted by a seeded hash, and distributed prefix sums of the word counts locate
the cutoff where its budget is exhausted. Only the cutoff is retained from the sort, so the mixture
is selected from the corpus in a plain scan, without shuffling any text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    posexplode,
    regexp_count,
    sign,
    split,
    struct,
    when,
    xxhash64,
)

from arrears.errors import InputError
from arrears.functions.hashing import SEED
from arrears.functions.sql import quote
from arrears.llm.frames import WHITE_SPACE, column, look_up, select_aliased
from arrears.operators.running import with_row_numbers, with_running_totals
from arrears.sources.scratch import checkpoint, stage
from arrears.sources.tables import create_local_df

Weights = Mapping[str | None, float] | Sequence[float]

# Encode the source as two non-null join keys so that joins also match the null source.
_SOURCE_COLUMNS = ["unnamed", "name"]
_SORT_KEY = "struct(draw, id)"
_CUTOFF_KEY = "struct(cut_draw AS draw, cut_id AS id)"
_WHOLE_COPIES = f"(epochs + if({_SORT_KEY} < {_CUTOFF_KEY}, 1, 0))"


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(f"[^{WHITE_SPACE}]+")), lit(0)).cast("long")


@dataclass(frozen=True)
class Mixture:
    """A mixture plan. ``cuts`` holds each source's full epoch count and partial-epoch cutoff."""

    rows: DataFrame
    sizes: DataFrame
    cuts: DataFrame
    key: str
    text: str

    def accounts(self) -> DataFrame:
        """Return the key, size, source_size, target and words ``taken`` for each input row."""
        size = col("size")
        sampled_words = expr(_WHOLE_COPIES) * size + _words_before_cutoff(size)
        return look_up(self.sizes, self.cuts, _SOURCE_COLUMNS, "draw").select(
            col("id").alias(self.key),
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
        )

    def documents(self, length: str = "n_chars") -> DataFrame:
        """Return the mixture with the input columns, repeating a row once per epoch that uses it.

        Repeated rows keep their key. The row at the cutoff is truncated after its last sampled
        word, and its ``length`` column, if present, is set to the remaining character count.
        """
        text = col("row")[self.text]
        with_counts = look_up(self.rows, self.cuts, _SOURCE_COLUMNS, "draw").select(
            "row",
            expr(_WHOLE_COPIES).alias("copies"),
            _words_before_cutoff(word_count(text)).alias("words"),
        )
        n_repeats = (col("copies") + sign("words")).cast("int")
        repeated = with_counts.select("*", posexplode(array_repeat(lit(0), n_repeats)))
        words = split(text, f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
        prefix = array_join(F.slice(words, 1, col("words").cast("int")), "")
        truncated = col("row").withField(quote(self.text), prefix)
        row_schema = self.rows.schema["row"].dataType
        if length in row_schema.names:
            truncated = truncated.withField(
                quote(length), F.length(prefix).cast(row_schema[length].dataType)
            )
        output_row = when(col("pos") < col("copies"), col("row")).otherwise(truncated)
        return select_aliased(repeated, row=output_row).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 4,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = SEED,
) -> Mixture:
    """Plan a mixture of ``total_share`` times the corpus word count, split by source weight.

    ``weights`` is either a mapping from source to weight (omitted sources get 0) or a sequence
    cycled over the sources in code-point order, nulls last. Each target is capped at ``max_epochs``
    times the source size, and the excess is redistributed by weight. Each source contributes its
    target rounded to the nearest word.

    Null is treated as a separate source. Null and empty texts are repeated with their source but
    contribute no words, and a source with no words is excluded. Rows that share a source and key
    (including a null key) all count and share one sort position. If the cutoff falls there, each
    contributes the same fraction, rounded down. Other columns pass through unchanged, and empty
    input gives an empty mixture. The result is independent of row order and cluster configuration.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_epochs) < 0:
        raise InputError(
            "a mix needs weights, and no weight, share or epoch count below 0"
        )
    sort_columns = {
        "unnamed": column(source).isNull(),
        "name": coalesce(column(source).cast("string"), lit("")),
        "draw": xxhash64(lit(f"mixture {seed}"), column(key)),
        "id": key,
    }
    sizes = stage(select_aliased(docs, **sort_columns, size=word_count(column(text))))
    sources = sizes.groupBy(_SOURCE_COLUMNS).agg(F.sum("size").alias("source_size"))
    targets = _allocate_budgets(
        checkpoint(_with_source_weights(sources, weights)), total_share, max_epochs
    )
    return Mixture(
        select_aliased(docs, **sort_columns, row=struct("*")),
        sizes,
        _with_cutoffs(sizes, targets),
        key,
        text,
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            (name is None, name or "", float(weight))
            for name, weight in weights.items()
        ]
        schema = "unnamed boolean, name string, weight double"
        source_weights = create_local_df(sources.sparkSession, rows, schema)
        return sources.join(source_weights, _SOURCE_COLUMNS, "left").fillna(
            {"weight": 0.0}
        )
    weight_index = (col("number") - 1) % len(weights)
    weight = lit([float(weight) for weight in weights])[weight_index.cast("int")]
    return with_row_numbers(sources, [], _SOURCE_COLUMNS, "number").withColumn(
        "weight", weight
    )


def _allocate_budgets(
    sources: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Allocate word targets by weight, redistributing the excess from capped sources."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, cap).otherwise(0)).alias("settled"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if stats.n_full <= n_capped or not stats.open_weight:
            target = least(weight * words_per_weight, cap.cast("double"))
            return sources.select(
                *_SOURCE_COLUMNS, "source_size", target.alias("target")
            )
        n_capped = stats.n_full
        words_per_weight = (
            total_share * stats.words - stats.settled
        ) / stats.open_weight


def _with_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's full epoch count and the cutoff that exhausts its remaining budget."""
    budget = "bigint(floor(target + 0.5D))"
    epoch_size = "greatest(source_size, 1)"
    budgets = targets.selectExpr(
        "*", f"{budget} DIV {epoch_size} AS epochs", f"{budget} % {epoch_size} AS rest"
    )
    key_sizes = sizes.groupBy(*_SOURCE_COLUMNS, "draw", "id").agg(
        F.sum("size").alias("size")
    )
    running_totals = with_running_totals(
        key_sizes, _SOURCE_COLUMNS, ["draw", "id"], ["size"]
    )
    cutoffs = (
        look_up(
            running_totals,
            budgets.select(*_SOURCE_COLUMNS, "rest"),
            _SOURCE_COLUMNS,
            "draw",
        )
        .filter("size_so_far - size < rest AND rest <= size_so_far")
        .selectExpr(
            *_SOURCE_COLUMNS,
            "draw AS cut_draw",
            "id AS cut_id",
            "size AS cut_size",
            "rest - (size_so_far - size) AS cut_words",
        )
    )
    return budgets.join(cutoffs, _SOURCE_COLUMNS, "left")


def _words_before_cutoff(size: Column) -> Column:
    prorated_words = call_function("div", size * col("cut_words"), col("cut_size"))
    return when(expr(f"{_SORT_KEY} = {_CUTOFF_KEY}"), prorated_words).otherwise(0)
