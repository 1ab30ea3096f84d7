"""Multinomial naive Bayes with add-one smoothing, for a vocabulary of any size.

MLlib keeps its model in one process and so needs a capped or hashed vocabulary. Here the model is
a table with a row per token, and prediction is a join. The few common tokens that make up nearly
all text are broadcast. Only occurrences of rare tokens are shuffled, so the join has no hot keys.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.functions.text import tokens
from orbitmart.session import materialize

# Broadcast size limit for the model and the size of each token's text, both in 8-byte cells.
MAX_BROADCAST_CELLS = 4_000_000
_CELLS_PER_TOKEN = 8

# Logarithms are summed as fixed-point integers so that summation order cannot affect near-ties.
_SCALE = 1 << 30


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: class labels, log priors, log normalizers and per-token log weights."""

    labels: list[int]
    priors: list[int]
    token_costs: list[int]
    common_gains: DataFrame
    rare_gains: DataFrame | None

    @classmethod
    def fit(
        cls, training_df: DataFrame, broadcast_cells: int = MAX_BROADCAST_CELLS
    ) -> "NaiveBayes":
        """Fit the model on rows with ``text`` and a non-null bigint ``label``."""
        class_sizes = dict(sorted(training_df.groupBy("label").count().collect()))
        class_counts_sql = ", ".join(
            f"count_if(label = {label}L)" for label in class_sizes
        )
        token_counts = materialize(
            training_df.select("label", F.explode(tokens("text")).alias("token"))
            .groupBy("token")
            .agg(
                F.expr(f"CAST(array({class_counts_sql}) AS array<bigint>) AS counts"),
                F.count("*").alias("occurrences"),
            )
        )
        totals = (f"nvl(sum(counts[{i}]), 0)" for i in range(len(class_sizes)))
        vocab_size, *totals = token_counts.selectExpr("count(*)", *totals).first()

        gain_exprs = [
            "token",
            f"transform(counts, n -> bigint(rint(log1p(n) * {_SCALE}))) AS gains",
        ]
        token_limit = broadcast_cells // (len(class_sizes) + _CELLS_PER_TOKEN)
        # At most ``token_limit`` tokens can each exceed 1 / ``token_limit`` of all occurrences.
        is_common = F.col("occurrences") > (
            0 if vocab_size <= token_limit else sum(totals) / token_limit
        )
        return cls(
            labels=list(class_sizes),
            priors=[round(math.log(size) * _SCALE) for size in class_sizes.values()],
            token_costs=[
                round(math.log(total + vocab_size or 1) * _SCALE) for total in totals
            ],
            common_gains=token_counts.where(is_common).selectExpr(gain_exprs),
            rare_gains=(
                token_counts.where(~is_common).selectExpr(gain_exprs)
                if vocab_size > token_limit
                else None
            ),
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``prediction``, which is null if the model has no classes.

        The other columns must uniquely identify a document. Ties resolve to the lowest label, and
        out-of-vocabulary tokens are ignored.
        """
        key_columns = [column for column in documents.columns if column != "text"]
        if not self.labels:
            return documents.selectExpr(*key_columns, "bigint(NULL) AS prediction")
        scores_sql = ", ".join(
            f"{prior}L + nvl(sum(gains[{i}]), 0) - {cost}L * count(gains)"
            for i, (prior, cost) in enumerate(zip(self.priors, self.token_costs))
        )
        labels_sql = ", ".join(f"{label}L" for label in self.labels)
        argmax_sql = "int(array_position(scores, array_max(scores)))"
        tokens_df = documents.select(
            *key_columns, F.explode_outer(tokens("text")).alias("token")
        )
        weighted_df = tokens_df.join(F.broadcast(self.common_gains), "token", "left")
        if self.rare_gains is not None:
            unmatched_df = weighted_df.where("gains IS NULL").drop("gains")
            weighted_df = weighted_df.unionByName(
                unmatched_df.join(self.rare_gains, "token")
            )
        return (
            weighted_df.groupBy(*key_columns)
            .agg(F.expr(f"array({scores_sql}) AS scores"))
            .selectExpr(
                *key_columns,
                f"element_at(array({labels_sql}), {argmax_sql}) AS prediction",
            )
        )
