"""Dimension tables that map a column's labels (``description``) to surrogate keys (``id``)."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.operators.checks import IntegrityError
from orbitmart.operators.joins import join_lookup
from orbitmart.operators.numbering import assign_ids_per_group
from orbitmart.operators.rows import union_with_source


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name and its column names in the source, facts and decoded facts."""

    table: str
    source: str
    key: str
    label: str


Members = Mapping[Dimension, DataFrame]


def distinct_labels(df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Return distinct ``dimension`` and ``description`` pairs, including nulls, in one scan."""
    label_structs = ", ".join(
        f"struct('{dim.table}' AS dimension, `{dim.source}` AS description)"
        for dim in dimensions
    )
    return df.selectExpr(f"inline(array({label_structs}))").distinct()


def union_members(members: Members) -> DataFrame:
    """Union the dimension tables, tagging each row with its table name in ``dimension``."""
    return union_with_source(
        {dim.table: dim_df for dim, dim_df in members.items()}, "dimension"
    )


def assign_surrogate_keys(
    labels_df: DataFrame, last_ids: Mapping[Dimension, int]
) -> Members:
    """Assign ids to the output of ``distinct_labels``, continuing from each dimension's last id.

    Labels are numbered in code point order with nulls last, so the ids are deterministic.
    """
    offsets = {dim.table: last_id for dim, last_id in last_ids.items()}
    numbered_dfs = assign_ids_per_group(
        labels_df, "dimension", ["description"], offsets
    )
    return {
        dim: numbered_dfs[dim.table].select("description", "id") for dim in last_ids
    }


def deduplicate_members(dim_df: DataFrame) -> DataFrame:
    """Deduplicate a dimension table by label, keeping the lowest id."""
    return dim_df.groupBy("description").agg(F.min("id").alias("id"))


def encode(df: DataFrame, members: Members) -> DataFrame:
    """Add each dimension's key, or null for a null or unknown label. Labels must be unique."""
    encoded_df = df
    for dim, dim_df in members.items():
        lookup_df = dim_df.selectExpr(
            f"description AS {dim.source}", f"id AS {dim.key}"
        )
        encoded_df = join_lookup(encoded_df, lookup_df, [dim.source], key_source=df)
    return encoded_df


def decode(
    facts: DataFrame, members: Members, required: Collection[Dimension] = ()
) -> DataFrame:
    """Add each dimension's label, dropping facts with no match in a ``required`` dimension."""
    decoded_df = facts
    for dim, dim_df in members.items():
        lookup_df = dim_df.selectExpr(
            f"id AS {dim.key}", f"description AS {dim.label}", "id AS _id"
        )
        decoded_df = join_lookup(decoded_df, lookup_df, [dim.key], key_source=facts)
        decoded_df = (
            decoded_df.where("_id IS NOT NULL") if dim in required else decoded_df
        ).drop("_id")
    return decoded_df


def find_unused_members(facts: DataFrame, members: Members) -> DataFrame:
    """Return the rows of each ``dimension`` that no fact references, scanning the facts once."""
    key_structs = ", ".join(
        f"struct('{dim.table}' AS dimension, {dim.key} AS id)" for dim in members
    )
    referenced_keys = facts.selectExpr(f"inline(array({key_structs}))").distinct()
    return union_members(members).join(
        referenced_keys, ["dimension", "id"], "left_anti"
    )


def filter_by_member(
    facts: DataFrame, key: str, dim_df: DataFrame, label: str
) -> DataFrame:
    """Return the facts whose ``key`` references the member with exactly this label.

    The id is looked up first, so the fact scan gets a literal predicate for file skipping.
    Raises ``IntegrityError`` if more than one member has the label.
    """
    ids = [
        row.id
        for row in dim_df.where(F.col("description") == label).select("id").take(2)
    ]
    if len(ids) > 1:
        raise IntegrityError(f"The label {label!r} names more than one member.")
    return facts.where(F.col(key).isin(ids))
