"""Profile text columns before choosing their types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.functions.parsing import NUMBER_PATTERN
from orbitmart.functions.text import sql_text


def profile_text(df: DataFrame) -> DataFrame:
    """Compute exact row, null, empty, distinct and numeric counts and the max length per column.

    All columns are profiled in one scan. Values are pre-aggregated before the shuffle, so a
    constant column costs one row per task and the regex is evaluated once per distinct value.
    """
    columns_sql = ", ".join(f"`{column}`" for column in df.columns)
    names_sql = ", ".join(map(sql_text, df.columns))
    value_counts = (
        df.selectExpr(f"posexplode(array({columns_sql})) AS (place, value)")
        .groupBy("place", "value")
        .agg(F.count("*").alias("copies"))
    )
    # Zero-count placeholder rows give every column a result even when the table is empty.
    placeholders = df.sparkSession.range(
        0, len(df.columns), numPartitions=1
    ).selectExpr("int(id) AS place", "string(NULL) AS value", "0L AS copies")
    metrics = {
        "row_count": "sum(copies)",
        "null_count": "sum(if(value IS NULL, copies, 0))",
        "empty_count": "sum(if(value = '', copies, 0))",
        "distinct_count": "count(value)",
        "number_count": f"sum(if(value RLIKE r'{NUMBER_PATTERN}', copies, 0))",
        "max_length": "max(length(value))",
    }
    return (
        value_counts.unionByName(placeholders)
        .groupBy("place")
        .agg(
            *(F.expr(f"{metric_sql} AS {name}") for name, metric_sql in metrics.items())
        )
        .selectExpr(f"array({names_sql})[place] AS column_name", *metrics)
    )
