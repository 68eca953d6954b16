"""Compare compute_column_sums with Spark's built-in aggregates over exploded cells, using synthetic data."""

import random

import pytest
from pyspark.sql.functions import col, explode, expr, get, posexplode, split

from touchline.functions.cells import as_decimal, as_text
from touchline.functions.column_sums import compute_column_sums

CELLS = ["", "N/A", "x", "1d", "0", "-0.0", "7.", ".25", "+1,234.5", "-3", "2.5e2"]


def test_column_sums_match_aggregates_over_exploded_cells(spark):
    rng = random.Random(0)
    rows = [
        (
            row_id,
            [
                "\n".join([*rng.choices(CELLS, k=3), "0.1"])
                for _ in range(1 + row_id % 7)
            ],
            row_id % 4 or None,
        )
        for row_id in range(40)
    ]
    tables_df = spark.createDataFrame(
        rows, "id int, lines array<string>, partner_at int"
    )
    sums = tables_df.select(
        "id", posexplode(compute_column_sums(col("lines"), col("partner_at")))
    ).collect()
    aggregates = (
        "count(*)",
        "count(text)",
        "count(x)",
        "sum(IF(x IS NULL, 0, length(split_part(text, '.', 2))))",
        "count_if(x = 0)",
        "count_if(x < 0)",
        "sum(abs(x))",
        "var_pop(x) * count(x)",
        "count(x + y)",
        "covar_pop(x, y) * count(x + y)",
    )
    cells_df = (
        tables_df.withColumn("line", explode("lines"))
        .withColumn("cells", split("line", "\n"))
        .select(
            "id", as_decimal(get("cells", "partner_at")).alias("y"), posexplode("cells")
        )
        .withColumns({"text": as_text(col("col")), "x": as_decimal(col("col"))})
    )
    expected = cells_df.groupBy("id", "pos").agg(*map(expr, aggregates)).collect()
    assert {row[:2]: list(row.col) for row in sums} == {
        row[:2]: pytest.approx([value or 0 for value in row[2:]], abs=1e-9)
        for row in expected
    }
    assert {row.col.squares for row in sums if row.pos == 3} == {0}
