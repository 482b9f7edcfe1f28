"""Extract all HTML table cells from saved pages, for inspecting layouts that have no parser yet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode, struct

from bellsift.functions import let
from bellsift.functions.html import (
    Element,
    insert_implied_end_tags,
    tidy,
    trimmed_text_of,
)
from bellsift.runtime.sizing import repartition_for_parsing

_CELL = Element("t[hd]")


def extract_table_cells(
    pages: DataFrame, *id_columns: str, html: str = "html"
) -> DataFrame:
    """Return one row per `td` or `th`, with its page's `id_columns`. The extraction needs no shuffle.

    `table_no`, `row_no` and `col_no` are 1-based, follow document order and ignore cell spans. Rows without
    cells still count. `cell_text` concatenates the cell's trimmed text nodes, and `first_paragraph` does the
    same for its first `p`. End tags may be omitted. Pages without HTML or tables produce no rows. A nested
    table gets its own number, and its rows and cells are also counted in the enclosing table.
    """

    def explode_with_position(
        df: DataFrame, elements: Column, position_col: str
    ) -> DataFrame:
        exploded_df = df.select(
            *df.columns[:-1], posexplode(elements).alias(position_col, "part")
        )
        return exploded_df.withColumn(position_col, col(position_col) + 1)

    repartitioned_df = repartition_for_parsing(
        pages.select(struct(*id_columns).alias("page_id"), col(html).alias("part"))
    )
    tables_df = explode_with_position(
        repartitioned_df,
        let(insert_implied_end_tags(tidy("part")), Element("table").every),
        "table_no",
    )
    rows_df = explode_with_position(tables_df, Element("tr").every("part"), "row_no")
    cells = arrays_zip(
        _CELL.opening_tags("part").alias("tag"), _CELL.every("part").alias("content")
    )
    return explode_with_position(rows_df, cells, "col_no").select(
        "page_id.*",
        "table_no",
        "row_no",
        "col_no",
        col("part.tag").rlike(r"(?i)\A<th").alias("is_header"),
        trimmed_text_of("part.content").alias("cell_text"),
        trimmed_text_of(Element("p").first("part.content")).alias("first_paragraph"),
    )
