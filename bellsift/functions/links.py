"""Build symbol detail page URLs and report screenshot paths."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, transform, when

from bellsift.functions import ColumnOrName
from bellsift.functions.text import (
    render_template,
    string_array_literal,
    lookup_constant,
)

DEFAULT_LINK_BASE = "https://screen.example"

# Screenshot file name components: a symbol's four charts and a grid report's two methods, in
# attachment order, and the file name label for each grid report.
CHART_KINDS = ("tc_overview", "tc_detail", "bp", "pc")
GRID_KINDS = ("nr", "m")
GRID_FILENAME_LABELS = {"daily": "daily", "cumulative": "cummulative"}
CHART_FILENAME_TEMPLATE = "{day}_{symbol}_{kind}.png"
GRID_FILENAME_TEMPLATE = "{run_date}_{kind}_{word}.png"
SCREENSHOT_DIR = "screenshot/"


def detail_link(base_url: str = DEFAULT_LINK_BASE) -> Column:
    """Build the detail page URL for a row's `symbol`."""
    return concat(lit(f"{base_url.rstrip('/')}/stock_detail/"), "symbol")


def chart_paths(folder: str = SCREENSHOT_DIR, day: ColumnOrName = "run_date") -> Column:
    """Build the chart screenshot paths for a row's `symbol` on `day`."""
    return transform(
        string_array_literal(CHART_KINDS),
        lambda kind: render_template(
            folder + CHART_FILENAME_TEMPLATE, kind=kind, day=day
        ),
    )


def grid_paths(folder: str = SCREENSHOT_DIR) -> Column:
    """Build the grid screenshot paths for a row's `report` and `run_date`; empty for reports without a grid."""
    label = lookup_constant(GRID_FILENAME_LABELS, "report")
    paths = transform(
        string_array_literal(GRID_KINDS),
        lambda kind: render_template(
            folder + GRID_FILENAME_TEMPLATE, kind=kind, word=label
        ),
    )
    return when(label.isNotNull(), paths).otherwise(string_array_literal([]))
