"""Test fully rendered message bodies against their expected text."""

from bellsift.plans import messages
from bellsift.sources.tables import CUMULATIVE_CELLS, DAILY_CELLS
from tests.support.compare import collect_tuples

HEADING = "<a href = 'https://screen.example/stock_detail/AAAAA'>AAAAA</a>\n\n"


def test_renders_daily_message(spark, land):
    cells = {name: f"-{i}.50" for i, name in enumerate(DAILY_CELLS)} | {
        "dn_2": None,
        "wn_4": "<0.01",
    }
    data_dir = land(
        screener_rows=[
            cells | {"price": "01250", "pinky": "v", "crossing": "", "likuid": "V"}
        ]
    )
    expected = HEADING + (
        "<b>Price</b>: 1250\n<b>1d Price Change</b>: -0.50%\n"
        "<b>pinky</b>: v\n<b>crossing</b>: \n<b>unusual</b>: \n<b>likuid</b>: V\n\n"
        "<b>NON-RETAIL</b>\n"
        "<b>d-0</b>: -1.50%\n<b>d-1</b>: -2.50%\n<b>d-2</b>: %\n<b>d-3</b>: -4.50%\n<b>d-4</b>: -5.50%\n\n"
        "<b>w-1</b>: -6.50%\n<b>w-2</b>: -7.50%\n<b>w-3</b>: -8.50%\n<b>w-4</b>: <0.01%"
    )
    assert collect_tuples(messages.msg_accumulation_daily(spark, data_dir), "body") == [
        (expected,)
    ]


def test_renders_cumulative_message(spark, land):
    cells = {name: f"{i}.25" for i, name in enumerate(CUMULATIVE_CELLS)} | {
        "unusual": "v"
    }
    data_dir = land(
        screener_rows=[
            cells | {"summary_mode": "cumulative", "flow_method": "market maker"}
        ]
    )
    expected = HEADING + (
        "<b>Price</b>: 100\n<b>3d Price Change</b>: 0.25%\n<b>5d Price Change</b>: 1.25%\n"
        "<b>10d Price Change</b>: 2.25%\n<b>20d Price Change</b>: 3.25%\n"
        "<b>pinky</b>: \n<b>crossing</b>: \n<b>unusual</b>: v\n<b>likuid</b>: \n\n"
        "<b>MARKET MAKER</b>\n<b>cn-3</b>: 4.25%\n<b>cn-5</b>: 5.25%\n<b>cn-10</b>: 6.25%\n<b>cn-20</b>: 7.25%\n"
    )
    assert collect_tuples(
        messages.msg_accumulation_cumulative(spark, data_dir), "body"
    ) == [(expected,)]


def test_non_regular_message_rounds_half_to_even(spark, land):
    regular = {
        "penutupan": "1.200",
        "tertinggi": "1.251",
        "volume": "123.450",
        "nilai": "1.000.400",
    }
    non_regular = {
        "non_regular_volume": "1.000.200",
        "non_regular_value": "1.250.750.100",
        "non_regular_frequency": "2",
    }
    data_dir = land(exchange_rows=[regular | non_regular | {"frekuensi": "1.024"}])
    expected = HEADING + (
        "<b>Last Price</b>: 1200\n<b>Highest Price</b>: 1251\n<b>Avg Non Reg Price</b>: 1250 (-0.0%)\n\n"
        "<b>Volume</b>: 1,234 Lot\n<b>Value</b>: Rp1,000,400\n<b>Frekuensi</b>: 1.024\n\n"
        "<b>Non Reg Volume</b>: 10,002 Lot\n<b>Non Reg Value</b>: Rp1,250,750,100\n"
        "<b>Non Reg Frekuensi</b>: 2\n<b>Non Reg Value Ratio</b>: 1,250.2x"
    )
    assert collect_tuples(
        messages.msg_nonreg_symbol(spark, data_dir), "report", "body"
    ) == [("non_regular", expected)]
