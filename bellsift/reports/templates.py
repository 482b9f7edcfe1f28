"""Message templates, written in the HTML subset supported by chat clients.

Readers and their saved searches rely on the exact text, so two quirks are preserved: CUMMULATIVE is
misspelled, and large-trade values are labeled "Ribu" (thousand) although the unit is hundreds of rupiah.
"""

TITLES = {
    "daily": "TOP DAILY ACUM",
    "cumulative": "TOP CUMMULATIVE ACUM",
    "higher_price": "TOP NON REGULAR HIGHER PRICE",
    "non_regular": "TOP NON REGULAR TRANSACTION VALUE",
    "lot_5000": "TOP MIN 5000 LOT FILTERED",
    "lot_1000": "TOP MIN 1000 LOT PRICE > 1000 FILTERED",
}
CUSTOM_SIZE_TITLE = "TOP MIN {size.min_lot} LOT PRICE > {size.min_price} FILTERED"

SUMMARY = """\
<b>{day} - {title}</b>

{symbols}"""

SUMMARY_PART = """\
<b>{run_date} - {title}</b> ({first_pos}-{last_pos})

{symbols}"""

ACCUMULATION_SUMMARY = """\
<b>{run_date} - {title}</b>

<b>NON RETAIL</b>
{non_retail}

<b>MARKET MAKER</b>
{market_maker}"""

DAILY_SYMBOL = """\
<a href = '{link}'>{symbol}</a>

<b>Price</b>: {price}
<b>1d Price Change</b>: {pct_1d}%
<b>pinky</b>: {pinky}
<b>crossing</b>: {crossing}
<b>unusual</b>: {unusual}
<b>likuid</b>: {likuid}

<b>{flow_method:upper}</b>
<b>d-0</b>: {dn_0}%
<b>d-1</b>: {dn_1}%
<b>d-2</b>: {dn_2}%
<b>d-3</b>: {dn_3}%
<b>d-4</b>: {dn_4}%

<b>w-1</b>: {wn_1}%
<b>w-2</b>: {wn_2}%
<b>w-3</b>: {wn_3}%
<b>w-4</b>: {wn_4}%"""

CUMULATIVE_SYMBOL = """\
<a href = '{link}'>{symbol}</a>

<b>Price</b>: {price}
<b>3d Price Change</b>: {pct_3d}%
<b>5d Price Change</b>: {pct_5d}%
<b>10d Price Change</b>: {pct_10d}%
<b>20d Price Change</b>: {pct_20d}%
<b>pinky</b>: {pinky}
<b>crossing</b>: {crossing}
<b>unusual</b>: {unusual}
<b>likuid</b>: {likuid}

<b>{flow_method:upper}</b>
<b>cn-3</b>: {cn_3}%
<b>cn-5</b>: {cn_5}%
<b>cn-10</b>: {cn_10}%
<b>cn-20</b>: {cn_20}%
"""

NONREG_SYMBOL = """\
<a href = '{link}'>{symbol}</a>

<b>Last Price</b>: {close_price}
<b>Highest Price</b>: {high_price}
<b>Avg Non Reg Price</b>: {avg_nonreg_price:.0f} ({premium_pct:+.1f}%)

<b>Volume</b>: {lots:,.0f} Lot
<b>Value</b>: Rp{traded_value:,}
<b>Frekuensi</b>: {frekuensi}

<b>Non Reg Volume</b>: {nonreg_lots:,.0f} Lot
<b>Non Reg Value</b>: Rp{nonreg_value:,}
<b>Non Reg Frekuensi</b>: {nonreg_trades:,}
<b>Non Reg Value Ratio</b>: {value_ratio:,.1f}x"""

TRADE_SYMBOL = """\
<a href = '{link}'>{symbol}</a>

<b>Price</b>: {price} ({price_change})
<b>Total Count</b>: {total_count}
<b>Total Lot</b>: {total_lot:,} Lot
<b>Total Value</b>: Rp{total_value:,} Ribu

<b>Buy Count</b>: {buy_count}
<b>Sell Count</b>: {sell_count}

<b>Buy Lot</b>: {buy_lot:,} Lot
<b>Sell Lot</b>: {sell_lot:,} Lot

<b>Buy Value</b>: Rp{buy_value:,} Ribu
<b>Sell Value</b>: Rp{sell_value:,} Ribu"""
