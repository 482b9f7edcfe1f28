"""Generate a small random market dataset with skewed keys, ties, boundary values and malformed records.

All data is synthetic, including the corrupted cells and pages.
"""

import json
import random
from datetime import timedelta

from bellsift.sources.exchange import EXPECTED_HEADERS
from bellsift.sources.tables import (
    CUMULATIVE_CELLS,
    DAILY_CELLS,
    EXCHANGE_CELLS,
    FLAG_CELLS,
)
from tests.support import made_up
from tests.support.made_up import after_open, day

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_SYMBOLS = ["", "hot", "HOT ", "A,B", 'Q"Q', "A/B", "É", "Ａ", "😀"]
SYMBOLS = [f"S{number:02d}" for number in range(24)] + EDGE_CASE_SYMBOLS
SESSION_OFFSETS = [offset for offset in range(36) if day(offset).weekday() < 5]
INVALID_NUMBERS = [
    None,
    "",
    "-",
    "N/A",
    "1e4",
    "-5",
    "+5",
    " 70",
    "70\n",
    "７０",
    "1|2",
    "9" * 20,
]

TEXT_WRAPPERS = [
    "{}",
    " {}\n",
    "&nbsp;{}&#160;",
    "<b> {} </b><i></i>",
    "<!-- <td>9</td> -->{}<script>document.write('</td></tr>')</script>",
    '<a title="a > b <td>" href=x>{}</a>',
    "<div><div>{}</div></div>",
    "\u2003{}&ThinSpace;",
]
GRID_WRAPPERS = [
    '<td><div class="dash-cell-value">{}</div></td>',
    '<td class="x"><div class="unfocused dash-cell-value cell-markdown"><p>{}⭐</p><p>more</p>\n</div></td>',
    "<TD><DIV class='dash-cell-value-box'>no</DIV><div title='class=\"x\"' CLASS=dash-cell-value>{}</div>after</TD>",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>Bad gateway</html>",
    "{'data': {}}",
    '{"data":{"running_trade":[{"code":"HOT","trade_number":1}',
    '{"data":{"running_trade":[{"code":"HOT","trade_number":1}]}',
    '{"data":{"running_trade":[{"code":"HOT"}]}} and more',
    '{"data":{"running_trade":[{"code":"HOT"}]}},{}',
]
EMPTY_BODIES = [
    "{}",
    '{"data":null}',
    '{"data":{}}',
    '{"data":{"running_trade":null}}',
    ' {"data":{"running_trade":[]}}\n',
]


class _MarketDataGenerator(random.Random):
    def rarely(self, probability=0.04):
        return self.random() < probability

    def symbol(self):
        return (
            "HOT"
            if self.rarely(1 / 3)
            else None if self.rarely(0.02) else self.choice(SYMBOLS)
        )

    def session(self):
        return (
            SESSION_OFFSETS[3] if self.rarely(1 / 3) else self.choice(SESSION_OFFSETS)
        )

    def number(self, values, separator, invalid_rate=0.04):
        return (
            self.choice(INVALID_NUMBERS)
            if self.rarely(invalid_rate)
            else f"{self.choice(values):,}".replace(",", separator)
        )

    def print_cells(self):
        return {
            "code": self.symbol(),
            "trade_action": self.choice(
                ["buy"] * 12 + ["sell"] * 3 + ["BUY", "buy ", None]
            ),
            "price_change": self.choice(
                ["+1.00%", "-2.50%", "-2.50%", "−1.00%", "-", "", None]
            ),
            "price": self.number([59, 60, 999, 1000, 1250, 1250], ","),
            "lot": self.number(
                [
                    0,
                    999,
                    1000,
                    4999,
                    5000,
                    5000,
                    5000,
                    12_500,
                    45_000,
                    2 ** self.randrange(24),
                ],
                ",",
            ),
        }

    def trade_print(self):
        session = self.session()
        # Some trades fall around midnight in the market time zone, 15 hours after the open.
        traded_at = after_open(
            session * 86_400
            + self.choice([0, 0, 53_880])
            + 30 * self.randrange(12)
            + self.choice([0, 0, 1e-6])
        )
        delay = self.choice(
            [0, 1, 1, 1, 60, 600, -600, 600.000001, 3600, -3600, 3600.000001, 200_000]
        )
        return self.print_cells() | {
            "run_date": day(session),
            "trade_number": self.choice(
                [
                    None,
                    7,
                    self.randrange(500),
                    self.randrange(10**12),
                    self.randrange(10**12),
                ]
            ),
            "traded_at": None if self.rarely() else traded_at,
            "received_at": traded_at + timedelta(seconds=delay),
        }

    def feed_record(self, trade_number):
        record = dict(
            zip(
                ["code", "action", "change", "price", "lot"],
                self.print_cells().values(),
            ),
            trade_number=trade_number,
        )
        extra_fields = {
            "LotSize": 100,
            "odd_lot": True,
            "Code": "X",
            "note": 'é "quoted"',
            "never": None,
        }
        return {
            key: value for key, value in record.items() if not self.rarely(0.02)
        } | {key: value for key, value in extra_fields.items() if self.rarely()}

    def drain(self, drain_id):
        request = {"drain_id": drain_id, "run_date": day(self.randrange(3))}
        request |= {"min_lot": 1000, "price_from": 1000} if drain_id % 4 == 0 else {}
        cursor, pages = None, []
        for _ in range(self.randrange(7)):
            last_trade_number = self.randrange(12)
            for _ in range(self.choice([1, 1, 1, 2])):
                records = [
                    self.feed_record(number)
                    for number in (
                        *self.sample(range(300), self.randrange(25)),
                        last_trade_number,
                    )
                ]
                pages.append(
                    request
                    | {
                        "cursor_sent": cursor,
                        "body": json.dumps({"data": {"running_trade": records}}),
                    }
                )
            body = self.choice(MALFORMED_BODIES + EMPTY_BODIES)
            status = self.choice([200, 200, 200, 429, None])
            pages.append(
                request | {"cursor_sent": cursor, "body": body, "http_status": status}
            )
            cursor = (
                f"0{last_trade_number}" if self.rarely() else str(last_trade_number)
            )
        return [
            *pages,
            request
            | {"cursor_sent": cursor, "body": self.choice([*EMPTY_BODIES, None])},
        ]

    def quote_cells(self):
        numeric_values = {
            "penutupan": [0, 59, 60, 100, 101, 102, 110, 1250],
            "terendah": [0, 60],
            "tertinggi": [0, 100, 100, 1250],
            "volume": [0, 150, 250, 1000, 1000, 3000, 10**8],
            "nilai": [0, 1, 20_000, 20_000, 100_000],
            "non_regular_volume": [0, 50, 600, 2000, 3001],
            "non_regular_value": [
                0,
                20_000,
                60_000,
                65_000,
                202_000,
                300_000,
                10**18 - 1,
                123_456_789_012_345_678,
            ],
            "non_regular_frequency": [1, 3, 5, 6, 1200],
            "offer_volume": [0] + [100] * 9,
            "bid_volume": [0] + [100] * 9,
        }
        dates = [
            "05 September 2025",
            "1 Mei 2025",
            "31 Februari 2025",
            "05 AGUSTUS 2025",
            "05 Mei 25",
            "1 Mei 0000",
            "",
            None,
        ]
        text_values = [
            "1.234",
            "",
            None,
            " padded ",
            'a,"b"',
            "two\nlines",
            "crlf\r\nend\r",
            "back\\slash\\",
            "#é😀",
        ]
        return {
            cell: self.number(choices, ".", 0.01)
            for cell, choices in numeric_values.items()
        } | {
            "kode_saham": self.symbol(),
            "tanggal_perdagangan_terakhir": self.choice(dates),
            "frekuensi": self.choice(text_values),
            "selisih": self.choice(text_values),
        }

    def exchange_page(self):
        column_order = self.sample(
            range(len(EXPECTED_HEADERS)), len(EXPECTED_HEADERS)
        ) + self.choice([[], [], [3]])
        headers = [EXPECTED_HEADERS[index] for index in column_order]
        quotes = [
            made_up.DEFAULT_QUOTE | self.quote_cells()
            for _ in range(self.choice([0, 3, 12, 12]))
        ]
        rows = [
            [
                (quote[EXCHANGE_CELLS[index]] or "").replace("\r", "")
                for index in column_order
            ]
            for quote in quotes
        ]
        match self.randrange(9):
            case 0:
                headers[5] = "Renamed &amp; moved"
            case 1:
                headers += ["No", "Zeta", "Alpha", "Zeta"]
            case 2:
                rows += [["no data"], []]
            case 3:
                rows += [["1"] * 30]
        html = made_up.make_exchange_html(
            rows,
            headers,
            lambda value: f"<td>{self.choice(TEXT_WRAPPERS).format(value)}</td>",
            self.choice(
                [
                    "Sep 2025",
                    "\n <b>Sep</b>&nbsp; <div>2025</div> ",
                    "<b>Sep</b><b>2025</b>",
                    "Oct 2025",
                    "",
                ]
            ),
        )
        decoy = '<div class="mx-calendar-header x">no</div><table data-id="vgt-table"><tbody><tr></tr></tbody></table>'
        html = self.choice(
            [html.replace("<body>", f"<body>{decoy}")] * 9
            + [None, "<h1>502</h1>", html.replace("thead", "tfoot")]
        )
        return {
            "run_date": day(self.choice([0, 1, 40])),
            "fetched_at": after_open(self.choice([0, 2_559_599.9, 2_559_600])),
            "html": html,
        }

    def view(self):
        return {
            "summary_mode": self.choice(["daily", "cumulative"] * 9 + ["weekly", ""]),
            "flow_method": self.choice(
                ["non-retail", "market maker"] * 9 + ["Non-Retail"]
            ),
            "liquid_only": self.rarely(0.4),
        }

    def grid_cells(self):
        if self.rarely(0.02):
            return {"symbol": None, "price": None}
        flows = ["0", "-0.0", "1", "0.99", "-3.25", "25.5"] * 8 + [
            "<0.01",
            "1,250",
            "1.",
            "",
            None,
        ]
        return (
            {
                "symbol": self.symbol(),
                "price": self.number(
                    [50, 51, 1250, 1250], self.choice([""] * 9 + [","])
                ),
            }
            | {
                cell: self.choice(["v", "v", "", "V", " v", None])
                for cell in FLAG_CELLS
            }
            | {cell: self.choice(flows) for cell in (*DAILY_CELLS, *CUMULATIVE_CELLS)}
        )

    def grid_page(self):
        headers = self.sample(
            ["symbol", "price", "likuid", "%1d", "dn-0", "dn_0", "cn-5", "other"], 8
        )
        filler_values = [
            "v",
            "",
            "&lt;0.01",
            "-3.25",
            "A &amp;amp; B",
            "&#x41;&#66;&eacute;&#150;&#39;&bogus;",
            "X ⭐",
            "a <b>b</b> c",
        ]
        records = [self.grid_cells() for _ in range(self.choice([0, 6, 12, 12]))]
        rows = [
            [
                (
                    row[name] or ""
                    if name in ("symbol", "price")
                    else self.choice(filler_values)
                )
                for name in headers
            ]
            for row in records
        ]
        rows += self.choice(
            [[], rows[:2], [[]], [row[:3] for row in rows[:1]] * 2] * 3 + [[["1"] * 9]]
        )
        session = day(self.choice([0, 1, 40]))
        titles = [f"Market <b>summary</b>&nbsp;[{session}] "] * 12 + [
            "Market summary",
            f"[2025-02-30] [{session}]",
            "",
        ]

        def render_cell(value):
            if self.rarely(0.02):
                return "<td>bare</td>"
            return self.choice(GRID_WRAPPERS).format(
                self.choice(TEXT_WRAPPERS).format(value)
            )

        html = made_up.make_grid_html(rows, headers, self.choice(titles), render_cell)
        html = html.replace(
            "<body>",
            '<script>"<tr><td>"</script><body><label>[2026-01-31]</label><!-- <tr> -->',
        )
        misplaced_label_html = html.replace(
            '<div class="card">', "<div></div></div><div><div>"
        )
        return self.view() | {
            "html": self.choice(
                [html] * 15
                + [
                    None,
                    "<h1>502</h1>",
                    misplaced_label_html,
                    html.replace(' data-dash-column="other"', ""),
                ]
            ),
            "fetched_at": after_open(self.choice([0, 53_999.999999, 54_000])),
            "ticked": self.choice(
                [
                    None,
                    "rows:1/4/7",
                    "rows: 3/1/3 :9",
                    "rows:0",
                    "rows:",
                    "1/2",
                    "rows:1//2",
                    "rows:1/x",
                    "r:\t1",
                ]
            ),
        }

    def detail_page(self):
        extra_elements = [
            '<div id="balance-position-chart"></div>',
            "<p ID='balance-position-chart'></p>",
            '<a href="#balance-position-chart" data-id="balance-position-chart" title=\' id="price-chart"\'></a>',
            '<img src="/logo.png" alt="logo">',
            '<img alt="two\nlines &amp; a > b" src="data:image/png;base64,QUJD">',
            "<img src='data:image/jpeg;base64,QQ==' alt>",
            '<img src="data:image/gif;base64,QUI">',
            '<img data-src="data:image/png;base64,QUI=" src="data:image/png;base64," alt="">',
            '<img src="data:image/svg+xml;base64,QUI=">',
        ]
        parts = [
            f"<!-- {part} -->" if self.rarely() else part
            for part in (*made_up.DETAIL_PARTS, *self.sample(extra_elements, 3))
        ]
        body = self.choice(
            ['<body class="a  dark-mode\n">', "<body id=x class=open>"] * 9
            + ["<body>", '<body class=" ">']
        )
        return {
            "symbol": self.symbol() or "",
            "fetched_at": after_open(
                self.choice([0, 3, 10]) * 86_400 + self.choice([53_999, 54_000])
            ),
            "html": None if self.rarely() else made_up.make_detail_html(parts, body),
        }

    def shot_file(self):
        names = [
            f"{self.symbol()}_{kind}"
            for kind in ("tc_overview", "tc_detail", "bp", "pc")
        ]
        names += ["nr_daily", "m_cummulative"]
        folder = self.choice(["", "screenshot/", "D:\\runs\\", "old/copy/"])
        return {
            "file_path": f"{folder}{day(self.session())}_{self.choice(names)}.png",
            "modified_at": after_open(self.randrange(3)),
        }

    def page_shot(self):
        screenshot = self.shot_file()
        return screenshot | {
            "file_path": screenshot["file_path"].replace(
                str(day(3)), self.choice(["01-9-2025", "", str(day(3))])
            )
        }

    def receipt(self):
        return {
            "run_date": day(self.session()),
            "message_no": self.choice([None, -1, 1, 1, 9999, *range(1, 12)]),
            "sent_at": after_open(self.randrange(4)),
            "outcome": self.choice(
                [
                    "delivered",
                    "DELIVERED",
                    "delivered ",
                    "",
                    None,
                    *["timeout", "rejected"] * 4,
                ]
            ),
        }

    def tab(self, tab_id):
        headers = self.choice(
            [
                ["date", "symbol", "price"],
                ["symbol", "date", "Penutupan", None],
                ["Penutupan", "date", "symbol", "price", "date"],
            ]
            * 3
            + [["Date", "symbol"], [], None]
        )
        dates = ["2024-09-05", "05-9-2024", "5-09-2024", "2024-09-06"] * 3 + [
            "2024-9-5",
            "31-2-2024",
            "#REF!",
            None,
        ]
        values = {"date": dates, "symbol": ["HOT", "HOT", "hot", "S01", "", None]}
        rows = [
            [
                self.choice(values.get(header, ["100", "250", "007", "1,250", ""]))
                for header in headers or ["x"]
            ]
            for _ in range(15)
        ]
        rows += [headers, None, [], ["", None], rows[0][:2], [*rows[1], "beyond"]]
        tab_name = self.choice(["Daily", "> 5000 Lot"])
        sheet_rows = [
            {"tab_id": tab_id, "tab_name": tab_name, "row_no": row_no, "cells": cells}
            for row_no, cells in enumerate([headers, *rows], 1)
        ]
        return sheet_rows[1:] if tab_id == 2 else sheet_rows + sheet_rows[:3]

    def landed(self, rows, id_column):
        """Shuffle the rows in place and return them with IDs that have both small and large gaps."""
        self.shuffle(rows)
        return [
            row | {id_column: index * 7 + index // 50 * 2**21}
            for index, row in enumerate(rows)
        ]


def tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _MarketDataGenerator(seed)
    prints = [generator.trade_print() for _ in range(2500)]
    tied_prints = [
        {"run_date": day(40), "code": code, "price_change": None}
        for code in ("TWIN", "TWIN-2", "TWIN-3")
    ]
    grid_rows = [
        generator.view()
        | generator.grid_cells()
        | {"run_date": day(generator.session())}
        for _ in range(1200)
    ]
    raw_tables = {
        "trade_prints": generator.landed(prints + prints[:50] + tied_prints, "row_id"),
        "feed_pages": generator.landed(
            [page for drain_id in range(24) for page in generator.drain(drain_id)],
            "page_id",
        ),
        "exchange_rows": generator.landed(
            [
                generator.quote_cells() | {"run_date": day(generator.session())}
                for _ in range(2500)
            ],
            "row_id",
        ),
        "exchange_pages": generator.landed(
            [generator.exchange_page() for _ in range(50)], "page_id"
        ),
        "screener_rows": generator.landed(grid_rows + grid_rows[:60], "row_id"),
        "screener_pages": generator.landed(
            [generator.grid_page() for _ in range(80)], "page_id"
        ),
        "detail_pages": generator.landed(
            [generator.detail_page() for _ in range(120)], "page_id"
        ),
        "shot_files": [generator.shot_file() for _ in range(1500)],
        "sheet_rows": [row for tab_id in range(14) for row in generator.tab(tab_id)],
        "page_shots": [generator.page_shot() for _ in range(3000)],
        "delivery_receipts": generator.landed(
            [generator.receipt() for _ in range(1500)], "receipt_id"
        ),
    }
    # Set some fetch timestamps to the last microsecond of the market date, and some to the first of the next.
    for index, row in enumerate(raw_tables["exchange_rows"][::5]):
        row["fetched_at"] = after_open(
            (row["run_date"] - day(0)).days * 86_400 + 54_000 - index % 2 / 1e6
        )
    return raw_tables
