"""A small market dataset of edge cases. All prices, feed responses, headlines and chat replies are synthetic."""

import json
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np

from tests.helpers import make_price_rows, weekdays

NAN, INF = float("nan"), float("inf")
DAYS = weekdays(170)
HEADER_A = "Date,Open,High,Low,Close,Volume"
HEADER_B = "timestamp,open,high,low,close,volume"
NOON = datetime(2023, 3, 11, 12)


def make_chat_reply(content):
    return json.dumps(
        {
            "choices": [
                {"message": {"content": content}},
                {"message": {"content": "positive"}},
            ]
        }
    )


def _make_prices():
    rng = np.random.default_rng(5)
    market_returns = rng.normal(0.001, 0.02, len(DAYS))

    def simulate_closes(loading, noise_std):
        return np.round(
            100
            * np.cumprod(
                1 + loading * market_returns + rng.normal(0, noise_std, len(DAYS))
            ),
            2,
        ).tolist()

    base = simulate_closes(1, 0.003)
    halted = simulate_closes(0, 0.02)
    dirty = simulate_closes(0, 0.02)
    halted[75:150] = [halted[75]] * 75
    dirty[0] = None
    dirty[3] = INF
    dirty[30] = NAN
    dirty[31] = None
    dirty[140] = 0.0
    dirty[150] = -1.0
    rows = (
        make_price_rows("AAA", base)
        + make_price_rows("TWIN", base)
        + make_price_rows("ANTI", simulate_closes(-1, 0.005))
    )
    rows += (
        make_price_rows("ＡＢ", simulate_closes(1, 0.008))
        + make_price_rows("😀", simulate_closes(1, 0.008))
        + make_price_rows("HALT", halted)
    )
    rows += (
        make_price_rows("GAPS", dirty)
        + make_price_rows("FLAT", [7.1] * 100)
        + make_price_rows("SHORT", [5.0])
    )
    rows += make_price_rows("DOUBLING", [2.0**power for power in range(-60, 5)])
    rows += make_price_rows(
        "LATE", simulate_closes(0, 0.02)[:72], DAYS[77:100] + DAYS[101:150]
    )
    rows += make_price_rows("AAA", base[:50]) + make_price_rows(
        "AAA", [close / 2 for close in base[:9]], load=4
    )
    rows += make_price_rows("AAA", base[:5], load=9) + make_price_rows(
        "AAA", [1.0, None, base[2]], rank=1, load=0
    )
    rows += make_price_rows(
        "ONLYB", simulate_closes(0, 0.02)[:80], rank=1
    ) + make_price_rows("THIRD", [1.0, 2.0], rank=2)
    for invalid_date in [
        None,
        "",
        "2023-02-30",
        "2023-1-5",
        " 2023-01-03",
        "2023-01-03\n",
        "2023-01-3T",
        "0000-01-01",
    ]:
        rows += [
            (symbol, invalid_date, 1.0, 0.5, 2.0, 1.0, -5, 0, 2, NOON)
            for symbol in ("AAA", "UNDATED")
        ]
    ties = [(None, 1.0, 3), (NAN, 0.5, 3), (2.0, 9.0, None), (2.0, 9.0, 2**40)]
    return rows + [
        ("", "2023-01-02", open_price, 1.0, 1.0, close, volume, 0, 1, NOON)
        for open_price, close, volume in ties
    ]


def _make_feed_responses():
    csv_lines = [
        "2023-08-28,1,2,0.5,101.5,100",
        "",
        "2023-08-28,1,2,0.5,101.5,100",
        "2023-08-29,N/A,,-3.25,4,999999999999999999.0",
        "2023-01-02,1,1,1,1,-1",
        HEADER_A,
        "2023-02-29,1,1,1,1,1",
        "2023-08-30,1e3,1,1,1,1",
        "2023-08-30,.5,1,1,1,x",
        "2023-08-30,1,1,1, 1,1",
        "2023-08-30,1,1,1,١,1",
        "2023-08-30,1,1,1,1,1.5",
        "2023-08-30,1,1,1,1,1234567890123456789",
        "2023-08-30,1,1,1,1,1,",
        ",,,,,",
        " ",
        "2023-08-30,1,1",
    ]
    responses = [
        ("a", "AAA", 500, f"{HEADER_A}\n2023-09-01,1,1,1,1,1"),
        ("a", "AAA", 200, "\n".join([HEADER_A, *csv_lines])),
        ("a", "AAA", None, None),
        (
            "b",
            "AAA",
            200,
            f"{HEADER_B}\r\n2023-08-31,1,2,1,99,5\r\n\r\n2023-08-28,7,7,7,7,7\r\n2023-09-01,1,2,1,9,5\r",
        ),
        ("a", "ONLYB", 200, f"{HEADER_A}\n{DAYS[40]},1,1,1,,1\n"),
        (
            "a",
            "TWIN",
            200,
            "Note,Close,Date,Volume,Low,High,Open,Close,\nx y,90,2023-08-28,5,1,3,2,,z\nx,1,2,3\n",
        ),
        ("a", "A/B %2F+é", 200, f"{HEADER_A}\n2023-08-28,1,1,1,1,1"),
        ("a", "AAA ", 200, f"{HEADER_A}\n2023-08-28,2,2,2,2,2"),
        ("a", "TWIN  ", 200, f"{HEADER_A}\n2023-08-28,3,3,3,3,3"),
        ("a", "", 200, f"{HEADER_A}\n2023-08-28,4,4,4,N/A,N/A"),
        ("a", "007", 200, f"{HEADER_A}\r\n2023-08-28,5,5,5,5,5\r\n"),
        ("b", "ANTI", 200, HEADER_A),
        ("b", "ANTI", 200, '{\n  "Note": "made-up notice"\n}'),
        ("b", "ANTI", 200, ""),
        ("b", "ANTI", 200, None),
        ("b", "ANTI", 200, HEADER_B),
        ("a", "ANTI", 200, f"\ufeff{HEADER_A}\n2023-08-28,1,1,1,1,1"),
        ("A", "ANTI", 200, f"{HEADER_A}\n2023-08-28,1,1,1,1,1"),
    ]
    return [
        (10 + i, source, symbol, NOON + timedelta(hours=i), status, body)
        for i, (source, symbol, status, body) in enumerate(responses)
    ]


_PORTFOLIO_WEIGHTS = {
    1: {"AAA": 0.25, "ANTI": 0.5},
    2: {"AAA": 1.0},
    3: {"AAA": 0.5, "TWIN": 0.5},
    4: {"AAA": 60.0, "NONE": 40.0, "aaa": 0.0},
    5: {"HALT": None, "FLAT": NAN},
    6: {"AAA": 0.7, "ANTI": -0.7, "LATE": INF},
    7: {"AAA": 0.1, "ANTI": 0.2, "HALT": 0.2, "GAPS": 0.1, "ＡＢ": 0.2, "😀": 0.2},
    8: {"LATE": 0.5, "DOUBLING": 0.5},
    9: {"AAA": 0.4, "GAPS": 0.6},
    10: {"ANTI": 0.4, "😀": 0.5},
    11: {"DOUBLING": 1.0},
}


def _make_holdings():
    rows = [
        (portfolio_id, *position)
        for portfolio_id, weights in _PORTFOLIO_WEIGHTS.items()
        for position in weights.items()
    ]
    return [*rows, (1, "AAA", 0.25)]


def _make_covariances():
    covariances = {
        (portfolio_id, a, b): 0.04 if a == b else 0.01
        for portfolio_id in (1, 2, 3, 5, 6, 7, 9, 10, 99)
        for a, b in product(
            [*_PORTFOLIO_WEIGHTS.get(portfolio_id, []), "SOLD"], repeat=2
        )
    }
    covariances |= {
        (3, "AAA", "TWIN"): 0.04,
        (3, "TWIN", "AAA"): 0.04,
        (1, "AAA", "ANTI"): -0.02,
        (10, "😀", "😀"): NAN,
    }
    covariances |= {(6, "AAA", "ANTI"): 0.5, (6, "ANTI", "AAA"): 0.5}
    del covariances[9, "GAPS", "AAA"]
    rows = [(*key, cov) for key, cov in covariances.items()]
    return rows + rows[:5]


def _make_headlines():
    day = NOON.date()
    headlines = [
        ("AAA", day, NOON, "STRONG, strong-ish RÉCORD; weak2weak isn't"),
        (
            "AAA",
            day,
            NOON + timedelta(microseconds=1),
            "  Рост\tmeeting\nrecord strong 😀 ",
        ),
        ("AAA", day, NOON - timedelta(hours=24), "123 !"),
        ("AAA", day, NOON - timedelta(hours=24, microseconds=1), "\t"),
        ("AAA", day, NOON - timedelta(seconds=1.5), "   "),
        ("AAA", day, NOON + timedelta(days=2, hours=11), "weak"),
        ("AAA", day, NOON + timedelta(days=2, hours=12), "weak"),
        ("AAA", day + timedelta(days=3), NOON, "weak weak"),
        ("AAA", None, NOON, "strong"),
        (None, day, NOON, "weak market"),
        (None, day + timedelta(days=1), NOON, "strong market"),
        ("TWIN", day, NOON, None),
        ("TWIN", day, NOON, ""),
        ("ANTI", day, NOON, "strong"),
        ("GAPS", day, NOON, "word " * 5_000 + "récord"),
        ("HALT", day, NOON, "strong"),
    ]
    rows = [(100 - i, *headline) for i, headline in enumerate(headlines)]
    return rows + rows[:3]


def _make_replies():
    day = NOON.date()
    next_morning = NOON + timedelta(hours=20)
    invalid_bodies = [
        None,
        "",
        "positive",
        make_chat_reply("positive")[:-1],
        make_chat_reply("positive") + " trailing",
        make_chat_reply("positive") + "]",
        make_chat_reply("positive") + ",1",
        make_chat_reply("positive").replace('"', "'"),
        make_chat_reply(None),
        make_chat_reply(5),
        make_chat_reply(["positive"]),
        '{"error": {"message": "must be positive"}}',
        '{"choices": []}',
        f"[{make_chat_reply('positive')}]",
    ]
    replies = [
        ("AAA", day, NOON, make_chat_reply(' \t not positive\n"quoted" é 😀 \r\n')),
        ("AAA", day, NOON, make_chat_reply("Positive")),
        ("AAA", day, next_morning, " " + make_chat_reply("positively") + "\n"),
        ("AAA", date(2023, 1, 10), datetime(2023, 7, 1), make_chat_reply("negative")),
        ("TWIN", date(2023, 6, 1), datetime(2023, 5, 1), make_chat_reply("positive")),
        ("TWIN", date(2023, 8, 1), datetime(2023, 8, 1, 23, 59), make_chat_reply("")),
        ("GAPS", day, next_morning, make_chat_reply("positive")),
        ("HALT", day, next_morning, make_chat_reply("  ")),
        ("NONE", day, next_morning, make_chat_reply("positive")),
        *(("ANTI", day, next_morning, body) for body in invalid_bodies),
    ]
    return [(i, *reply) for i, reply in enumerate(replies)]
