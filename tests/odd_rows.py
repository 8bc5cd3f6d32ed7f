"""Edge-case rows for every input table. All rows, including the corrupted payloads, are synthetic test data."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import DAY, timestamp_at, message, make_stats_row, review

# Each payload is paired with its expected (url, score) or rejection reason.
PAYLOADS = [
    ('{\n  "url":"x y:z","review":"positive"\n}', ("x y:z", 1.0)),
    (' {\r\n\t"url" : "a" ,\r"review" : "negative" } \n', ("a", 0.0)),
    ('{"url":"a","review":"Positive"}', ("a", 0.0)),
    ('{"url":"a","review":"positive "}', ("a", 0.0)),
    ('{"url":"a","review":" positive"}', ("a", 0.0)),
    ('{"url":"a","review":"\\tPOSITIVE\\n"}', ("a", 0.0)),
    ('{"url":"a","review":"po\u017fitive\u00a0"}', ("a", 0.0)),
    ('{"url":"a","review":null}', ("a", 0.0)),
    ('{"url":"a","review":["positive"]}', ("a", 0.0)),
    ('{"url":"a","review":{"x":1,"x":2}}', ("a", 0.0)),
    ('{"url":"a","review":-1.5e300}', ("a", 0.0)),
    ('{"url":"a","review":"positive","x":[1],"":{},"end":0}', ("a", 1.0)),
    ('{"url":"a","review":"negative","review":"positive"}', ("a", 1.0)),
    ('{"url":"a","review":"positive","url":"b"}', ("b", 1.0)),
    ('{"url":"a","review":"positive","\\u0075rl":null}', (None, 1.0)),
    ('{"url":7,"review":"positive","url":"7"}', ("7", 1.0)),
    (
        '{"inner":{"url":"no"},"review":"\\u0070ositive","url":"\\u00e9\\/\\ud83d\\ude00"}',
        ("é/😀", 1.0),
    ),
    (
        '{"url":"e\u0301/页/\ufffd/😀","review":"positive"}',
        ("e\u0301/页/\ufffd/😀", 1.0),
    ),
    ('{"url":"say \\"hi\\" \\u0022 \\\\","review":"positive"}', ('say "hi" " \\', 1.0)),
    ('{"url":"\\\\u0022\\\\\\"","review":"positive"}', ('\\u0022\\"', 1.0)),
    ('{"url":"","review":""}', ("", 0.0)),
    ('{"url":"null","review":"positive"}', ("null", 1.0)),
    ('{"url":null,"review":"positive"}', (None, 1.0)),
    (
        '{"url":"a","review":"positive","comment":"' + 'long \\" ' * 20_000 + '"}',
        ("a", 1.0),
    ),
    ('{"url":"a","review":"positive"' + ',"k":1' * 5_000 + "}", ("a", 1.0)),
    ('{"url":"a"}', "missing_review"),
    ('{"url":false}', "missing_review"),
    ("{}", "missing_url"),
    ('{"URL":"a","review":"positive"}', "missing_url"),
    ('{" url":"a","review":"positive"}', "missing_url"),
    ('{"url":7,"review":"positive"}', "bad_url_type"),
    ('{"url":"a","review":"positive","url":true}', "bad_url_type"),
    ('{"url":["a"],"review":"positive"}', "bad_url_type"),
    ('{"url":"a","review":"positive"', "bad_json"),
    ("{'url':'a','review':'positive'}", "bad_json"),
    ('{"url":"a","review":"positive",}', "bad_json"),
    ('{"url":"a","review":"positive"} x', "bad_json"),
    ('{"url":"a","review":"positive"}{"url":"b","review":"positive"}', "bad_json"),
    ('{"url":"a","review":"positive"},{"end":0}', "bad_json"),
    ('{"url":"a","review":"positive"},{"end":0}]}', "bad_json"),
    ('{"url":"a","review":"positive","x":"two\nlines"}', "bad_json"),
    ('{"url":"a","review":"positive","x":"\\q"}', "bad_json"),
    ('{"url":"a","review":"positive","x":01}', "bad_json"),
    ('{"url":"a","review":NaN}', "bad_json"),
    ('\ufeff{"url":"a","review":"positive"}', "bad_json"),
    ('\f{"url":"a","review":"positive"}', "bad_json"),
    ('[{"url":"a","review":"positive"}]', "bad_json"),
    ("null", "bad_json"),
    ("", "bad_json"),
    (b"\xffA", "invalid_utf8"),
    (b'{"url":"a\xc0\xaf","review":"positive"}', "invalid_utf8"),
    (b'{"url":"a","review":"positive","x":"\xed\xa0\x80"}', "invalid_utf8"),
    ('{"url":"a","review":"positive"}'.encode("utf-16"), "invalid_utf8"),
]

NAMES = [
    "odd",
    "ODD",
    "007",
    "7",
    "a/b=c*",
    "../up",
    "_hidden",
    "тема",
    "__HIVE_DEFAULT_PARTITION__",
    "n" * 300,
]
URLS = [
    "HTTPS://Shop.Example:8080/Cart/?a=b/c#top",
    " https://shop.example:8080/Cart// ",
    "http://shop.example:8080?x/y",
    "http://\u212a.example/line\nbreak\n",
    "https://",
    "http:///",
    "http\u017f://not.web/",
    "\thttps://tab.example/",
    "\uff5e",
    "😀",
]


def _make_message_rows():
    rng = random.Random(7)
    rows = [message(payload, 40, topic="odd") for payload, _ in PAYLOADS]
    rows += [
        review(url, published=100, topic=topic)
        for url, topic in zip(URLS, NAMES, strict=True)
    ]
    rows += [
        review("edges", published=second, topic="")
        for second in (-0.000001, 0, 59.999999, 60)
    ]
    rows += [
        review("paused", published=second, topic="odd")
        for second in (0, 300, 600.000001, 600.000001)
    ]
    rows += [review("ahead", published=900, arrived=500, topic="odd")]
    rows += [
        review("tied", published=second, arrived=700, topic="odd")
        for second in (10, 650, 1000)
    ]
    rows += [
        review("quiet", published=second, topic="gaps")
        for second in (0, 600, 1200.000001)
    ]
    rows += [review("copied", published=2000, topic="odd")] * 40
    # Published in 1969, before Spark's initial watermark (the Unix epoch).
    rows += [
        review("hot", "negative", -20_000 * DAY + second, topic="early")
        for second in range(0, 180, 15)
    ]
    # Redeliveries of the same message ID with conflicting payloads and publish times.
    rows += [
        review(
            "first", published=5000, arrived=5001, topic="odd", message_id="changed"
        ),
        review(
            "second",
            "negative",
            published=-DAY,
            arrived=DAY,
            topic="odd",
            message_id="changed",
        ),
        message("{", 5000, arrived=5001, topic="odd", message_id="mended"),
        review(
            "mended", published=5000, arrived=5002, topic="odd", message_id="mended"
        ),
    ]
    rows += [
        review("acked", published=3595, topic="odd", message_id=f"ack{index}")
        for index in range(6)
    ]
    for minute in (-2, -1, 0, 1, 3, 4, 6, 7, 8):
        labels = ["negative", None, "neutral", "positive"][: 3 + minute % 2]
        rows += [
            review("sour", label, minute * 60 + 5, topic="odd") for label in labels
        ]
    for _ in range(900):
        published = rng.uniform(-1800, 1800)
        label = rng.choice(["positive", "negative"])
        rows.append(
            review(
                "hot", label, published, published + rng.expovariate(0.01), topic="odd"
            )
        )
    return rows


def _make_history_rows():
    rows = [make_stats_row(url, 3, 1 / 3, -3 * DAY) for url in URLS] * 2
    rows += [
        make_stats_row("hot", 4, 0.5, -day * DAY - minute * 60)
        for day in range(2, 28)
        for minute in range(20)
    ]
    rows += [
        make_stats_row("hot", 5000, 0.1, -9 * DAY),
        make_stats_row("halves", 5, 0.5, -4 * DAY),
        make_stats_row("halves", 1, 0.5, -5 * DAY),
    ]
    rows += [
        make_stats_row("huge", 4 * 10**12 + day, 0.25 * (day % 4), -day * DAY)
        for day in range(2, 12)
    ]
    rows += [
        make_stats_row("dirty", 2, score, -3 * DAY)
        for score in (float("nan"), float("inf"), -0.5, None)
    ]
    rows += [(None, None, None, None, None)] * 3 + [
        ("open", 1, 1.0, timestamp_at(-20 * DAY), None)
    ]
    # A chain of linked URLs, a clique that shares three minutes, and one high-frequency URL.
    rows += [
        make_stats_row(f"chain{index}", 10, 0.2, -6 * DAY + (3 * index + step) * 60)
        for index in range(9)
        for step in range(6)
    ]
    rows += [
        make_stats_row(f"crowd{index}", 12, 0.25, -7 * DAY + minute * 60)
        for index in range(30)
        for minute in (0, 1, 2, index)
    ]
    rows += [
        make_stats_row("always", 10, 0.0, -6 * DAY + minute * 60)
        for minute in range(0, 20, 2)
    ]
    return rows


def _make_staged_rows():
    numbers = [
        "-0",
        "+1",
        "007",
        "1.",
        ".5",
        "1E+2",
        "1e999",
        "1\n",
        "٣",
        "9" * 18,
        "9" * 19,
        "0x10",
        "Infinity",
    ]
    timestamps = [
        "0",
        "9" * 10,
        "-1",
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
    ]
    timestamps += [
        "2024-01-01 00:00:60",
        "2024-01-01T00:00:00",
        "2024-1-1 0:0:0",
        "0001-01-01 00:00:00",
        None,
    ]
    destinations = [
        "a.b",
        "A.b",
        "a.B",
        "demo-main:a.b",
        "-:_._",
        "1:007.7",
        "1:7.007",
        "a.b\n",
        "é.b",
        ":a.b",
    ]
    destinations += [f"a.{name}" for name in NAMES]
    rows = [
        ("reviews.url_stats", None, "1709000000", text, text, f"number {text}")
        for text in numbers
    ]
    rows += [
        ("x.url_stats_strict", text, text, "0.5", "2", "timed") for text in timestamps
    ]
    rows += [
        (name, None, "2024-02-28 00:00:00", None, str(index), "hot")
        for index, name in enumerate(destinations)
    ]
    return [(10**12 + index, *row, None) for index, row in enumerate(rows)]


EDGE_CASE_ROWS = {
    "review_messages": _make_message_rows(),
    "subscriptions": [
        ("odd reader", "odd", timestamp_at(40)),
        ("", "", timestamp_at(0)),
        ("ODD READER", "тема", timestamp_at(-DAY)),
    ],
    "subscription_acks": [
        (f"ack{index}", "odd reader", timestamp_at(3595 + delay))
        for index, delays in enumerate(
            [[0], [10, 10], [10.000001], [-0.000001, 11], [5, 4000]]
        )
        for delay in delays
    ],
    "message_files": [
        (f"odd files/{index}+100%.json", message(payload)[2], timestamp_at(index * 7.5))
        for index, (payload, _) in enumerate(PAYLOADS)
    ],
    "review_outbox": [
        (10**12 + index, topic, url, label, timestamp_at(index))
        for index, (topic, url, label) in enumerate(
            zip([*NAMES, "", None], [None, "", *URLS], ['"\\\x00', None] * 6)
        )
    ],
    "stats_history": _make_history_rows(),
    "staged_stats": _make_staged_rows(),
    "schema_fields": [
        ("Url_Stats", 1, "select", "NUMERIC", "REPEATED"),
        ("odd table", -1, "_x", "DATETIME", "REQUIRED"),
        ("b", 3, "url\n", "string", "required"),
        ("b", 9, "url", "INTEGER", "REPEATED"),
        ("lenient", 1, "last_date", "TIMESTAMP", None),
        ("lenient", 2, "first_date", "TIMESTAMP", "REQUIRED"),
        ("lenient", 3, "score", "FLOAT64", ""),
        ("lenient", 4, "num_reviews", "INT64", ""),
        ("lenient", 5, "url", "STRING", "NULLABLE"),
    ],
    "job_settings": [
        ("odd/one", "odd", "odd reader", "no dataset", 1_000_000_000.9),
        ("odd/widest", "odd", "odd reader", "a.wide", 1_000_000_000.9),
        ("odd/two", "odd", "projects/p/subscriptions/odd reader", "a.b", 1.0),
        ("odd/three", "тема", "projects/p/subscriptions/wanted twice", "A.b", None),
        ("odd/four", "007", "wanted twice", "a.b", 60.0),
        ("too wide", "odd", "s", "a.b", 1_000_000_001.0),
        ("not a number", "odd", "s", "a.b", float("nan")),
        ("no topic", None, "s", "a.b", 60.0),
    ],
}


def copy_with_edge_case_rows(source_dir, target_dir):
    """Copy a dataset, writing each table as a directory of two Parquet files: original rows and edge-case rows."""
    for name, rows in EDGE_CASE_ROWS.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(source_table.column_names, row, strict=True)) for row in rows],
            source_table.schema,
        )
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(source_table, table_dir / "usual.parquet")
        pq.write_table(edge_case_table, table_dir / "odd.parquet")
    return str(target_dir)
