"""A small edge-case dataset. All data is synthetic, including the corrupted lines and values.

The data is skewed: a third of the flights share one route, and a third of the messages and CSV lines share one key.
"""

import json
import random
from datetime import timedelta

from routecast.schema import (
    CLASS_NAMES,
    COUNT_COLUMNS,
    CSV_LINE_SCHEMA,
    EXPORT_FILE_NAME,
    FLIGHT_COLUMNS,
    KEYED_FLIGHT_SCHEMA,
    MESSAGE_SCHEMA,
    SAVED_MODEL_SCHEMA,
    SCHEDULE_FIELDS,
    build_schema,
)
from tests.support import (
    HEADER,
    START,
    csv_line,
    flight,
    make_message,
    make_schedule,
    write_parquet,
)

NAN = float("nan")
HOT_KEY = 12

# The last two sort differently by code point than by UTF-16 code unit.
CODES = [
    "AAA",
    "BBB",
    "aaa",
    " AAA",
    "",
    "Å",
    'A,"B"',
    "back\\slash",
    "Ａ",
    "\U0001d400",
]

MALFORMED_VALUES = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b'"text"',
    b"[]",
    b'[{"origin":"AAA"}]',
    b"\x80\xc0\xff",
    b"no",
]


def write_edge_case_dataset(data_dir):
    rng = random.Random(7)
    flights = _generate_flights(rng)
    write_parquet(data_dir / "flights.parquet", flights, KEYED_FLIGHT_SCHEMA)
    write_parquet(
        data_dir / "flight_csv_lines.parquet",
        _generate_csv_lines(rng, flights),
        CSV_LINE_SCHEMA,
    )
    write_parquet(
        data_dir / "flight_messages.parquet",
        _generate_messages(rng, _generate_schedules(rng, flights)),
    )
    labels = [*CLASS_NAMES, *CLASS_NAMES, "on time", None]
    predictions = [
        {**schedule, "predict": rng.choice(labels)}
        for schedule in _generate_schedules(rng, flights)
    ]
    write_parquet(
        data_dir / "prediction_messages.parquet", _generate_messages(rng, predictions)
    )
    keyless_schema = build_schema(
        *(column for column in MESSAGE_SCHEMA if column.name != "msg_key")
    )
    write_parquet(
        data_dir / "route_count_messages.parquet",
        _generate_messages(rng, _generate_count_updates(rng)),
        keyless_schema,
    )
    write_parquet(
        data_dir / "saved_models.parquet", _generate_models(rng), SAVED_MODEL_SCHEMA
    )


def _generate_flights(rng):
    delays = [
        None,
        NAN,
        0.0,
        -14.5,
        -15.0,
        -59.9,
        -60.0,
        14.9,
        15.0,
        60.0,
        120.0,
        1.0,
        2.0,
    ]
    rows = []
    for index in range(360):
        is_hot_route = index % 3 == 0
        row = flight(
            3 * index - 30,
            year=rng.choice([2023, 2024, 2024, 2024, 2024, 0, 1500, 10000]),
            month=rng.choice([1, 2, 2, 2, 3, 0, 13]),
            dayofmonth=rng.choice([1, 2, 15, 28, 29, 30, 31, 0, 32]),
            crsdeptime=rng.choice([0, 59, 60, 900, 1730, 2400, 2401, -1]),
            crsarrtime=rng.choice([5, 1100, 1199, 2359]),
            uniquecarrier=rng.choice(CODES),
            origin="AAA" if is_hot_route else rng.choice(CODES),
            dest="BBB" if is_hot_route else rng.choice(CODES),
            distance=rng.choice([-1, 0, 1, 400, 2500, 70000]),
            arrdelay=rng.choice(delays),
            depdelay=rng.choice(delays),
            carrierdelay=rng.choice(delays),
            cancelled=rng.choice([0, 0, 0, 0, 0, 0, 1, 2]),
            diverted=rng.choice([0, 0, 0, 0, 0, 0, 1, -1]),
        )
        if rng.random() < 0.3:
            row[rng.choice(FLIGHT_COLUMNS)] = None
        rows.append(row)
    duplicates = [
        {**row, "flight_id": (1 << 40) + index}
        for index, row in enumerate(rows[:20] + rows[:5])
    ]
    return rows + duplicates


def _generate_csv_lines(rng, flights):
    def generate_line():
        row = dict(rng.choice(flights))
        row["flight_id"] = rng.choice([row["flight_id"], row["flight_id"] + 1, HOT_KEY])
        return csv_line(row)

    edge_case_lines = [
        "",
        " ",
        HEADER,
        "1,2024,5",
        csv_line(flight(1)) + ",",
        "," * 29,
        "," * 30_000,
        csv_line(flight("x")),
        csv_line(flight(None)),
        csv_line(flight(1 << 63)),
        csv_line(flight(2, year=" 2024")),
        csv_line(flight(2, year="+2024")),
        csv_line(flight(2, month="05", arrdelay="1e3", depdelay="-.5")),
        csv_line(flight(2, distance=1 << 31)),
        csv_line(flight(2, distance="400.0")),
        csv_line(flight(2, arrdelay="Infinity")),
        csv_line(flight(2, arrdelay="1.5f", tailnum="é" * 256)),
        csv_line(flight(2, tailnum="\U0001d400" * 255)),
        ",".join(f'"{field}"' for field in csv_line(flight(5)).split(",")),
    ]
    long_file_lines = [generate_line() for _ in range(150)] + edge_case_lines
    rng.shuffle(long_file_lines)
    lines_by_path = {
        EXPORT_FILE_NAME: [HEADER, *long_file_lines],
        f"new files/100% +1 [a]/é/{EXPORT_FILE_NAME}": [
            HEADER,
            *(generate_line() for _ in range(30)),
        ],
        f"_old/.cache/{EXPORT_FILE_NAME}": [
            generate_line(),
            "",
            generate_line(),
            generate_line(),
        ],
        f"blank first line/{EXPORT_FILE_NAME}": ["", HEADER, generate_line()],
        f"only header/{EXPORT_FILE_NAME}": [HEADER],
        f"other/{EXPORT_FILE_NAME.lower()}": [HEADER, generate_line()],
        f"other/{EXPORT_FILE_NAME}.tmp": [HEADER, generate_line()],
        f"other/old {EXPORT_FILE_NAME}": [HEADER, generate_line()],
    }
    rows = [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in lines_by_path.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rows += [
        {
            "file_path": f"gaps/{EXPORT_FILE_NAME}",
            "line_no": n,
            "line_text": generate_line(),
        }
        for n in (3, 4, 9)
    ]
    rng.shuffle(rows)
    return rows


def _generate_schedules(rng, flights):
    schedules = [
        {name: row[name] for name in SCHEDULE_FIELDS}
        for row in rng.choices(flights, k=240)
    ]
    return schedules + [
        {},
        make_schedule(year="2024"),
        make_schedule(distance=402.0),
        make_schedule(distance=1 << 31),
        make_schedule(
            origin="NEW",
            via={"origin": "X", "stops": [1, {"a": None}]},
            retry=True,
            tags=[],
        ),
        {name.upper(): value for name, value in make_schedule().items()},
    ]


def _generate_count_updates(rng):
    def generate_update():
        route = {"origin": "AAA", "dest": "BBB"}
        if rng.random() > 1 / 3:
            route = {
                name: rng.choice(CODES[:5]) for name in route if rng.random() < 0.8
            }
        return {
            **route,
            **{name: rng.choice([0, 1, 2, 3, 1 << 40]) for name in COUNT_COLUMNS},
        }

    invalid_updates = [
        {**generate_update(), "flight_count": value}
        for value in ("3", 3.0, None, 1 << 63)
    ]
    return [generate_update() for _ in range(200)] + invalid_updates


def _generate_messages(rng, payloads):
    json_texts = [
        json.dumps(
            payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        for payload in payloads
    ]
    truncated_texts = [text[: rng.randrange(1, len(text))] for text in json_texts[:10]]
    values = [text.encode() for text in json_texts + truncated_texts] + MALFORMED_VALUES
    rng.shuffle(values)
    # Cover tied timestamps, both hour boundaries, the last microsecond of a day, and a day without messages.
    seconds = [
        0,
        0.0004,
        1.9999,
        3600,
        3600.000001,
        7200,
        86399.999999,
        86400,
        90000,
        3 * 86400,
    ]
    return [
        make_message(
            offset=5 + 2 * index,
            value=value,
            key=rng.choice(
                [HOT_KEY, HOT_KEY, None, *(rng.randrange(90) for _ in range(3))]
            ),
            seconds=rng.choice(seconds),
            partition=rng.choice([0, 0, 1, 7]),
        )
        for index, value in enumerate(values)
    ]


def _generate_models(rng):
    scales = [0.0001, 0.05, 0.02, 0.0003, 0.0003, 0.1, 0.1, 0.1, 0.00002]

    def generate_model(version, hours):
        return {
            "model_version": version,
            "saved_at": START + timedelta(hours=hours),
            **{
                name: rng.sample(CODES, 6)
                for name in ("carrier_labels", "origin_labels", "dest_labels")
            },
            "intercepts": [rng.gauss(0, 0.3) for _ in range(4)],
            "coefficients": [rng.gauss(0, scale) for _ in range(4) for scale in scales],
        }

    # No model predates the first message, two share a timestamp, and the highest version is not the latest saved.
    tied_scores_model = {
        **generate_model(3, 72),
        "intercepts": [0.0] * 4,
        "coefficients": [0.0] * 36,
        "dest_labels": [],
    }
    return [
        generate_model(2, 1),
        generate_model(9, 24),
        generate_model(1, 1),
        tied_scores_model,
    ]
