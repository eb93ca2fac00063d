"""Builders for small raw tables that cover edge cases. All rows are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from demandcast.operators.features import MODEL_INPUTS
from demandcast.schemas import RAW_TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
DAYS = [date(2011, 12, 28) + timedelta(days=offset) for offset in range(150)]
# IDs are limited to 50 code points, regardless of byte length.
WIDEST_ID = "\U0001f50c" * 50
OVERLONG_ID = "é" * 51
EDGE_CASE_IDS = [
    "h1",
    " H1",
    "H1 ",
    'H1,"b"',
    "line\nbreak",
    "back\\slash",
    "#1",
    "e\u0301",
    "é",
    WIDEST_ID,
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def write_table(output_dir: Path, table_name: str, rows: list[tuple]) -> None:
    fields = [field.split() for field in RAW_TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
    )


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    energy_rows = _make_energy_rows(rng)
    area_weather_rows = [
        (area, *row)
        for area in (1, 2, 9, None)
        for row in _make_weather_rows(rng, null_share=0.05)
    ]
    tables = {
        "energy": energy_rows,
        "energy_text": _make_energy_text_rows(energy_rows),
        "energy_corrections": _make_correction_rows(),
        "households": [
            ("H1", 1),
            ("H2", 1),
            ("flat", 2),
            ("twin", 2),
            ("H3", None),
            ("H0", 3),
            ("silent", 1),
        ]
        + [(household_id, 1) for household_id in EDGE_CASE_IDS],
        "forecast_log": _make_forecast_log_rows(rng),
        "weather": _make_weather_rows(rng, null_share=0.004),
        "area_weather": area_weather_rows
        + [(1, day, *[1.0] * 9) for day in (20120230, 120517, 0, -20120101)],
        "calendar_changes": _make_calendar_change_rows(),
        "saved_models": [
            make_model_row(model_id, seed)
            for model_id, seed in ((7, 1), (9, 2), (3, 3))
        ],
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        write_table(output_dir, table_name, rows)


def make_model_row(model_id: int, seed: int) -> tuple:
    """Build a saved-model row with random weights, shuffled feature order and one zero scale factor."""
    rng = np.random.default_rng(seed)
    feature_names = rng.permutation(MODEL_INPUTS).tolist()
    means = [101_000.0 if name == "pressure" else 3.0 for name in feature_names]
    scales = [
        {"pressure": 900.0, "snow_depth": 0.0}.get(name, 6.0) for name in feature_names
    ]
    weights = [
        rng.normal(0, 0.1, size).tolist() for size in (23 * 64, 64, 64 * 32, 32, 32)
    ]
    return (
        model_id,
        datetime(2013, 1, 20 - model_id),
        feature_names,
        means,
        scales,
        *weights,
        0.25,
    )


def _make_timestamp(day: date, day_offset: int = 1, hour: int = 2) -> datetime:
    return datetime(day.year, day.month, day.day, hour, 30) + timedelta(days=day_offset)


def _make_energy_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for day in DAYS:
        for household_id, base_kwhr in (
            ("H1", 8),
            ("H2", 14),
            ("H3", 5),
            ("unregistered", 11),
        ):
            if day != DAYS[90] and rng.random() > 0.04:
                value = round(
                    base_kwhr + 3 * (day.weekday() >= 5) + rng.gauss(0, 0.5), 3
                )
                rows.append(
                    (
                        household_id,
                        day,
                        value if rng.random() > 0.02 else rng.choice([None, NAN]),
                        _make_timestamp(day),
                    )
                )
        if day != DAYS[90]:
            rows += [("flat", day, 0.1, _make_timestamp(day)), ("twin", day, 0.1, None)]
            rows += [
                (
                    "H0",
                    day,
                    round(rng.uniform(0, 30), 2),
                    _make_timestamp(day, rng.randint(-1, 4)),
                )
                for _ in range(4)
            ]
    rows += [
        ("brief", day, 1.0 + day.day % 3, _make_timestamp(day)) for day in DAYS[20:29]
    ]
    rows += [
        ("late hole", day, None if day == DAYS[27] else 4.0, _make_timestamp(day))
        for day in DAYS[20:32]
    ]
    rows += [("valueless", day, None, _make_timestamp(day)) for day in DAYS[10:14:2]]
    rows += [
        (household_id, DAYS[40], 2.5, _make_timestamp(DAYS[40]))
        for household_id in (*EDGE_CASE_IDS, OVERLONG_ID, "", None)
    ]
    sentinel_values = (INF, -INF, 1e9, 4294967295.0, -3.0, 0.0)
    rows += [
        ("codes", day, value, _make_timestamp(day))
        for day, value in zip(DAYS[50:56], sentinel_values, strict=True)
    ]
    rows += [
        ("H1", DAYS[30], None, _make_timestamp(DAYS[30], 9)),
        ("H1", DAYS[31], 99.0, None),
        ("H2", DAYS[30], NAN, _make_timestamp(DAYS[30])),
        ("H2", DAYS[32], 17.0, datetime.combine(DAYS[34], datetime.min.time())),
        ("H2", None, 1.0, _make_timestamp(DAYS[0])),
        ("H3", date(1970, 1, 1), 999.99995, _make_timestamp(DAYS[0])),
        ("H3", date(2038, 1, 19), -5000.0, _make_timestamp(DAYS[0])),
        ("edge", date(2014, 2, 26), NAN, None),
        ("edge", date(2014, 2, 27), 1.0, None),
        ("H1 ", date(2014, 2, 27), 1.0001, None),
        ("edge", date(2014, 2, 28), 999.9999, None),
        ("undated", None, None, None),
        (None, None, None, None),
    ]
    return rows + rows[::17]


def _make_energy_text_rows(energy_rows: list[tuple]) -> list[tuple]:
    rows = [
        (household_id, day and day.isoformat(), None if kwhr is None else repr(kwhr))
        for household_id, day, kwhr, _ in energy_rows
    ]
    dates = [
        *(
            "2011-12-31",
            "2011-12-31 00:00:01",
            "2014-02-27T23:59:59",
            "2014-02-28 00:00:00",
            " 2012-03-11 02:30:00 ",
        ),
        *(
            "2012-02-30",
            "2012-01-05 24:00:00",
            "2012-01-05 10:00",
            "2012-1-5",
            "05/01/2012",
            "20120105",
            "soon",
            "",
        ),
        *("2012-01-05\n", "\t2012-01-05", "2012-01-05T10:00:00Z", "２０１２-01-05"),
    ]
    values = [
        " 7.5 ",
        "+.5",
        "5.",
        "-1e2",
        "1E+9",
        "7,5",
        "7 kWh",
        "Null",
        "NaN",
        "7d",
        "0x1p3",
        "٧",
        "",
        " ",
        "1\n",
    ]
    rows += [("text", day, "4") for day in dates]
    rows += [(f"value {n}", "2012-01-06", value) for n, value in enumerate(values)]
    return [
        *rows,
        ("fault", "2012-01-06", 'fault, "seal"\r\n' * 900),
        (None, "junk", None),
        ("", "", ""),
    ]


def _make_weather_rows(rng: random.Random, null_share: float) -> list[tuple]:
    def make_measurements() -> list[float | None]:
        values = [round(rng.uniform(-3, 12), 1) for _ in range(7)] + [
            float(rng.randint(99_000, 103_000)),
            0.0,
        ]
        return [
            rng.choice([None, NAN, INF]) if rng.random() < null_share else value
            for value in values
        ]

    days = [
        day
        for day in (*DAYS, date(2014, 2, 26), date(2014, 2, 27))
        if day not in DAYS[70:72]
    ]
    rows = [(int(day.strftime("%Y%m%d")), *make_measurements()) for day in days]
    duplicates_after_cleaning = [
        (20120307, invalid_value, *[1.0] * 8) for invalid_value in (None, NAN, 2e9)
    ]
    return [
        *rows,
        *rows[::20],
        *duplicates_after_cleaning,
        (20120410, *make_measurements()),
        (None, *make_measurements()),
        (None,) * 10,
    ]


def _make_correction_rows() -> list[tuple]:
    earlier_ts = datetime(2012, 6, 1)
    later_ts = datetime(2012, 6, 2)
    rows = [
        ("H1", DAYS[60], 20.0, "set", later_ts),
        ("H1", DAYS[60], None, "delete", earlier_ts),
        ("H1", DAYS[61], 21.0, "set", later_ts),
        ("H1", DAYS[61], None, "delete", later_ts),
        ("H1", DAYS[62], 22.0, "set", earlier_ts),
        ("H1", DAYS[62], 23.0, "set", None),
        ("H2", DAYS[100], INF, "set", None),
        ("H2", DAYS[90], 6.0, "set", earlier_ts),
        ("newcomer", date(2013, 5, 5), 3.0, "set", earlier_ts),
        ("nobody", DAYS[10], None, "delete", earlier_ts),
        ("edge", date(2014, 2, 26), None, "delete", earlier_ts),
        ("brief", DAYS[22], None, "delete", earlier_ts),
        *(
            ("H3", DAYS[60], 1.0, operation, later_ts)
            for operation in ("SET", "review", None)
        ),
        *(
            (household_id, DAYS[60], 1.0, "set", later_ts)
            for household_id in ("", None, OVERLONG_ID)
        ),
        *(("H3", day, 1.0, "set", later_ts) for day in (None, DAYS[0])),
    ]
    rows_with_ids = [
        (correction_id, *row, "note") for correction_id, row in enumerate(rows)
    ]
    return rows_with_ids + rows_with_ids[::3]


def _make_forecast_log_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            household_id,
            day,
            desk,
            round(rng.uniform(5, 15), 2),
            _make_timestamp(day, -1, rng.choice([20, 21])),
        )
        for day in DAYS[25:70]
        for household_id in ("H1", "H2", "H0", "nobody")
        for desk in ("a", "a", "A")
    ]
    midnight = datetime.combine(DAYS[40], datetime.min.time())
    rows += [
        ("flat", day, "exact", 0.1, _make_timestamp(day, -1)) for day in DAYS[33:36]
    ]
    rows += [("flat", day, "off", 0.2, _make_timestamp(day, -1)) for day in DAYS[10:13]]
    rows += [
        ("H1", DAYS[40], "a", value, midnight - timedelta(microseconds=1))
        for value in (NAN, 1e9, None)
    ]
    return [
        *rows,
        ("H2", DAYS[40], "a", 50.0, midnight),
        ("H2", DAYS[41], None, 5.0, midnight),
        (None,) * 5,
    ]


def _make_calendar_change_rows() -> list[tuple]:
    rows = [
        (day, "withdraw")
        for day in (DAYS[45], DAYS[45], DAYS[110], date(2020, 1, 1), None)
    ]
    rows += [
        (DAYS[46], "Withdraw"),
        (DAYS[47], None),
        (date(2012, 5, 7), "remove_holiday"),
    ]
    rows += [
        (day, "add_holiday")
        for day in (
            date(2020, 5, 8),
            date(2021, 3, 3),
            date(2030, 12, 25),
            date(1999, 1, 4),
        )
    ]
    return [(*row, None) for row in (*rows, (date(2021, 3, 3), "remove_holiday"))]
