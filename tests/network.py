"""Input tables for the job tests: the smallest provided tables plus edge-case rows and injected signals.

Every site, reading, page and archive added here is synthetic test data, including the corrupt ones.
"""

import io
import warnings
import zipfile
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from hazeline.sources.inputs import SCHEMAS

NAN = float("nan")
SYNTHETIC_SITES = [f"Planted_St. Añe, N._{number}.0" for number in range(10)]
CSV_HEADER = "State Name,County Name,Site Num,Parameter Name,POC,Date Local,Time Local,Sample Measurement,Qualifier"


def series(
    pollutant: str, site: str, start: str, n_hours: int, seed: int, drop: float = 0.04
) -> pd.DataFrame:
    """Generate an hourly time series with gaps, whose target depends on the weather and the time of day."""
    rng = np.random.default_rng(seed)
    times = pd.date_range(start, periods=n_hours, freq="h")
    df = pd.DataFrame(
        {
            "pollutant": pollutant,
            "site_code": site,
            "local_ts": times,
            "wind_dir": rng.integers(0, 361, n_hours).astype(float),
            "wind_speed": rng.gamma(2, 1.5, n_hours).round(1),
            "temperature": rng.normal(12, 6, n_hours).round(1),
            "pressure": rng.integers(990, 1030, n_hours) * 100.0,
            "rel_hum": rng.integers(20, 100, n_hours).astype(float),
        }
    )
    signal = 20 - 2 * df.wind_speed + 0.8 * df.temperature + 6 * (times.hour == 8)
    return df.assign(target=(signal + rng.normal(0, 1.5, n_hours)).round(1))[
        rng.random(n_hours) >= drop
    ]


def make_zip(
    *members: tuple[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from (name, text) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, text in members:
            archive.writestr(name, text)
    return buffer.getvalue()


def make_reading(**overrides) -> dict:
    """Build a valid raw reading and apply any field overrides."""
    return {
        "dataset": "TEMP",
        "file_year": 2012,
        "state_name": "O'Dd",
        "county_name": "Län, S.",
        "site_num": 7.0,
        "parameter_name": "Outdoor Temperature",
        "poc": 1,
        "date_local": "2012-03-11",
        "time_local": "02:00",
        "sample_measurement": 50.0,
        "date_of_last_change": "2013-01-01",
    } | overrides


def _make_readings() -> list[dict]:
    dates = [
        "2012/03/11",
        "2012-03/11",
        "2012-3-11",
        " 2012-03-11",
        "2012-03-11\n",
        "2012-02-29",
        "2013-02-29",
    ]
    times = [
        "02:30",
        "05:30",
        "23:59",
        "2:00",
        "02:00:00",
        "24:00",
        "02:60",
        "02:00 ",
        "",
        None,
    ]
    names = ["ozone", "Ozone", "site_code", "it's `odd` ${x}\\", "", None]
    return [
        *(make_reading(date_local=date) for date in [*dates, "2013-01-01", "", None]),
        *(make_reading(time_local=time) for time in [*times, "04:00", "09:00"]),
        *(make_reading(dataset="44201", parameter_name=name) for name in names),
        *(
            make_reading(poc=poc, sample_measurement=60.0)
            for poc in (None, None, -1, 0, 63, 64, 127, 128, 128, 999)
        ),
        *(make_reading(site_num=number) for number in (None, NAN, 7.5, 12345678.0)),
        *(
            make_reading(sample_measurement=value, date_of_last_change=None)
            for value in (None, NAN, -3.0, 99.0)
        ),
        make_reading(state_name=None),
        make_reading(dataset="LEAD", file_year=2001, county_name=None),
    ]


def _make_archives() -> list[dict]:
    record = "A,B,0540,Ozone,1,2012-01-01,05:00,0.25,7"
    edge_case_records = [
        record,
        "",
        'A,"B, ""upper""\nend",1,Ozone,1.0,2012/01/01,24:00,1e999, x ',
        'A,5" inlet,?,Ozone,1.5,2012-01-01,06:00,1.5d,',
        "too,short",
        f"{record},too long",
        "A,B,2,,x,2012-01-01,07:00,NaN,",
    ]
    two_members = ("a.csv", f"{CSV_HEADER}\n{record}\n"), (
        "b.csv",
        f"{CSV_HEADER}\nchecksum\n",
    )
    contents = {
        "awkward": make_zip(
            (
                "x.csv",
                "\N{BYTE ORDER MARK}" + "\r\n".join([CSV_HEADER, *edge_case_records]),
            )
        ),
        "escaping": make_zip(
            ("../../out.csv", "Extra,Sample Measurement\nx,2"),
            ("/abs.txt", "a"),
            ("dir/", ""),
        ),
        "repeated": make_zip(
            ("x.csv", "POC\n1\n"),
            ("x.csv", "POC\n2\n3\n"),
            ("Y.CSV", "POC\n4\n"),
            ("empty.csv", ""),
        ),
        "halfbad": make_zip(*two_members, compression=zipfile.ZIP_STORED).replace(
            b"checksum", b"CHECKSUM"
        ),
        "memberless": make_zip(),
        "nothing": b"",
    }
    archives = {
        f"new/hourly_44201_{name}_2012.zip": content
        for name, content in contents.items()
    }
    archives["other.dir/hourly_44201_awkward_2012.zip"] = make_zip(
        ("x.csv", f"{CSV_HEADER}\n{record}\n")
    )
    return [
        {"file_path": path, "landed_at": datetime(2019, 1, 1), "zip_bytes": data}
        for path, data in archives.items()
    ]


def _make_weather() -> list[dict]:
    defaults = {
        "wind_dir": 90.0,
        "wind_speed": 5.0,
        "temperature": 50.1,
        "pressure": 1000.0,
        "rel_hum": 40.0,
    }
    overrides = {
        "2011-12-31 22:00": {},
        "2011-12-31 23:00": {
            "temperature": 59.1,
            "pressure": 725.0,
            "wind_speed": 47.582,
        },
        "2012-01-01 00:00": {"temperature": NAN},
        "2012-01-01 01:00": {"temperature": 95.1, "pressure": 724.9},
        "2015-03-08 02:00": {"temperature": -40.0, "wind_speed": 47.6},
        "2015-03-08 03:00": {"wind_speed": None, "wind_dir": NAN},
    }
    return [
        {
            "site_code": "O'Dd_Län, S._7.0",
            "local_ts": pd.Timestamp(time),
            **defaults,
            **values,
        }
        for time, values in overrides.items()
    ]


def _make_model_hours() -> pd.DataFrame:
    starts = ["2013-12-24", "2015-03-01"]
    signal_series = [
        series("88101" if seed % 3 else "44201", site, starts[seed % 2], 330, seed)
        for seed, site in enumerate(SYNTHETIC_SITES)
    ]
    with_outliers = series("42401", "Odd_Cascade_1.0", "2016-12-20", 400, 20, drop=0)
    with_outliers.loc[[50, 150, 287], "target"] = [1e9, 1e6, 1e3]
    exact_fit = series("42101", "Odd_Exact_1.0", "2012-02-27", 80, 21)
    collinear = series("42101", "Odd_Collinear_1.0", "2012-02-27", 80, 22)
    stepped = series("42101", "Odd_Stepped_1.0", "2012-02-27", 200, 26)
    edge_case_series = [
        with_outliers,
        exact_fit.assign(
            target=3 + 2 * exact_fit.wind_dir - exact_fit.wind_speed, pressure=101300.1
        ),
        collinear.assign(rel_hum=2 * collinear.wind_dir + 1),
        stepped.assign(target=np.where(stepped.wind_dir.between(120, 240), 9.0, 1.0)),
        series("007", "Odd_Constant_1.0", "2010-01-01", 90, 23).assign(target=0.1),
        series("42101", "Odd_Single_1.0", "2010-01-01", 1, 24, drop=0),
        series("42101", "Odd_TwentyThree_1.0", "2010-12-31 12:00", 23, 25, drop=0),
    ]
    return pd.concat([*signal_series, *edge_case_series], ignore_index=True)


def _make_forecasts(model_hours: pd.DataFrame) -> pd.DataFrame:
    sample = model_hours[model_hours.site_code != "Odd_Cascade_1.0"].iloc[::5]
    exact = sample.assign(model="Å/b=c %41", split="test", y_pred=sample.target)
    noise = np.random.default_rng(0).normal(0, 2, len(sample))
    noisy = sample.assign(model="zed", split="test", y_pred=sample.target + noise)
    return pd.concat(
        [exact, noisy, sample.head(3).assign(model="", split="holdout", y_pred=NAN)]
    )


def write_input_tables(source_dir: Path, output_dir: Path) -> None:
    """Append synthetic rows to each input table from ``source_dir`` and write it to ``output_dir``."""
    model_hours = _make_model_hours()
    page = """<!-- <a href="hourly_TEMP_gone_2012.zip"> --><A class=x HREF = 'd.ir/hourly_TEMP_odd_2010.zip'>
        <a data-href="hourly_TEMP_no_2012.zip"><a href=hourly_Ozone_odd_2012.zip><a href="hourly_RH_DP_odd_2017.zip">"""
    paths = [
        "",
        ".hidden",
        "a.b/hourly_",
        "hourly_WIND_x.zip",
        "2012",
        "x/hourly_TEMP_12345.ZIP",
        "b/.zip",
    ]
    synthetic_rows = {
        "readings": _make_readings(),
        "archives": _make_archives(),
        "index_pages": [
            {
                "snapshot_id": -1,
                "url": "odd",
                "fetched_at": datetime(2019, 1, 1),
                "html": page,
            }
        ],
        "folder_files": [
            {"file_path": path, "folder": "compressed", "size_bytes": 1}
            for path in paths
        ],
        "allowed_sites": [
            {"site_code": code}
            for code in ("O'Dd_Län, S._7.0", "A_B_1.0\n", "A_B_1x0", "A__1.0")
        ],
        "excluded_months": [
            {"site_code": "O'Dd_Län, S._7.0", "bad_year": 2011},
            {"bad_year": 2011, "bad_month": 12},
        ],
        "weather_hours": _make_weather(),
        "pollutant_hours": [
            {
                **weather_row,
                "pollutant": "007",
                "parameter_name": name,
                "concentration": 1.0,
            }
            for weather_row in _make_weather()
            for name in ("first", "second")
        ][1:],
        "model_hours": model_hours.to_dict("records"),
        "forecasts": _make_forecasts(model_hours).to_dict("records"),
    }
    for name in SCHEMAS:
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        extended = pa.concat_tables(
            [
                source_table,
                pa.Table.from_pylist(synthetic_rows[name], source_table.schema),
            ]
        )
        pq.write_table(extended, output_dir / f"{name}.parquet")
