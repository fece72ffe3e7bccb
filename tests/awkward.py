"""Small tables covering the edge cases the jobs must handle. All rows, including the deliberately
malformed lines, are synthetic test data."""

import math
import random
from datetime import datetime

from caseload.schema import FLAGS, STUDY_COLUMNS
from tests.tables import (
    CASE_HEADER,
    STATION_HEADERS,
    make_case,
    make_case_line,
    make_county,
    files_to_line_rows,
    make_prediction,
    make_revision,
    make_station,
    make_station_line,
)

_EDGE_CASE_VALUES = {
    "current_status": [None, "Probable Case", "laboratory-confirmed case"],
    "race_ethnicity_combined": [
        "",
        "O'Brien \\ ${x}",
        "Ünknown",
        "\N{GRINNING FACE}",
        "～",
    ],
    "cdc_case_earliest_dt": [
        "07/04/2020",
        "20200704",
        "2020-13-04",
        "2021-02-29",
        "2020-02-29",
        "2020-7-4",
        "2020-07-04 ",
        "2020-07-04\n",
        "2020",
    ],
    "sex": ["Other", "male", "1"],
    "hosp_yn": ["yes", " Yes", "unknown", "MISSING", "", "-2.5e3", "1,5", "NaN"],
    "county_fips_code": [None, 0, -5, 99999, 2**62],
    "res_state": ["VI", "vi", "tx", "GU"],
    "age_group": ["NA", "80+ years"],
    "death_yn": [None, "Unknown", "Missing", "yes", "Sí"],
}

MALFORMED_CASE_FILE = [
    "\N{BYTE ORDER MARK}" + CASE_HEADER,
    make_case_line(),
    make_case_line(),
    make_case_line(county_fips_code="048001", res_county='"a ""b"",NA,"', sex="n/a"),
    make_case_line(county_fips_code='"36061.0"', res_state="NY", hosp_yn=" NA"),
    "",
    " ",
    CASE_HEADER,
    make_case_line()[:40],
    make_case_line() + ",",
    make_case_line(res_county='"never closed'),
    make_case_line(county_fips_code="6037.5"),
]


def case_reports() -> list[dict]:
    rng = random.Random(5)

    def generate_fields() -> dict:
        return {
            **{flag: rng.choice(["Yes", "No", "No"]) for flag in FLAGS},
            "sex": rng.choice(["Male", "Female"]),
            "age_group": rng.choice(["0 - 9 Years", "40 - 49 Years", "80+ Years"]),
            "res_state": rng.choice(["TX", "NY", "NH", "AK"]),
            "county_fips_code": rng.choice([48001, 48003, 36061, 2013, 2016]),
            "cdc_case_earliest_dt": rng.choice(
                ["2020-01-20", "2021-01-03", "2020-12-31"]
            ),
        }

    valid_rows = [generate_fields() for _ in range(50)]
    edge_rows = [
        {**generate_fields(), name: value}
        for name, values in _EDGE_CASE_VALUES.items()
        for value in values
    ]
    string_columns = [
        column for column in STUDY_COLUMNS if column != "county_fips_code"
    ]
    incomplete_rows = [
        {
            **generate_fields(),
            **dict.fromkeys(rng.sample(string_columns, count), missing_value),
        }
        for missing_value in (None, "Unknown", "Missing")
        for count in (1, 1, 4, 13, len(string_columns))
    ]
    duplicate_rows = [valid_rows[0]] * 50
    rows = [
        *valid_rows,
        *edge_rows,
        *incomplete_rows,
        *duplicate_rows,
        dict.fromkeys(STUDY_COLUMNS),
    ]
    return [make_case(7 * index - 20, **row) for index, row in enumerate(rows)]


def case_revisions() -> list[dict]:
    duplicate_revision = make_revision(3, -13, 5, death_yn="Yes")
    return [
        make_revision(1, -20, 9, hosp_yn="Yes"),
        make_revision(2, -20, 2, hosp_yn="Unknown"),
        duplicate_revision,
        duplicate_revision,
        make_revision(4, -6, 5, withdrawn=True),
        make_revision(5, 1, 5, withdrawn=True),
        make_revision(6, 1, 5, sex="Male"),
        make_revision(7, 8, 5, icu_yn=None),
        make_revision(8, 15, 5, current_status=None),
        make_revision(9, 10_000, 5),
        make_revision(10, 10_001, 5, withdrawn=True),
        {
            **make_revision(11, 22, 5),
            **case_reports()[6],
            "res_county": "only a note changed",
        },
    ]


def stations(table: str, suffix: str, base_value: float) -> list[dict]:
    duplicate_row = make_station(table, 1, "TX", base_value)
    rows = [
        *[duplicate_row] * 3,
        make_station(table, 2, "TX", base_value + 0.5),
        make_station(table, 3, "NY", base_value - 4, **{f"m12{suffix}": math.nan}),
        make_station(table, 3, "NY", base_value - 5, **{f"m12{suffix}": None}),
        make_station(table, 4, "tx", base_value - 4.5),
        make_station(table, 5, None, base_value),
        make_station(table, 6, "PC", base_value + 3),
        make_station(table, 7, "AK", None),
    ]
    return (
        rows
        if table == "station_wind"
        else [*rows, make_station(table, 8, "NH", -base_value)]
    )


def counties() -> list[dict]:
    return [
        make_county(9, 48001, 20.0),
        make_county(1, 48001, 50.5, county_name=None),
        make_county(2, 48003, -99.0, population=-99.0),
        make_county(3, 36061, 7000.0, sqmi=None),
        make_county(4, 2013, math.nan, sqmi=math.nan),
        make_county(5, 2016, 0.1, population=math.nan),
        make_county(6, None, 0.1),
        make_county(7, None, 0.1),
        make_county(8, 2020, 0.1, county_name="Doña Ana"),
        make_county(10, 2050, 0.1),
        make_county(11, 2060, None, population=0.0),
    ]


def model_nodes() -> list[dict]:
    """Build node rows for three trees. One splits on temperature twice in a path; one is a single leaf."""

    def make_split(feature, threshold, left_no, right_no, missing_left, cover) -> tuple:
        return False, feature, threshold, left_no, right_no, missing_left, 0.0, cover

    def make_leaf(value, cover) -> tuple:
        return True, "Leaf", 0.0, -1, -1, False, value, cover

    trees = [
        [
            make_split("avg_temp", 60.12, 1, 2, True, 100.0),
            make_split("hosp_yn", 0.5, 3, 4, False, 70.0),
            make_leaf(-0.625, 30.0),
            make_split("avg_temp", 0.0, 6, 5, False, 50.0),
            make_leaf(1.75, 20.0),
            make_leaf(-1.25, 45.0),
            make_leaf(0.5, 5.0),
        ],
        [make_leaf(-0.25, 100.0)],
        [
            make_split("age_group_80+ Years", 0.5, 1, 2, True, 90.0),
            make_split("pop_density", 50.5, 3, 4, True, 60.0),
            make_split("sex", 0.5, 5, 6, False, 30.0),
            make_leaf(-0.375, 21.0),
            make_leaf(0.0625, 39.0),
            make_leaf(0.875, 17.0),
            make_leaf(1.5, 13.0),
        ],
    ]
    columns = ["is_leaf", "feature", "threshold", "left_no", "right_no", "missing_left"]
    return [
        {"node_id": 100 * tree_no + node_no, "tree_no": tree_no, "node_no": node_no}
        | dict(zip([*columns, "leaf_value", "cover"], node, strict=True))
        for tree_no, tree in enumerate(trees)
        for node_no, node in enumerate(tree)
    ]


def holdout_log() -> list[dict]:
    rng = random.Random(6)
    boundary_scores = [
        0.0,
        -0.0,
        0.07,
        0.29,
        0.5,
        0.57,
        0.9,
        1.0,
        math.nextafter(0.5, 1),
    ]
    valid_predictions = [
        (int(rng.random() < 0.3), rng.choice(boundary_scores)) for _ in range(60)
    ]
    invalid_predictions = [
        (None, 0.9),
        (2, 0.9),
        (1, None),
        (1, math.nan),
        (0, 1.5),
        (0, -0.1),
    ]
    predictions_by_trial = {
        1: [(1, 0.2), (0, 0.2), (0, 0.2)],
        2: valid_predictions + invalid_predictions,
        3: valid_predictions,
        4: [(0, 0.1), (0, 0.7)],
        5: invalid_predictions,
        99: [(1, 0.8), (1, 0.9)],
    }
    entries = [
        (*prediction, trial_id, holdout)
        for trial_id, predictions in predictions_by_trial.items()
        for holdout in ("validation", "test")
        for prediction in predictions
    ]
    timestamps = [
        datetime(2021, 3, 13, 23, 59, 59),
        datetime(2021, 3, 14),
        datetime(2021, 3, 14, 2, 30),
    ]
    return [
        make_prediction(
            n,
            outcome,
            score,
            trial_id=trial_id,
            holdout=holdout,
            scored_at=timestamps[n % 3],
        )
        for n, (outcome, score, trial_id, holdout) in enumerate(entries)
    ]


def tuning_trials() -> list[dict]:
    fixed_params = {
        "learning_rate": 0.1,
        "min_child_weight": 3.0,
        "gamma": 0.0,
        "scale_pos_weight": 5.0,
    }
    return [
        {"trial_id": trial_id, "max_depth": trial_id, **fixed_params}
        for trial_id in range(1, 7)
    ]


def case_files() -> dict[str, list[str]]:
    return {
        "first +100%.csv": MALFORMED_CASE_FILE,
        "_second.csv": [
            "a,b",
            make_case_line(death_yn="Yes"),
            make_case_line(res_state="VI"),
        ],
        "only_header.csv": [CASE_HEADER],
    }


def build_climate_files() -> dict[str, list[str]]:
    return {
        name: [
            "\N{BYTE ORDER MARK}" + header,
            *[make_station_line(name, 1, "TX", "-3.5")] * 2,
            make_station_line(name, 2, "TX", "8"),
            *(
                make_station_line(name, 3, "NY", value)
                for value in ("", "NA", "*", "8,5", "1e3", " 4")
            ),
            make_station_line(name, 4, "", "5"),
            make_station_line(name, "x", "TX", "5"),
            "",
            "5;Field;TX",
        ]
        for name, header in STATION_HEADERS.items()
    }


def build_county_file() -> list[str]:
    def make_line(
        object_id, fips_code: str, name: str = "Lake", density: str = "50.5"
    ) -> str:
        return (
            f"{object_id},{name},TX,48,001,{fips_code},1000,{density},9,9,9,9,9,9,10.5"
        )

    header = (
        "FID,NAME,STATE,STATE_FIPS,CNTY_FIPS,FIPS,POPULATION,POP_SQMI,POP2010,POP10_SQMI,"
        "HOUSEHOLDS,MED_AGE,FARMS,CROP_ACRES,SQMI"
    )
    return [
        "\N{BYTE ORDER MARK}" + header,
        make_line(1, "48001", '"Lake, ""Upper"""'),
        make_line(2, "6037.0", density='"12,5"'),
        make_line(3, '"06037"', density="*"),
        make_line(4, ""),
        "",
        make_line(5, "6x"),
        make_line("?", "48003"),
        make_line(6, "48005") + ",more",
        make_line(7, "48007")[:20],
        make_line(8, "48009", '"Open'),
        header,
    ]


def build_all_tables() -> dict[str, list[dict]]:
    headerless_row = {
        "line_id": -1,
        "file_name": "cut.csv",
        "line_no": 250_000,
        "line_text": make_case_line(),
    }
    return {
        "case_reports": case_reports(),
        "case_revisions": case_revisions(),
        "case_file_lines": [*files_to_line_rows(case_files()), headerless_row],
        "climate_file_lines": files_to_line_rows(build_climate_files()),
        "county_file_lines": files_to_line_rows({"counties.csv": build_county_file()}),
        "station_temperature": stations("station_temperature", "", 60.0),
        "station_wind": stations("station_wind", "", 9.0),
        "station_humidity": stations("station_humidity", "_a", 70.0),
        "counties": counties(),
        "model_nodes": model_nodes(),
        "holdout_log": holdout_log(),
        "tuning_trials": tuning_trials(),
    }
