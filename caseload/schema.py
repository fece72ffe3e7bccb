"""Column names, code values and table schemas of the case register and its lookup tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from caseload.errors import SchemaError

CONFIRMED_STATUS = "Laboratory-confirmed case"
OUTCOME = "death_yn"

# Yes/No questions of the case form, in form order.
CLINICAL_FLAGS = (
    "hosp_yn",
    "icu_yn",
    "hc_work_yn",
    "pna_yn",
    "abxchest_yn",
    "acuterespdistress_yn",
    "mechvent_yn",
)
SYMPTOM_FLAGS = (
    "fever_yn",
    "sfever_yn",
    "chills_yn",
    "myalgia_yn",
    "runnose_yn",
    "sthroat_yn",
    "cough_yn",
    "sob_yn",
    "nauseavomit_yn",
    "headache_yn",
    "abdom_yn",
    "diarrhea_yn",
)
PREDICTOR_FLAGS = (*CLINICAL_FLAGS, *SYMPTOM_FLAGS, "medcond_yn")
FLAGS = (*PREDICTOR_FLAGS, OUTCOME)

# All fields of a case, in source file order.
CASE_FIELDS = (
    "current_status",
    "cdc_report_dt",
    "onset_dt",
    "pos_spec_dt",
    "race_ethnicity_combined",
    "cdc_case_earliest_dt",
    "sex",
    *PREDICTOR_FLAGS,
    "county_fips_code",
    "res_county",
    "res_state",
    "age_group",
    OUTCOME,
)

# Sparse or redundant fields. Dropped before the completeness check so their nulls exclude no cases.
NON_STUDY_FIELDS = (
    "current_status",
    "cdc_report_dt",
    "onset_dt",
    "pos_spec_dt",
    "res_county",
)
STUDY_COLUMNS = tuple(field for field in CASE_FIELDS if field not in NON_STUDY_FIELDS)

# Station measure -> the case column that holds its monthly state mean.
CLIMATE_COLUMNS = {
    "temperature": "avg_temp",
    "wind_speed": "avg_wind",
    "humidity_afternoon": "avg_humidity_a",
    "humidity_morning": "avg_humidity_m",
}
EXPOSURES = (*CLIMATE_COLUMNS.values(), "pop_density")

# Station measure -> (wide source table, column suffix in that table).
STATION_MEASURES = {
    "temperature": ("station_temperature", ""),
    "wind_speed": ("station_wind", ""),
    "humidity_afternoon": ("station_humidity", "_a"),
    "humidity_morning": ("station_humidity", "_m"),
}
STATION_TABLES = ("station_temperature", "station_wind", "station_humidity")

MONTHS = range(1, 13)
ANNUAL_PERIOD = 0
PERIOD_COLUMNS = {**{month: f"m{month:02d}" for month in MONTHS}, ANNUAL_PERIOD: "ann"}

CASE_TYPES = {**dict.fromkeys(CASE_FIELDS, "string"), "county_fips_code": "bigint"}
_LINE_TYPES = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}


def _build_station_types(*suffixes: str) -> dict[str, str]:
    reading_columns = [
        period + suffix for period in PERIOD_COLUMNS.values() for suffix in suffixes
    ]
    return {
        "station_id": "bigint",
        "station_name": "string",
        "state": "string",
        "record_years": "int",
        **dict.fromkeys(reading_columns, "double"),
    }


TABLE_TYPES: Mapping[str, Mapping[str, str]] = {
    "case_reports": {"case_id": "bigint", **CASE_TYPES},
    "case_revisions": {
        "revision_id": "bigint",
        "case_id": "bigint",
        "revised_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **CASE_TYPES,
    },
    "case_file_lines": _LINE_TYPES,
    "climate_file_lines": _LINE_TYPES,
    "county_file_lines": _LINE_TYPES,
    "station_temperature": _build_station_types(""),
    "station_wind": _build_station_types(""),
    "station_humidity": _build_station_types("_m", "_a"),
    "counties": {
        "object_id": "bigint",
        "fips": "bigint",
        "county_name": "string",
        "state": "string",
        "population": "double",
        "sqmi": "double",
        "pop_sqmi": "double",
    },
    "model_nodes": {
        "tree_no": "int",
        "node_no": "int",
        "is_leaf": "boolean",
        "feature": "string",
        "threshold": "double",
        "left_no": "int",
        "right_no": "int",
        "missing_left": "boolean",
        "leaf_value": "double",
        "cover": "double",
    },
    "holdout_log": {
        "entry_id": "bigint",
        "trial_id": "bigint",
        "holdout": "string",
        OUTCOME: "int",
        "probability": "double",
        "scored_at": "timestamp_ntz",
    },
    "tuning_trials": {
        "trial_id": "bigint",
        "learning_rate": "double",
        "max_depth": "int",
        "min_child_weight": "double",
        "gamma": "double",
        "scale_pos_weight": "double",
    },
}

# Declared type -> other stored types that may be cast to it.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column types as a Spark DDL schema string."""
    return ", ".join(f"{name} {type_name}" for name, type_name in types.items())


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise `SchemaError` if the DataFrame is missing any of the columns."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise SchemaError(f"{dataset_name} lacks the columns {', '.join(missing)}")


def enforce_schema(
    df: DataFrame, types: Mapping[str, str], dataset_name: str
) -> DataFrame:
    """Select and cast the declared columns; raise if one is missing or has an incompatible type."""
    require_columns(df, types, dataset_name)
    actual = dict(df.dtypes)
    mismatches = [
        f"{column} is {actual[column]}, not {expected}"
        for column, expected in types.items()
        if actual[column] != expected
        and actual[column] not in _COMPATIBLE_TYPES.get(expected, ())
    ]
    if mismatches:
        raise SchemaError(f"in {dataset_name}, {'; '.join(mismatches)}")
    if df.dtypes == list(types.items()):
        return df
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in types.items())
    )
