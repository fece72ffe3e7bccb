"""Profile the columns of a DataFrame, and cast those that contain only numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from caseload.functions import coding, gaps
from caseload.functions.sql_text import literal, alias_expressions, stack


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its position, type, total row count and non-null count."""
    dtypes = dict(df.dtypes)
    counts = {
        "total_rows": "count(*)",
        **{column: f"count({column})" for column in columns},
    }
    stack_rows = [
        (literal(column), str(position), literal(dtypes[column]), "total_rows", column)
        for position, column in enumerate(columns, start=1)
    ]
    return df.agg(*alias_expressions(counts)).selectExpr(
        stack(
            stack_rows,
            ["column_name", "column_no", "data_type", "total_rows", "non_null"],
        )
    )


def detect_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column, indicating whether all non-missing values are decimal numbers."""
    counts = {}
    for column in columns:
        is_present = gaps.is_present(df, column)
        if gaps.is_string_column(df, column):
            is_numeric = coding.is_decimal_number(column)
        else:
            is_numeric = (
                is_present
                if isinstance(df.schema[column].dataType, NumericType)
                else "false"
            )
        counts[f"{column}_filled"] = f"count(IF({is_present}, 1, NULL))"
        counts[f"{column}_numeric"] = f"count(IF({is_numeric}, 1, NULL))"
    stack_rows = [
        (literal(column), f"{column}_filled", f"{column}_numeric") for column in columns
    ]
    return (
        df.agg(*alias_expressions(counts))
        .selectExpr(stack(stack_rows, ["column_name", "filled_cells", "numeric_cells"]))
        .selectExpr("*", "filled_cells = numeric_cells AS is_numeric")
    )


def convert_numeric(df: DataFrame, numeric_profile: DataFrame) -> DataFrame:
    """Cast the string columns that `detect_numeric_columns` flagged as numeric to double."""
    numeric_columns = [
        row.column_name for row in numeric_profile.filter("is_numeric").collect()
    ]
    return df.withColumns(
        {
            column: F.expr(f"double({gaps.missing_as_null(df, column)})")
            for column in numeric_columns
            if gaps.is_string_column(df, column)
        }
    )
