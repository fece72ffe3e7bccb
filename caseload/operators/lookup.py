"""Join a large, skewed table to a lookup, using a broadcast or salted join based on lookup size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.runtime import get_parallelism

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class Lookup:
    """A lookup table, its join keys, and whether it is small enough to broadcast."""

    rows: DataFrame
    keys: tuple[str, ...]
    is_small: bool

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], max_rows: int = MAX_BROADCAST_ROWS
    ) -> "Lookup":
        """Collect up to `max_rows + 1` rows to check whether the lookup can be broadcast.

        A lookup within the limits is materialised from the collected rows, so later passes and
        micro-batches do not recompute it. A larger one keeps its original distributed DataFrame.
        """
        arrow_table = df.limit(max_rows + 1).toArrow()
        if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
            return cls(df, tuple(keys), is_small=False)
        local_df = df.sparkSession.createDataFrame(arrow_table, df.schema)
        return cls(local_df, tuple(keys), is_small=True)

    def attach(self, fact_df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup's non-key columns onto `fact_df`; `how` is 'left' or 'inner'.

        A small lookup is broadcast to avoid shuffling the fact table. A large one is joined on
        a salted key, so that a state or county with most of the cases does not overload one task.
        """
        if self.is_small:
            joined_df = fact_df.join(F.broadcast(self.rows), list(self.keys), how)
        else:
            joined_df = salted_join(fact_df, self.rows, self.keys, how)
        value_columns = [
            column for column in self.rows.columns if column not in self.keys
        ]
        return joined_df.selectExpr(*fact_df.columns, *value_columns)


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a salted 'left' or 'inner' join to spread skewed keys across tasks.

    The salt is derived from the partition ID, so even identical rows can be spread out, and a
    retried task assigns the same salt. There are enough salts for a key with a third of all fact
    rows to use a third of the tasks.
    """
    num_salts = math.ceil(get_parallelism(fact_df.sparkSession) / 3)
    salted_df = fact_df.selectExpr("*", f"spark_partition_id() % {num_salts} AS _salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
