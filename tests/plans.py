"""Reading physical plans."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_plan_text(rows: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as printed:
        rows.explain(mode=mode)
    return printed.getvalue()


def get_shuffle_columns(rows: DataFrame) -> list[set[str]]:
    """The columns that each shuffle writes. Adaptive execution has to be off for a reused shuffle to count once."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput(?: \[\d+\])?: (.*)",
        get_plan_text(rows),
        re.MULTILINE,
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def get_sample_shuffles(rows: DataFrame) -> list[set[str]]:
    """The shuffles that carry whole samples: single, as the ``buf`` of a slot being packed, or as arrays."""
    carriers = [{"sample_ts"}, {"slot", "buf"}, {"samples"}, {"piece"}]
    return [
        columns
        for columns in get_shuffle_columns(rows)
        if any(carrier <= columns for carrier in carriers)
    ]
