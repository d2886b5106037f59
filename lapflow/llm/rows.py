"""Row keys that let operators compute results on narrow tables and join them back to the full rows only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.functions.arrays import make_struct
from lapflow.operators.joins import join_summary

KEY = "row_key"


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, since Python workers cannot handle it."""
    return F.make_valid_utf8(text_or_empty(name))


def row_key(df: DataFrame, id_column: str = "doc_id") -> Column:
    """Build a key from the row's ``id`` and a hash of all columns, which distinguishes rows with duplicate or null ids."""
    columns = [_hashable_column(name, data_type) for name, data_type in df.dtypes]
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
    # A key read back from storage has nullable fields. Match that schema, or joining on it adds an extra shuffle.
    key_type = (
        f"struct<id: {df.schema[id_column].dataType.simpleString()}, variant: bigint>"
    )
    return make_struct(id=F.col(id_column), variant=row_hash).cast(key_type).alias(KEY)


def join_by_row_key(df: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df``, which must be unique on ``row_key``, onto ``df``. Unmatched rows get nulls."""
    result_cols = [name for name in results_df.columns if name != KEY]
    input_cols = [name for name in df.columns if name.lower() not in result_cols]
    joined = join_summary(
        _to_positional_columns(df, key, input_cols), results_df, KEY, "left"
    )
    return joined.select(*_restore_column_names(input_cols), *result_cols)


def lookup_by_row_key(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join each row of ``keys_df`` to the ``df`` row with the same ``row_key``, returned as the struct column ``row``."""
    deduped = _to_positional_columns(df, row_key(df), df.columns).dropDuplicates([KEY])
    return deduped.join(keys_df, KEY).select(
        F.struct(*_restore_column_names(df.columns)).alias("row"), *keys_df.columns
    )


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _hashable_column(name: str, data_type: str) -> Column:
    return (
        _quoted_column(name).cast("string")
        if "map<" in data_type or "variant" in data_type
        else _quoted_column(name)
    )


def _to_positional_columns(df: DataFrame, key: Column, names: list[str]) -> DataFrame:
    return df.select(
        key.alias(KEY),
        *(_quoted_column(name).alias(f"input_{i}") for i, name in enumerate(names)),
    )


def _restore_column_names(names: list[str]) -> list[Column]:
    return [F.col(f"input_{i}").alias(name) for i, name in enumerate(names)]
