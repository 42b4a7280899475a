"""Read orders from CSV files. The input is a DataFrame of ``file_name`` and ``content``, one row per file.

Spark's CSV reader applies one header to all files, but these files differ in their columns and column order. To read
files of any size from a directory, use :mod:`cashtide.sources.csv_tables`.
"""

from functools import partial

from pyspark.sql import DataFrame

from cashtide.functions.parsing import parse
from cashtide.schema import LOADED_COLUMNS, REQUIRED_COLUMNS
from cashtide.sources.decoders import decode_csv
from cashtide.sources.files import decode_each, with_loaded_columns

# Sort key that orders records across all files.
POSITION_COLUMNS = ("file_name", "record_no")


def decode_csv_files(files_df: DataFrame) -> DataFrame:
    """Parse each file once, using its own header, for :func:`extract_order_rows` and :func:`get_rejected_files`."""
    decode = partial(decode_csv, columns=LOADED_COLUMNS, required=REQUIRED_COLUMNS)
    records_df = decode_each(
        files_df, decode, "missing array<string>, record_no int, fields array<string>"
    )
    # Only record splitting has to be sequential per file, so rebalance before the more expensive type conversion.
    return with_loaded_columns(records_df.hint("rebalance"), "fields", parse)


def extract_order_rows(decoded_df: DataFrame) -> DataFrame:
    """Return each record's :data:`POSITION_COLUMNS` and loaded columns. Missing, empty and unparseable values are null."""
    return decoded_df.filter("missing IS NULL").selectExpr(
        *POSITION_COLUMNS, *LOADED_COLUMNS
    )


def get_rejected_files(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected files and the required columns ``missing`` from each."""
    return decoded_df.filter("missing IS NOT NULL").select("file_name", "missing")
