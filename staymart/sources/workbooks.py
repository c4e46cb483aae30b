"""Read named sheets from a table of XLSX workbooks."""

from collections.abc import Collection
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staymart.sources import xlsx

cloudpickle.register_pickle_by_value(xlsx)

_ROW_SCHEMA = """sheet string, row_no int,
    cells array<struct<column_no int, column_name string, cell_text string, cell_number double>>"""


def read_rows(
    workbooks: DataFrame, sheets: Collection[str], skip_rows: int
) -> DataFrame:
    """Return the non-blank sheet rows below the header, which follows the first `skip_rows` rows.

    `workbooks` must have `file_name` and binary `content`; all columns except `content` are passed
    through. `cells` contains the row's non-blank cells. A blank header becomes `Unnamed: N`.
    """
    schema = StructType(
        [*workbooks.drop("content").schema, *StructType.fromDDL(_ROW_SCHEMA)]
    )
    decode = partial(
        xlsx.decode_batches,
        sheets=tuple(sheets),
        header_row=skip_rows + 1,
        schema=to_arrow_schema(schema),
    )
    return workbooks.mapInArrow(decode, schema)


def read_cells(
    workbooks: DataFrame, sheets: Collection[str], skip_rows: int
) -> DataFrame:
    """Return one row per non-blank cell below the header, with its position and column name."""
    rows = read_rows(workbooks.select("file_name", "content"), sheets, skip_rows)
    return rows.select("file_name", "sheet", "row_no", F.inline("cells"))
