"""Expressions that split a column of CSV text into records and fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){QUOTED_FIELD}|"|\r(?!\n))++'

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FIELD = rf"((?:{QUOTED_FIELD})?[^,]*+),"


def split_records(body: Column) -> Column:
    """Split CSV text into records, header included. Drop the BOM, line endings and empty lines."""
    text = F.when(
        body.startswith(_BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    ).otherwise(body)
    return F.regexp_extract_all(text, F.lit(RECORD), 0)


def split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unquoted).otherwise(field)

    quoted_fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD), 1)
    return F.when(record.contains('"'), F.transform(quoted_fields, unquote)).otherwise(
        F.split(record, ",")
    )
