"""Numbers that tell rows apart where ids repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.storage import shared_folder, stored

#: Column with the number of a row.
NUMBER = "number_of_row"


def ids_repeat(docs: DataFrame, id_column: str) -> bool:
    ids = docs.select(F.col(id_column).cast("bigint").alias("id")).where("id IS NOT NULL")
    return not ids.groupBy("id").count().where("count > 1").isEmpty()


def numbered(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows with a NUMBER of their own, in the order of their ids; null for a null id.

    Where no id repeats, the ids themselves serve. Otherwise the rows are sorted and written once.
    """
    own = F.col(id_column).cast("bigint")
    if not ids_repeat(docs, id_column):
        return docs.withColumn(NUMBER, own)
    rows = docs.orderBy(own, text_column).withColumn(NUMBER, F.monotonically_increasing_id())
    rows = rows.withColumn(NUMBER, F.when(own.isNotNull(), F.col(NUMBER)))
    return stored(rows, shared_folder(docs.sparkSession, "numbered"), "rows")
