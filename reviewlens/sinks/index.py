"""Search-index documents: stable ids and bulk-load files.

A report row becomes a JSON document with an id built from its key columns
only, so re-publishing a report updates documents in place. The bulk files
hold, per row, an action line naming the index and id (an upsert; the index
is created by the loader on first use) and the document line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def document_id(keys: Sequence[str]) -> F.Column:
    """A string id from the key columns' text forms, joined by ``|``."""
    return F.concat_ws(KEY_SEPARATOR, *[F.col(k).cast("string") for k in keys])


def index_documents(df: DataFrame, keys: Sequence[str], fields: Sequence[str] | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the key columns, those in ``keep`` and ``document`` (a JSON object of ``fields``).

    Null field values are written as JSON null, so every document has the
    same fields.
    """
    fields = list(df.columns if fields is None else fields)
    document = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(document_id(keys).alias("doc_id"), *keys, *keep, document.alias("document"))


def bulk_lines(documents: DataFrame, index: str) -> DataFrame:
    """Two bulk-API lines per document: an upsert action and the partial document."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col("doc_id").alias("_id")).alias("update")))
    body = F.concat(F.lit('{"doc":'), F.col("document"), F.lit(',"doc_as_upsert":true}'))
    return documents.select(F.concat_ws("\n", action, body).alias("value"))


def write_bulk_files(documents: DataFrame, index: str, path: str) -> None:
    """Write bulk-load files (newline-delimited JSON) for ``index`` to ``path``.

    ``path`` must be new: files are written once and never replaced.
    """
    bulk_lines(documents, index).write.mode("errorifexists").text(path)


SEARCH_CONNECTOR = "org.elasticsearch.spark.sql"


def connector_available(spark, source: str = SEARCH_CONNECTOR) -> bool:
    """Whether the search-index data source is on the session's classpath."""
    try:
        lookup = spark.sparkContext._jvm.org.apache.spark.sql.execution.datasources.DataSource
        lookup.lookupDataSource(source, spark._jsparkSession.sessionState().conf())
        return True
    except Exception:
        return False


def publish_to_index(documents: DataFrame, index: str, nodes: str, id_column: str = "doc_id",
                     port: int = 9200, wan_only: bool = True, mode: str = "append",
                     options: dict[str, str] | None = None) -> None:
    """Upsert rows into a search index through the connector's data source.

    Each row becomes a document with id ``id_column``; the index is created on
    first write. Needs the connector jar on the classpath (a Spark 4 /
    Scala 2.13 build); without it, write bulk files with
    :func:`write_bulk_files` instead.
    """
    spark = documents.sparkSession
    if not connector_available(spark):
        raise RuntimeError(f"data source {SEARCH_CONNECTOR} is not on the classpath; "
                           "use write_bulk_files for an offline bulk load")
    settings = {
        "es.nodes": nodes,
        "es.port": str(port),
        "es.resource": index,
        "es.mapping.id": id_column,
        "es.write.operation": "upsert",
        "es.index.auto.create": "true",
        "es.nodes.wan.only": str(wan_only).lower(),
    }
    settings.update(options or {})
    documents.write.format(SEARCH_CONNECTOR).options(**settings).mode(mode).save(index)
