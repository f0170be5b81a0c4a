"""Tables in external systems, accessed through any Spark data source.

The MongoDB and Elasticsearch helpers only fill in the options of the official Spark connectors, whose jars
must be on the cluster's classpath.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructField, StructType

from reeltally.schemas import conform_to_schema
from reeltally.sources.files import Files

# Maps column names to document store field names. The latter are SQL keywords, so the tables here avoid them.
DOCUMENT_FIELD_NAMES = {"descr": "describe", "languages": "language", "ts": "timestamp"}


@dataclass(frozen=True)
class ExternalTable:
    """A data source format, such as ``json``, ``jdbc`` or ``mongodb``, with the options that identify a table."""

    format: str
    options: Mapping[str, str]

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table and validate it against ``schema``, dropping extra fields such as a document's ``_id``.

        JSON files have no stored schema to validate, so a value of the wrong type fails the job that reads it.
        """
        if self.format == "json":
            source_schema = StructType(
                [
                    StructField(DOCUMENT_FIELD_NAMES.get(f.name, f.name), f.dataType)
                    for f in schema
                ]
            )
            return (
                self._reader(spark)
                .schema(source_schema)
                .load(mode="FAILFAST")
                .toDF(*schema.names)
            )
        df = self._reader(spark).load()
        renames = {
            field: column
            for column, field in DOCUMENT_FIELD_NAMES.items()
            if column not in df.columns
        }
        return conform_to_schema(df.withColumnsRenamed(renames), schema)

    def read_documents(self, spark: SparkSession) -> DataFrame:
        """Read each row as an unvalidated JSON ``doc``. Lines of JSON files are returned as is, even if malformed."""
        if self.format in ("json", "text"):
            return self._reader(spark).format("text").load().toDF("doc")
        df = self._reader(spark).load().withColumnsRenamed(DOCUMENT_FIELD_NAMES)
        return df.select(to_json(struct("*")).alias("doc"))

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, creating the table if it does not exist.

        Files go to a new ``edition-N`` folder under the path. Readers use the latest complete one, as ``read`` does.
        """
        if "path" not in self.options:
            return self.write(df, "overwrite")
        version = max(self._editions(df.sparkSession), default=0) + 1
        ExternalTable(
            self.format, {**self.options, "path": self._edition_path(version)}
        ).write(df)

    def write(self, df: DataFrame, mode: str = "error") -> None:
        """Write ``df`` with the document field names, using the given Spark save mode.

        A collection or index may be overwritten. A path may not, since Spark would first delete whatever is there.
        """
        if mode.lower() == "overwrite" and "path" in map(str.lower, self.options):
            raise ValueError("files are never overwritten; export to a new path")
        df.withColumnsRenamed(DOCUMENT_FIELD_NAMES).write.format(self.format).options(
            **self.options
        ).mode(mode).save()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format(self.format).options(**self.options)
        for path in map(
            self._edition_path, sorted(self._editions(spark), reverse=True)
        ):
            if Files(spark, path).exists(f"{path}/_SUCCESS"):
                return reader.option("path", path)
        return reader

    def _editions(self, spark: SparkSession) -> list[int]:
        names = (
            Files(spark, path).names(path) if (path := self.options.get("path")) else []
        )
        return [
            int(match[1])
            for name in names
            if (match := re.fullmatch(r"edition-(\d+)", name))
        ]

    def _edition_path(self, version: int) -> str:
        return f"{self.options['path']}/edition-{version:06d}"


def mongodb_collection(uri: str, database: str, collection: str) -> ExternalTable:
    """Return a table for a MongoDB collection, using the options of connector version 10."""
    return ExternalTable(
        "mongodb",
        {"connection.uri": uri, "database": database, "collection": collection},
    )


def elasticsearch_index(
    nodes: str, index: str, id_column: str | None = None
) -> ExternalTable:
    """Return a table for an index that is created on first use. With ``id_column``, appends upsert documents by id."""
    options = {"es.nodes": nodes, "es.resource": index, "es.index.auto.create": "true"}
    return ExternalTable(
        "es", options | ({"es.mapping.id": id_column} if id_column else {})
    )
