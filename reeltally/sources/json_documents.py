"""Read and validate schemaless document store exports in JSON Lines format."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    lit,
    when,
)
from pyspark.sql.types import DataType, StructType

from reeltally import schemas
from reeltally.functions.json_fields import (
    infer_json_type,
    marked,
    strip_name_prefix,
    get_field_value,
    with_fields,
)
from reeltally.workspace import materialize


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as unparsed lines in a single ``doc`` column."""
    return spark.read.text(path).toDF("doc")


def check_documents(
    docs: DataFrame,
    schema: StructType,
    required: Collection[str],
    stored_as: Mapping[str, str],
) -> DataFrame:
    """Validate documents against a numeric schema, returning its columns followed by ``reason`` and ``doc``.

    Both are null for valid documents. Otherwise ``reason`` is ``unreadable`` or the name of the first field that
    has the wrong type or is ``required`` but has no value. Quoted numbers are strings and fail validation.
    ``stored_as`` maps column names to JSON field names where they differ. Fields outside the schema are dropped.
    """
    raw_df = with_fields(docs).select(
        "doc",
        col("names").isNull().alias("_is_unreadable"),
        *[
            get_field_value(marked(stored_as.get(name, name))).alias(f"_{name}")
            for name in schema.names
        ],
    )
    typed_df = raw_df.withColumns(
        {f.name: _number(col(f"_{f.name}"), f.dataType) for f in schema}
    )
    reason = when(col("_is_unreadable"), "unreadable")
    for name in schema.names:
        expects_value = lit(name in required) | col(f"_{name}").isNotNull()
        reason = reason.when(col(name).isNull() & expects_value, name)
    return typed_df.withColumn("reason", reason).select(
        *schema.names,
        "reason",
        when(col("reason").isNotNull(), col("doc")).alias("doc"),
    )


def check_rating_documents(docs: DataFrame) -> DataFrame:
    """Run ``check_documents`` on ratings. User and movie IDs are required; score and timestamp are optional."""
    return check_documents(
        docs, schemas.RATING, required=("uid", "mid"), stored_as={"ts": "timestamp"}
    )


def field_report(docs: DataFrame) -> DataFrame:
    """Return the count and share of documents for each top-level field and JSON type.

    Scans every document, whereas schema inference would sample. Documents that are not JSON objects are
    counted as ``unreadable`` under an empty field name.
    """
    # Add one null field name per document so the total document count comes from the same pass.
    field_names = concat(array(lit(None)), coalesce(array_distinct("names"), array()))
    counts_df = materialize(
        with_fields(docs)
        .withColumn("name", explode_outer(field_names))
        .select(
            strip_name_prefix("name").alias("field"),
            get_field_value(col("name")).alias("value"),
            "names",
        )
        .withColumn(
            "kind",
            when(col("names").isNull(), "unreadable").otherwise(
                infer_json_type(col("value"))
            ),
        )
        .groupBy("field", "kind")
        .agg(count("*").alias("docs"))
    )
    total_docs = counts_df.where(col("field").isNull()).agg(F.sum("docs")).scalar()
    report_df = counts_df.where(
        col("field").isNotNull() | (col("kind") == "unreadable")
    )
    return report_df.fillna({"field": ""}).withColumn("share", col("docs") / total_docs)


def _number(value: Column, data_type: DataType) -> Column:
    # The marker on string values stops them from casting to numbers. Integer casts reject fractions and exponents.
    number = value.try_cast(data_type)
    return (
        when(F.abs(number) < float("inf"), number)
        if data_type == schemas.DOUBLE
        else number
    )
