import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from reeltally import schemas
from reeltally.sources.external import (
    ExternalTable,
    elasticsearch_index,
    mongodb_collection,
)
from tests.support import assert_same_rows, table


def test_file_sink_uses_document_field_names_and_rejects_overwrite(spark, tmp_path):
    ratings = table(spark, schemas.RATING, [(1, 2, 3.5, 4), (5, 6, None, None)])
    external = ExternalTable("json", {"path": str(tmp_path / "out")})
    external.write(ratings.withColumn("_id", lit("x")))
    assert "timestamp" in spark.read.json(str(tmp_path / "out")).columns
    with pytest.raises(PySparkException, match="already exists"):
        external.write(ratings)
    with pytest.raises(ValueError, match="never overwritten"):
        external.write(ratings, "overwrite")
    external.write(ratings, "append")
    assert_same_rows(external.read(spark, schemas.RATING), ratings.union(ratings))


# The hosts are placeholders; a fake connector only records its inputs.
@pytest.mark.parametrize(
    ("target", "mode"),
    [
        (mongodb_collection("mongodb://db.invalid", "site", "movies"), "overwrite"),
        (elasticsearch_index("search.invalid", "movies", "mid"), "append"),
    ],
)
def test_connector_receives_options_mode_and_rows(spark, tmp_path, target, mode):
    capture_path = tmp_path / "note.json"

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return target.format

        def writer(self, schema, overwrite):
            writer_args = [dict(self.options), overwrite]

            class RecordingWriter(DataSourceWriter):
                def write(self, rows):
                    capture_path.write_text(
                        json.dumps([*writer_args, [row.asDict() for row in rows]])
                    )
                    return WriterCommitMessage()

            return RecordingWriter()

    spark.dataSource.register(FakeDataSource)
    target.write(table(spark, "mid long, descr string", [(7, "plot")]), mode)
    assert json.loads(capture_path.read_text()) == [
        target.options,
        mode == "overwrite",
        [{"mid": 7, "describe": "plot"}],
    ]
