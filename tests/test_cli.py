import pytest

from reeltally import schemas
from reeltally.cli import main
from tests.small_site import write_deliveries
from tests.support import collect_sorted_rows, table


@pytest.fixture
def run(store, capsys):
    def run_command(name, *args):
        main([name, store.location, *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_cli_end_to_end(spark, store, tmp_path, run):
    file_args = [
        arg
        for kind, path in write_deliveries(tmp_path).items()
        for arg in (f"--{kind}s", path)
    ]
    assert "load, statistics, documents" in run(
        "refresh", *file_args, "--run-id", "monday"
    )
    assert "Classic|heist" in run("lookup", "search_documents", "mid", 1)
    assert "|201001|" in run(
        "sql", "SELECT max(yearmonth) AS last FROM ratings_by_month"
    )
    assert "| HEIST|  1|  1|" in run("search", "HEIST")
    assert "Science" in run("query", "genre_top_k", "--target", store.location)
    assert "Science" in run("show", "genre_top_k")

    feed_path = str(tmp_path / "feed")
    int_ts_schema = "seq long, batch_no int, uid long, mid long, score double, ts int"
    table(spark, int_ts_schema, [(1, 1, 4, 5, 2.0, 9)]).write.parquet(feed_path)
    merge_args = ("merge", feed_path, "--into", "current_votes", "--batch-id", "week-1")
    assert (run(*merge_args), run(*merge_args)) == ("merged\n", "already merged\n")
    run("compact", "current_votes")
    assert store.read("current_votes").count() == 7
    assert len(run("superseded").splitlines()) == 2

    run("stream", feed_path, "--job", "genre-lists")
    assert dict(store.read("genre_top_movies").collect())["Western"] == [(5, 2.0)]


def test_missing_table_exits_with_one_line_error(run):
    with pytest.raises(
        SystemExit, match="reeltally statistics: there is no table ratings"
    ):
        run("statistics")


def test_exports_and_imports_tables_via_external_sources(spark, store, tmp_path, run):
    run("append-tags", write_deliveries(tmp_path)["tag"])
    run("export", "tag_documents", "json", f"path={tmp_path / 'export'}")
    run("import", "tag", "json", f"path={tmp_path / 'export'}")
    assert collect_sorted_rows(store.read("movie_tags")) == [
        ("json", *row) for row in collect_sorted_rows(store.read("tag_documents"))
    ]
    run("watch", tmp_path / "tag", "--kind", "tag")
    assert store.read("movie_tags").count() == 10


def test_stream_updates_documents_written_by_batch_upsert(spark, store, tmp_path, run):
    batch = [(1, "a", "x"), (2, "b", "y"), (None, "c", "z")]
    table(spark, schemas.PERSON, batch).write.parquet(str(tmp_path / "batch"))
    updates = [(1, 1, 2, "b", None), (2, 1, None, "d", None)]
    table(spark, schemas.change_schema(schemas.PERSON), updates).write.parquet(
        str(tmp_path / "inbox")
    )
    run("upsert", "people", tmp_path / "batch", "--id", "id")
    run("stream-people", tmp_path / "inbox")
    assert collect_sorted_rows(store.read("people")) == [
        (1, "a", "x", None, None),
        (2, "b", None, 1, 1),
    ]
    assert store.read("people_rejected").count() == 2
