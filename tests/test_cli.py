import pytest

from moodwire import cli
from moodwire.sources.datasets import RESPONSES
from tests.support import START, Inbox, response, rows, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])

    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.get_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_parses_typed_parameters_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        stored_predictions=[{"seq": 1, "ingested_at": START}, {"seq": 2}],
    )
    output_path = f"{tmp_path}/result"

    cli.main(
        [
            "run",
            "merge_sentiment_counts",
            data_dir,
            "day=2024-03-09",
            "--save",
            output_path,
        ]
    )

    assert rows(spark.read.parquet(output_path), "scope", "cnt") == [
        ("all", 1),
        ("source", 1),
    ]


@pytest.mark.parametrize(
    "setting, complaint", [("days=1", "out_dir, day"), ("day=soon", "day: ")]
)
def test_invalid_parameter_exits_with_error_message(setting, complaint):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(["run", "merge_sentiment_counts", "anywhere", setting])


def test_serve_once_prints_both_panels(spark, model, tmp_path, capsys):
    model.save(spark, f"{tmp_path}/model")
    inbox = Inbox(spark, RESPONSES, tmp_path)
    inbox.add([response(1, "Rail soars", "Rail sinks")])

    cli.main(
        [
            "serve",
            "queue",
            "unread",
            str(tmp_path),
            "--inbox",
            str(inbox.folder),
            "--once",
        ]
    )

    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|Positive|Railsoars|" in stdout
    assert "|Negative|1|" in stdout


def test_serve_applies_search_rate_limit_and_all_titles_options(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    inbox = Inbox(spark, RESPONSES, tmp_path)
    inbox.add(
        [response(1, "Rail soars", "Ferry sinks"), response(2, "Rail sinks", lang="de")]
    )
    inbox.add([response(3, "Rail soars")])
    options = (
        "--once --table searched --terms rail --lang en --all-titles --rate 1".split()
    )

    cli.main(
        [
            "serve",
            "queue",
            "unread",
            str(tmp_path),
            "--inbox",
            str(inbox.folder),
            *options,
        ]
    )

    served_rows = rows(spark.table("searched"), "batch_id", "title")
    assert served_rows == [(0, "Rail soars"), (1, "Rail soars")]


def test_run_parses_comma_separated_list_parameter(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", feed_responses=[response(1, "a", "b", "c")]
    )
    args = ["page_sizes=1,2", "intervals=60", "--save", f"{tmp_path}/result"]

    cli.main(["run", "polling_tradeoffs", data_dir, *args])

    assert rows(spark.read.parquet(f"{tmp_path}/result"), "page_size", "lost") == [
        (1, 2),
        (2, 1),
    ]
