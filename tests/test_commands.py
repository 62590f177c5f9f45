"""End-to-end tests for the command entry points. All reviews written here are synthetic."""

import json
from types import SimpleNamespace

import pytest

from reviewsift import cli, commands, session
from reviewsift.sources.csv_files import write_csv
from reviewsift.sources.tables import read_table
from tests.support import column, read_csv_records


@pytest.fixture
def review_csv(tmp_path):
    path = tmp_path / "inbox" / "reviews.csv"
    path.parent.mkdir()
    path.write_text(
        'review,label,ratings\n"Café, so good",OR,5\nBad.,CG,1\n ,OR,4\n',
        encoding="latin-1",
    )
    return str(path)


def test_cli_runs_commands(spark, review_csv, tmp_path, capsys):
    cli.main(["audit", review_csv])
    assert "rating_gap" in capsys.readouterr().out
    cli.main(
        [
            "publish-texts",
            review_csv,
            str(tmp_path / "topic"),
            "--sample",
            "9",
            "--encoding",
            "latin-1",
        ]
    )
    assert capsys.readouterr().out == "2\n"
    cli.main(["preview", str(tmp_path / "topic"), str(tmp_path)])
    previews = column(
        spark.read.parquet(str(tmp_path / "previews")), "preview", "preview"
    )
    assert previews == ["Bad.", "Café, so good"]


def test_cli_options_match_command_signatures():
    args = cli.build_parser().parse_args(["train", "in.csv", "out", "--skip-reports"])
    assert args.command is commands.train
    assert (args.dataset, args.encoding, args.skip_reports) == (
        "in.csv",
        "latin-1",
        True,
    )


def test_file_commands(spark, review_csv, tmp_path):
    input_dir = str(tmp_path / "inbox")
    assert commands.validate(spark, input_dir).select(
        "encoding", "record_count"
    ).collect() == [("latin-1", 3)]
    (tmp_path / "more.csv").write_text("review\nFine.\n")
    for _ in range(2):
        assert (
            commands.ingest(spark, input_dir, str(tmp_path / "ingested")).count() == 3
        )
        commands.combine(
            spark, review_csv, str(tmp_path / "more.csv"), str(tmp_path), "latin-1"
        )
    combined = {
        row["review_text"]: row["label"]
        for row in read_csv_records(tmp_path / "combined_csv")
    }
    assert combined == {"Café, so good": "OR", "Bad.": "CG", " ": "OR", "Fine.": "OR"}
    commands.split(
        spark, str(tmp_path / "combined_csv"), str(tmp_path / "split"), "utf-8"
    )
    assert [
        len(read_csv_records(tmp_path / "split" / name)) for name in ("train", "test")
    ] == [3, 1]


def test_merges_verdicts_into_topic_reviews(spark, review_csv, tmp_path):
    topic_path = str(tmp_path / "topic")
    verdicts_path = str(tmp_path / "verdicts")
    assert (
        commands.publish_texts(spark, review_csv, topic_path, encoding="latin-1") == 2
    )
    messages_df = spark.read.parquet(topic_path).filter("payload LIKE '%Bad%'")
    messages_df.selectExpr(
        "message_id", "'CG' AS true_label", "appended_at AS labeled_at"
    ).write.parquet(verdicts_path)
    merged_df = commands.merge_verdicts(spark, topic_path, verdicts_path, str(tmp_path))
    assert column(merged_df, "true_label", "review_text") == ["CG", None]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
