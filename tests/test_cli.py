"""Test the command-line interface and work directory resolution."""

import pytest

from tests.helpers import timestamp_at, land, make_message, rows, make_vote_payload
from windrow.cli import build_parser, main
from windrow.functions.times import Tumbling
from windrow.session import CHECKPOINT_DIR, get_shared_dir, new_work_dir


def test_flags_are_parsed_by_parameter_type():
    command = "window_top_words --input_topic a --output_table b --window 60+5"
    args = build_parser().parse_args([*command.split(), "--allowed_lateness=unlimited"])
    assert (args.window, args.limit, args.allowed_lateness) == (
        Tumbling(60, 5),
        10,
        None,
    )


def test_votes_round_trip_through_catalog_table(spark, tmp_path):
    input_topic = land(tmp_path / "topic", [make_message(61, make_vote_payload())])
    load_args = [
        "votes_to_table",
        f"--input_topic={input_topic}",
        "--output_table=loaded",
        "--window_size=1",
    ]
    main([*load_args, "--run=catch_up"], spark)
    assert rows(spark.table("loaded"), "WindowStart") == [(timestamp_at(60),)]
    output_topic = f"{tmp_path}/again"
    main(
        [
            "publish_votes",
            "--votes=loaded",
            f"--output_topic={output_topic}",
            "--load=one",
        ],
        spark,
    )
    assert rows(spark.read.parquet(output_topic), "payload") == [
        (make_vote_payload().encode(),)
    ]


def test_query_command_saves_results(spark, recorded, tmp_path):
    flags = [f"--data_dir={recorded}/sf0.001", f"--save_to={tmp_path}/top"]
    main(["query", "top_words", *flags], spark)
    assert spark.read.parquet(f"{tmp_path}/top").count() == 100


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    assert new_work_dir(spark, "any").startswith(spark.conf.get(CHECKPOINT_DIR))


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(spark)
