"""The streaming jobs as started from a command line."""

from __future__ import annotations

import pytest

from tickstream import submit
from tickstream.plans import feed
from tickstream.plans.streams import archive_glob
from tickstream.sources.tables import Layout, read_table
from tickstream.streaming.jobs import run_to_end


def test_bronze_needs_a_source():
    for given in (["bronze", "--base", "x"], ["bronze", "--base", "x", "--topic", "ticks"], ["silver"]):
        with pytest.raises(SystemExit):
            submit.arguments(given)
    assert submit.arguments(["bronze", "--base", "x", "--topic", "t", "--servers", "h:1"]).start == "earliest"


def test_three_jobs_in_order_fill_the_layers(spark, sf0001, tmp_path):
    common = ["--base", str(tmp_path / "layers"), "--checkpoints", str(tmp_path / "checkpoints"), "--once"]
    for own in (["bronze", "--archive", archive_glob(sf0001)], ["silver"], ["gold", "--window", "1 hour"]):
        run_to_end(submit.start(spark, submit.arguments(own + common)))
    gold = read_table(spark, Layout(str(tmp_path / "layers")).table("gold"))
    # All input is one micro-batch here, so nothing is late.
    assert gold.count() == feed.window_summary_hourly(spark, sf0001).count()
    assert (tmp_path / "checkpoints" / "gold").exists()


def test_settings_of_the_topic_reach_the_source(monkeypatch):
    seen = []
    monkeypatch.setattr(submit, "read_topic", lambda spark, topic, connection, *settings: seen.append((topic, connection.servers, *settings)))
    monkeypatch.setattr(submit.jobs, "start_bronze", lambda *given, **named: None)
    common = ["bronze", "--base", "x", "--topic", "t", "--servers", "h:1"]
    submit.start(None, submit.arguments(common))
    submit.start(None, submit.arguments([*common, "--records-per-batch", "500", "--fail-on-data-loss", "--start", "latest"]))
    assert seen == [("t", "h:1", "earliest", False, None), ("t", "h:1", "latest", True, 500)]
