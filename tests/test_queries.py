"""Test built-in queries against DuckDB or brute force, using recorded tables plus edge-case rows."""

import re
import unicodedata
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_close,
    assert_matches_sql,
    get_executed_plan,
    rows,
    run_sql,
)
from tests.odd_rows import EDGE_CASE_ROWS
from windrow.jobs.archive import records_to_files
from windrow.jobs.publishing import titles_to_topic
from windrow.jobs.windowed_words import windowed_wordcount_to_table
from windrow.plans import (
    delivery,
    titles,
    titles_sql,
    votes,
    votes_sql,
    words,
)
from windrow.session import scoped_settings
from windrow.sinks.window_files import extract_window_start
from windrow.sources.files import INPUT_PARTITIONS
from windrow.sources.recorded import read_table
from windrow.streaming.options import ZERO_LATENESS_OPTIONS, StreamOptions
from windrow.streaming.replay import replay_by_period


@pytest.fixture(scope="module")
def data_dir(recorded, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, edge_case_rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(recorded / "sf0.001" / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(edge_case_rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def split_lines(data_dir):
    return [
        re.findall(r"[\w']+", line["value"])
        for line in read_parquet_rows(data_dir, "text_lines")
    ]


@pytest.fixture(scope="module")
def window_counts(data_dir):
    return run_sql(titles_sql.WINDOW_WORD_COUNTS, data_dir).to_pylist()


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_wordcount_prunes_columns_and_shuffles_once(spark, recorded, size):
    plan = get_executed_plan(words.document_wordcount(spark, str(recorded / size)))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan and "ReadSchema: struct<text:string>" in plan


def test_input_is_repartitioned_when_configured(spark, data_dir):
    with scoped_settings(spark, {INPUT_PARTITIONS: "5"}):
        assert "RoundRobinPartitioning(5)" in get_executed_plan(
            words.document_wordcount(spark, data_dir)
        )


def test_title_pipeline_matches_sql_with_one_file_per_trigger(
    spark, data_dir, tmp_path
):
    responses_path = f"{data_dir}/title_responses.parquet"
    topic = str(tmp_path / "topic")
    with scoped_settings(spark, {INPUT_PARTITIONS: "4"}):
        assert (
            len(
                titles_to_topic(spark, responses_path, topic)
                .drain()
                .output.read()
                .inputFiles()
            )
            == 4
        )
    options = StreamOptions(source_options={"maxFilesPerTrigger": "1"})
    job = windowed_wordcount_to_table(
        spark, topic, str(tmp_path / "out"), options=options
    )
    assert_matches_sql(
        job.drain().output.read(), titles_sql.RESPONSE_WORD_COUNTS, data_dir
    )


@pytest.mark.parametrize(
    "query",
    [titles.trending_words, delivery.vote_audit_sample, delivery.vote_custom_windows],
)
def test_reused_results_are_scanned_once(spark, data_dir, query):
    assert get_executed_plan(query(spark, data_dir)).count("FileScan") == 1


def test_wordcount_groups_by_normalized_casefolded_word(spark, data_dir, split_lines):
    spellings = defaultdict(list)
    for word in (word for line in split_lines for word in line):
        spellings[unicodedata.normalize("NFKC", word).casefold()].append(word)
    result = rows(words.wordcount_user_function(spark, data_dir))
    assert result == sorted(
        (key, len(tokens), len(set(tokens))) for key, tokens in spellings.items()
    )
    assert ("strasse", 3, 3) in result


def test_word_graph_rank_matches_reference_page_rank(spark, data_dir, split_lines):
    nodes = {word for line in split_lines for word in line}
    edges = [edge for line in split_lines for edge in pairwise(line)]
    out_degrees = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(10):
        contributions = dict.fromkeys(
            nodes, sum(map(scores.get, nodes - out_degrees.keys())) / len(nodes)
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degrees[source]
        scores = {
            word: 0.15 / len(nodes) + 0.85 * contributions[word] for word in nodes
        }
    assert_close(rows(words.word_graph_rank(spark, data_dir)), sorted(scores.items()))


def test_summary_lookup_approximates_exact_term_counts(spark, data_dir, split_lines):
    exact_counts = Counter(word for line in split_lines for word in line)
    terms = sorted(
        {row["term"] for row in read_parquet_rows(data_dir, "track_terms")} - {None}
    )
    assert rows(words.word_count_summary_lookup(spark, data_dir)) == [
        (term, exact_counts.total(), pytest.approx(exact_counts[term], abs=1))
        for term in terms
    ]


def test_vocabulary_estimates_are_within_tolerance(spark, data_dir, window_counts):
    counts_by_period = defaultdict(Counter)
    for row in window_counts:
        start = row["window_start"]
        for period in (
            ("window", str(start)),
            ("day", str(start.date())),
            ("all", "all"),
        ):
            counts_by_period[period][row["word"]] += row["count"]
    assert rows(titles.vocabulary_estimates(spark, data_dir)) == [
        (*period, counts.total(), pytest.approx(len(counts), rel=0.05, abs=2))
        for period, counts in sorted(counts_by_period.items())
    ]


def test_heavy_hitters_are_within_error_bounds(spark, data_dir, window_counts):
    counts_by_day = defaultdict(Counter)
    for row in window_counts:
        counts_by_day[row["window_start"].date()][row["word"]] += row["count"]
    result = rows(titles.heavy_title_words(spark, data_dir))
    for day, counts in counts_by_day.items():
        heavy_hitters = {
            word for word, count in counts.items() if count >= 0.005 * counts.total()
        }
        assert heavy_hitters <= {row[1] for row in result if row[0] == day}
    for day, word, total, estimate in result:
        assert (
            total == counts_by_day[day].total()
            and counts_by_day[day][word] >= 0.004 * total
        )
        assert abs(estimate - counts_by_day[day][word]) <= 0.001 * total


def test_sharded_archive_preserves_records(spark, data_dir):
    result = votes.votes_to_sharded_files(spark, data_dir)
    assert_matches_sql(result.drop("shard"), votes_sql.ARCHIVED_RECORDS, data_dir)
    assert rows(result.select("shard").distinct()) == list(zip(range(5)))


def test_object_store_archive_preserves_records_with_one_window_per_object(
    spark, data_dir
):
    result = votes.vote_archive_to_object_store(spark, data_dir)
    assert_matches_sql(result.drop("object_name"), votes_sql.ARCHIVED_RECORDS, data_dir)
    names, windows = zip(*set(rows(result, "object_name", "WindowStart")))
    assert len(set(names)) == len(names) and max(Counter(windows).values()) == 5


def test_late_data_reload_preserves_archived_records(spark, data_dir):
    result = votes.vote_archive_late_reload(spark, data_dir)
    assert_matches_sql(
        result.drop("window_reloaded"), votes_sql.ARCHIVED_RECORDS, data_dir
    )
    reloaded_df = result.filter("window_reloaded").selectExpr(
        "timestamp(WindowStart) AS window_start"
    )
    late_windows_sql = (
        f"SELECT window_start FROM ({votes_sql.LATE_RECORDS}) WHERE late > 0"
    )
    assert len(run_sql(late_windows_sql, data_dir)) > 0
    assert_matches_sql(reloaded_df.distinct(), late_windows_sql, data_dir)


def test_quarantine_repair_recovers_votes_with_python_literals(spark, data_dir):
    repaired_messages_sql = """(
        SELECT * REPLACE (try(encode(replace(decode(payload), ':True', ':true'))) AS payload)
        FROM vote_messages)"""
    expected_sql = votes_sql.TYPED_VOTES.replace("vote_messages", repaired_messages_sql)
    assert len(run_sql(expected_sql, data_dir)) > len(
        run_sql(votes_sql.TYPED_VOTES, data_dir)
    )
    assert_matches_sql(
        votes.vote_quarantine_repair(spark, data_dir), expected_sql, data_dir
    )


def test_streaming_archive_matches_reconciliation_counts(spark, data_dir, tmp_path):
    replay = replay_by_period(
        read_table(spark, data_dir, "vote_messages"), "delivered_at"
    )
    job = records_to_files(
        spark, replay.address, str(tmp_path / "archive"), options=ZERO_LATENESS_OPTIONS
    )
    records_by_window = (
        job.step_through(replay)
        .drain()
        .output.read()
        .groupBy(extract_window_start("file"))
    )
    report_df = delivery.vote_archive_reconcile(spark, data_dir).filter(
        "archive_rows > 0"
    )
    assert rows(records_by_window.count()) == rows(
        report_df, "window_start", "archive_rows"
    )


def test_weighted_assignment_covers_all_events_and_is_consistent_per_id(
    spark, data_dir
):
    result = rows(votes.weighted_assignment(spark, data_dir))
    ids = sorted(row["event_id"] for row in read_parquet_rows(data_dir, "events"))
    assert [row[0] for row in result] == ids and len(set(result)) == len(set(ids))


def test_lag_quantiles_are_within_rank_error(spark, data_dir):
    lags = defaultdict(list)
    for topic, table_name in {
        "titles": "title_messages",
        "votes": "vote_messages",
    }.items():
        for row in read_parquet_rows(data_dir, table_name):
            lag = row["delivered_at"] - row["publish_time"]
            lags[topic, row["publish_time"].timestamp() // 120 * 120].append(
                lag // lag.resolution
            )
    result = rows(delivery.delivery_lag_quantiles(spark, data_dir))
    assert len(result) == len(lags)
    for topic, start, count, *quantiles, max_lag in result:
        sorted_lags = sorted(lags[topic, start.timestamp()])
        assert (count, max_lag, quantiles) == (
            len(sorted_lags),
            sorted_lags[-1],
            sorted(quantiles),
        )
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, lag in enumerate(sorted_lags, start=1) if lag == quantile
            ]
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_audit_samples_up_to_twenty_distinct_messages_per_window(spark, data_dir):
    populations = defaultdict(set)
    samples = defaultdict(list)
    for row in read_parquet_rows(data_dir, "vote_messages"):
        if row["payload"] is not None:
            populations[row["publish_time"].timestamp() // 30 * 30].add(
                row["message_id"]
            )
    for start, message_id, population_size in rows(
        delivery.vote_audit_sample(spark, data_dir)
    ):
        assert population_size == len(populations[start.timestamp()])
        samples[start.timestamp()].append(message_id)
    for start, message_ids in populations.items():
        assert (
            len(samples[start])
            == len(message_ids & set(samples[start]))
            == min(20, len(message_ids))
        )
