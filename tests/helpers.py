"""Helpers for building inputs and comparing results. All texts, names and votes are synthetic."""

import json
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from windrow.schemas import MESSAGE_SCHEMA, TEXT_LINE_SCHEMA

MIDNIGHT = datetime(2024, 1, 1, tzinfo=UTC)
DAY = 86_400


def timestamp_at(seconds):
    """Return the timestamp `seconds` after `MIDNIGHT`."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_message(seconds, payload, message_id=1, delivered=None, **attributes):
    """Build a message published `seconds` after `MIDNIGHT`. String payloads are UTF-8 encoded."""
    return {
        "message_id": message_id,
        "payload": payload.encode() if isinstance(payload, str) else payload,
        "publish_time": timestamp_at(seconds),
        "delivered_at": timestamp_at(seconds if delivered is None else delivered),
        **attributes,
    }


def make_vote_payload(
    number=1, name="Ana", date="2024-01-01 09:00:00.000", **extra_fields
):
    """Build a JSON vote payload in the producer's format."""
    fields = {"Date": date, "Number": str(number), "Vote": name, **extra_fields}
    return json.dumps(fields, separators=(",", ":"))


def make_post_line(post_id, text="hello", **fields):
    """Serialize a post as a JSON feed line."""
    return json.dumps({"id": post_id, "text": text, **fields})


def make_wrapper_injection(text):
    """Append an injection suffix to a JSON object that closes the parser's internal wrapper."""
    return text + ',{"_seal":""}]}'


def make_feed_log_row(line_id, seconds, value, connection_id=1):
    """Build a row of the feed receiver's log."""
    return {
        "line_id": line_id,
        "connection_id": connection_id,
        "received_at": timestamp_at(seconds),
        "value": value,
    }


def make_df(spark, records, schema=MESSAGE_SCHEMA):
    """Create a DataFrame from dict records."""
    return spark.createDataFrame(_to_arrow_table(records, schema))


def text_lines(spark, lines_by_file):
    """Create a DataFrame with one row per line from a mapping of file id to lines."""
    records = [
        {"file_id": file_id, "line_no": line_no, "value": line}
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return make_df(spark, records, TEXT_LINE_SCHEMA)


def land(folder: Path, records, schema=MESSAGE_SCHEMA) -> str:
    """Atomically write dict records to a new Parquet file in `folder`."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / ".draft"
    pq.write_table(_to_arrow_table(records, schema), temp_path)
    temp_path.rename(folder / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def evaluate_expression(spark, inputs, input_type, expression):
    """Evaluate an expression on column `x` for each input, preserving input order."""
    indexed_df = spark.createDataFrame(
        list(enumerate(inputs)), f"n int, x {input_type}"
    )
    return [value for _, value in rows(indexed_df, "n", expression)]


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    stages = []
    first_job_id = context.dagScheduler().numTotalJobs()
    yield stages
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    attempts = map(context.statusStore().lastStageAttempt, stage_ids)
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())


def fail_at_call(monkeypatch, target, method_name, number):
    """Simulate a crash by patching a method to raise on call `number` (1-based)."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def call_or_fail(*args):
        if next(call_counter) == number:
            raise ConnectionError("interrupted")
        return original(*args)

    monkeypatch.setattr(target, method_name, call_or_fail)


def run_sql(query: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    actual, expected = df.toArrow(), run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    actual = actual.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )
    assert_close(_sorted_rows(actual), _sorted_rows(expected.cast(actual.schema)))


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal within floating-point tolerance."""

    def approx_if_float(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    assert actual == [tuple(map(approx_if_float, row)) for row in expected]


def _to_arrow_table(records, schema) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])
