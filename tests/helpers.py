from collections import Counter
from datetime import UTC, date, datetime

from bronzegate.runs import DateWindow, Run
from bronzegate.storage.scratch import create_small_df as frame

__all__ = [
    "assert_same_rows",
    "bag",
    "files_of",
    "frame",
    "night",
    "records",
    "shuffles_of",
]


def records(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def bag(df, *columns):
    return Counter(tuple(row[name] for name in columns) for row in records(df))


def assert_same_rows(actual_df, expected_rows):
    """Assert that a DataFrame matches a list of dicts on the DataFrame's columns, ignoring row order."""

    def count_rows(rows):
        return Counter(
            tuple(
                round(v, 9) if isinstance(v := row[name], float) else v
                for name in actual_df.columns
            )
            for row in rows
        )

    actual = count_rows(records(actual_df))
    expected = count_rows(expected_rows)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"{actual_df.columns}\n{len(unexpected)} unexpected: {unexpected[:4]}\n{len(missing)} missing: {missing[:4]}"


def night(run_id, first_day=None, last_day=None):
    """Build nightly run ``run_id`` in April 2025, with an optional date window in that month."""
    window = (
        DateWindow(date(2025, 4, first_day), date(2025, 4, last_day))
        if first_day
        else DateWindow()
    )
    started_at = datetime(2025, 4, run_id + 1, 2, tzinfo=UTC)
    return Run(
        run_id,
        f"exec-{run_id}",
        f"proc-{run_id}",
        started_at,
        datetime(2025, 4, run_id, tzinfo=UTC),
        window,
    )


def files_of(table):
    return set(table.read().inputFiles())


def shuffles_of(df):
    """Return the columns and the number of records written so far for each shuffle in a non-adaptive plan."""

    def walk(node):
        if node.nodeName() == "Exchange":
            yield list(node.schema().names()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    return list(walk(df._jdf.queryExecution().executedPlan()))
