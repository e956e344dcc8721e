"""Helpers for comparing results as multisets of rows and inspecting query plans."""

from collections import Counter

from gigsheet.sql_definitions import build_definition_sql

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    # Add a small epsilon so short decimals, such as prices, do not fall on a rounding boundary.
    return round(value + 1.234e-9, 6) if isinstance(value, float) else value


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted by their string representation."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=str)


def assert_same_rows(actual, expected):
    actual, expected = (
        Counter(map(_normalize_value, rows)) for rows in (actual, expected)
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows such as {sorted(unexpected, key=str)[:3]}, "
        f"{len(missing)} missing rows such as {sorted(missing, key=str)[:3]}"
    )


def run_sql(conn, sql):
    """Run a DuckDB query and return its (column name, Spark type) pairs and its rows."""
    relation = conn.sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    return list(zip(relation.columns, types)), relation.fetchall()


def fetch_definition_rows(conn, name, columns="*"):
    """Run the named SQL definition and return its rows."""
    return conn.sql(f"SELECT {columns} FROM ({build_definition_sql(name)})").fetchall()


def count_scanned_rows(df):
    """Execute the DataFrame and count its Parquet scan output rows. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def count_shuffled_rows(df):
    """Execute the DataFrame and count the shuffle records written. AQE must be disabled."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = (node.children().apply(i) for i in range(node.children().size()))
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_shuffle_records, children)
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
