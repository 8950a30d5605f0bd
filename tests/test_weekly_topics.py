"""Weekly topic counts: every order of arrival gives one result."""

from __future__ import annotations

from itertools import permutations

from tests.conftest import duck_for, rows_of, sql_rows
from tidewater.streaming.topics import WEEKLY_TOPICS_SQL, stream_weekly_topic_counts, table_stream, weekly_topic_stream


def test_equal_to_sql(spark, odd_lake):
    assert rows_of(stream_weekly_topic_counts(spark, odd_lake)) == sql_rows(duck_for(odd_lake), WEEKLY_TOPICS_SQL)


def test_any_order_of_arrival_with_restarts(spark, tmp_path):
    made = {
        "raw_repos": ("_row_id string, _load_id string, updated_at timestamp",
                      "VALUES ('a', '1', timestamp '2025-03-02 23:00:00'), ('a', '1', timestamp '2025-03-02 23:00:00'), ('b', '2', timestamp '2025-03-03 00:00:00'), ('c', '1', NULL), ('d', '9', timestamp '2025-03-03 00:00:00')"),
        "raw_repo_topics": ("value string, _parent_id string", "VALUES ('X', 'a'), ('X', 'a'), ('x', 'a'), ('X', 'b'), (NULL, 'b'), ('X', 'c'), ('X', 'd'), ('X', 'gone')"),
        "load_ledger": ("load_id string", "VALUES ('1'), ('2'), ('3')"),
    }
    for number, order in enumerate(permutations(made)):
        folder = f"{tmp_path}/{number}"
        tables = {name: spark.sql(rows).toDF(*(field.split()[0] for field in schema.split(", "))) for name, (schema, rows) in made.items()}
        for name, df in tables.items():
            df.limit(0).write.parquet(f"{folder}/{name}.parquet")
        for name in order:  # each table arrives in a run of its own
            tables[name].write.mode("append").parquet(f"{folder}/{name}.parquet")
            got = weekly_topic_stream(*(table_stream(spark, folder, t) for t in made), f"{folder}/out")
        found = sorted((str(r.week_start), r.topic, r.repositories) for r in got.collect())
        assert found == [("2025-02-24", "X", 1), ("2025-02-24", "x", 1), ("2025-03-03", "X", 1)]
