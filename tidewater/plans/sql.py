"""Plain SQL statements of what the queries compute, for cross-checking.

Each constant is a complete DuckDB statement over views named after the lake
tables. They are kept deliberately naive (window functions, no tricks) so a
different engine can confirm the Spark plans. Shared row sets are written once
as CTE text and prefixed to each statement.
"""

# Committed raw rows: both raw tables aligned by name, only loads with a
# ledger row, one copy per row id.
COMMITTED_RAW_CTE = """
WITH raw_all AS (
    SELECT * FROM raw_repos
    UNION ALL BY NAME
    SELECT * FROM raw_repos_early
),
committed AS (
    SELECT * FROM raw_all WHERE _load_id IN (SELECT load_id FROM load_ledger)
),
raw_rows AS (
    SELECT * FROM committed
    QUALIFY row_number() OVER (PARTITION BY _row_id ORDER BY _load_id) = 1
)
"""

# The current version per id: greatest updated_at, then load id as a number,
# then the smallest row id.
LATEST_CTE = COMMITTED_RAW_CTE + """,
latest AS (
    SELECT * FROM raw_rows
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updated_at DESC NULLS LAST,
                 CAST(_load_id AS DECIMAL(38, 10)) DESC NULLS LAST,
                 _row_id ASC
    ) = 1
)
"""

STAGED_CTE = LATEST_CTE + """,
staged AS (
    SELECT id AS repo_id,
           name AS repo_name,
           full_name AS repo_full_name,
           coalesce(description, '') AS description,
           CAST(stargazers_count AS INTEGER) AS stars,
           CAST(forks_count AS INTEGER) AS forks,
           coalesce(language, 'Unknown') AS language,
           timezone('UTC', created_at) AS created_at,
           timezone('UTC', updated_at) AS updated_at,
           timezone('UTC', pushed_at) AS pushed_at
    FROM latest
    WHERE name IS NOT NULL
)
"""

STAGED_APPEND_CTE = COMMITTED_RAW_CTE + """,
staged AS (
    SELECT id AS repo_id,
           name AS repo_name,
           full_name AS repo_full_name,
           coalesce(description, '') AS description,
           CAST(stargazers_count AS INTEGER) AS stars,
           CAST(forks_count AS INTEGER) AS forks,
           coalesce(language, 'Unknown') AS language,
           timezone('UTC', created_at) AS created_at,
           timezone('UTC', updated_at) AS updated_at,
           timezone('UTC', pushed_at) AS pushed_at
    FROM raw_rows
    WHERE name IS NOT NULL
)
"""

# Staged rows in the 7-day lookback before 2025-10-01 00:00 UTC.
WINDOW_CTE = """,
win AS (
    SELECT * FROM staged WHERE updated_at >= TIMESTAMP '2025-09-24 00:00:00'
)
"""


def _rounded(total: str, n: str, digits: int) -> str:
    """SQL for total / n rounded half away from zero (integer arithmetic)."""
    scale = 10**digits
    return (
        f"CASE WHEN {n} > 0 THEN sign({total}) * "
        f"((abs({total}) * {2 * scale} + {n}) // (2 * {n})) / {float(scale)} END"
    )


REPOS_PER_LANGUAGE_BODY = f"""
SELECT language,
       count(repo_id) AS repo_count,
       {_rounded('sum(stars)', 'count(stars)', 1)} AS avg_stars,
       {_rounded('sum(forks)', 'count(forks)', 1)} AS avg_forks
FROM win
GROUP BY language
"""

DAILY_ACTIVITY_BODY = f""",
daily AS (
    SELECT CAST(pushed_at AS DATE) AS push_date, count(repo_id) AS push_count
    FROM win GROUP BY 1
),
framed AS (
    SELECT push_date, push_count,
           sum(push_count) OVER w AS s, count(push_count) OVER w AS n
    FROM daily
    WINDOW w AS (ORDER BY push_date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT push_date, push_count, {_rounded('s', 'n', 2)} AS rolling_7d_avg FROM framed
"""

STAGE_REPOS_SQL = STAGED_CTE + "SELECT * FROM staged"
STAGE_REPOS_APPEND_SQL = STAGED_APPEND_CTE + "SELECT * FROM staged"
MART_REPOS_PER_LANGUAGE_SQL = STAGED_CTE + WINDOW_CTE + REPOS_PER_LANGUAGE_BODY
MART_DAILY_ACTIVITY_SQL = STAGED_CTE + WINDOW_CTE + DAILY_ACTIVITY_BODY
MART_REPOS_PER_LANGUAGE_APPEND_SQL = STAGED_APPEND_CTE + WINDOW_CTE + REPOS_PER_LANGUAGE_BODY
MART_DAILY_ACTIVITY_APPEND_SQL = STAGED_APPEND_CTE + WINDOW_CTE + DAILY_ACTIVITY_BODY

# Versions of an id: updated_at, then load id as a number, then row id.
HISTORY_WINDOW = """(PARTITION BY id ORDER BY updated_at ASC NULLS FIRST,
                    CAST(_load_id AS DECIMAL(38, 10)) ASC NULLS FIRST,
                    _row_id ASC NULLS FIRST)"""

REPO_VERSION_HISTORY_SQL = COMMITTED_RAW_CTE + f"""
SELECT id,
       CAST(row_number() OVER w AS INTEGER) AS version_no,
       _row_id, _load_id,
       updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to,
       stargazers_count,
       row_number() OVER w = count(*) OVER (PARTITION BY id) AS is_current
FROM raw_rows
WINDOW w AS {HISTORY_WINDOW}
"""

STAR_GROWTH_BETWEEN_VERSIONS_SQL = COMMITTED_RAW_CTE + f""",
v AS (
    SELECT id,
           CAST(row_number() OVER w AS INTEGER) AS version_no,
           lag(stargazers_count) OVER w AS prev_stars,
           stargazers_count AS stars,
           forks_count - lag(forks_count) OVER w AS fork_delta,
           (epoch_us(updated_at) - lag(epoch_us(updated_at)) OVER w) / 3600000000.0 AS hours_between
    FROM raw_rows
    WINDOW w AS {HISTORY_WINDOW}
)
SELECT id, version_no, prev_stars, stars, stars - prev_stars AS star_delta, fork_delta, hours_between
FROM v WHERE version_no > 1
"""

LANGUAGE_CHANGES_SQL = f"""
WITH r AS (
    SELECT * FROM raw_repos
    WHERE _load_id IN (SELECT load_id FROM load_ledger)
    QUALIFY row_number() OVER (PARTITION BY _row_id ORDER BY _load_id) = 1
),
v AS (
    SELECT id, _row_id, updated_at, language,
           lag(language) OVER w AS old_language,
           row_number() OVER w AS n
    FROM r
    WINDOW w AS {HISTORY_WINDOW}
)
SELECT id, _row_id, updated_at AS changed_at, old_language, language AS new_language
FROM v WHERE n > 1 AND old_language IS DISTINCT FROM language
"""

REPEATED_VERSIONS_SQL = COMMITTED_RAW_CTE + """
SELECT id, updated_at,
       count(DISTINCT _load_id) AS loads,
       count(*) AS rows,
       count(DISTINCT struct_pack(n := name, s := stargazers_count, f := forks_count)) = 1 AS same_content
FROM raw_rows
GROUP BY id, updated_at
HAVING count(*) > 1
"""

LATE_ROWS_REPORT_SQL = COMMITTED_RAW_CTE + """,
r AS (SELECT * FROM raw_rows WHERE owner__login IS NOT NULL),
per_load AS (
    SELECT owner__login AS src, _load_id, CAST(_load_id AS DECIMAL(38, 10)) AS ln,
           max(updated_at) AS mx
    FROM r GROUP BY ALL
),
prior AS (
    SELECT a.src, a._load_id,
           (SELECT max(b.mx) FROM per_load b WHERE b.src = a.src AND b.ln < a.ln) AS prior_cursor
    FROM per_load a
)
SELECT r._row_id, r._load_id, r.id, r.owner__login AS source, r.updated_at, p.prior_cursor
FROM r JOIN prior p ON r.owner__login = p.src AND r._load_id = p._load_id
WHERE r.updated_at < p.prior_cursor
"""

SNAPSHOT_AS_OF_SQL = """
WITH raw_all AS (
    SELECT * FROM raw_repos UNION ALL BY NAME SELECT * FROM raw_repos_early
),
visible AS (
    SELECT * FROM raw_all
    WHERE _load_id IN (
        SELECT load_id FROM load_ledger WHERE inserted_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    )
)
SELECT id, _row_id, _load_id, updated_at, name, CAST(stargazers_count AS BIGINT) AS stargazers_count
FROM visible
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC NULLS LAST, CAST(_load_id AS DECIMAL(38, 10)) DESC NULLS LAST, _row_id
) = 1
"""

REPO_UPDATE_SESSIONS_SQL = COMMITTED_RAW_CTE + """,
t AS (SELECT id, updated_at FROM raw_rows WHERE updated_at IS NOT NULL),
g AS (
    SELECT id, updated_at,
           CASE WHEN lag(updated_at) OVER w IS NULL
                  OR epoch_us(updated_at) - epoch_us(lag(updated_at) OVER w) > 259200000000
                THEN 1 ELSE 0 END AS s
    FROM t WINDOW w AS (PARTITION BY id ORDER BY updated_at)
),
h AS (
    SELECT id, updated_at,
           sum(s) OVER (PARTITION BY id ORDER BY updated_at, s DESC ROWS UNBOUNDED PRECEDING) AS sid
    FROM g
)
SELECT id, min(updated_at) AS session_start, max(updated_at) AS session_end, count(*) AS versions
FROM h GROUP BY id, sid
"""

LOAD_SURVIVORS_SQL = COMMITTED_RAW_CTE + """,
k AS (
    SELECT _load_id, _row_id,
           row_number() OVER (
               PARTITION BY id
               ORDER BY updated_at DESC NULLS LAST, CAST(_load_id AS DECIMAL(38, 10)) DESC NULLS LAST, _row_id
           ) = 1 AND name IS NOT NULL AS kept
    FROM raw_rows
)
SELECT l.load_id,
       count(k._row_id) AS landed,
       coalesce(sum(CASE WHEN k.kept THEN 1 ELSE 0 END), 0) AS surviving
FROM load_ledger l LEFT JOIN k ON k._load_id = l.load_id
GROUP BY l.load_id
"""

REPLAY_LOADS_IN_ORDER_SQL = COMMITTED_RAW_CTE + """,
steps AS (
    SELECT load_id,
           row_number() OVER (ORDER BY inserted_at, CAST(load_id AS DECIMAL(38, 10))) AS step
    FROM load_ledger
    WHERE load_id IN (SELECT _load_id FROM raw_rows)
),
s AS (
    SELECT r.id, r._row_id, st.load_id, st.step
    FROM raw_rows r JOIN steps st ON r._load_id = st.load_id
)
SELECT st.load_id,
       CAST(st.step AS INTEGER) AS step,
       (SELECT count(DISTINCT _row_id) FROM s WHERE s.load_id = st.load_id) AS rows_in_load,
       (SELECT count(DISTINCT id) FROM s WHERE s.step <= st.step) AS ids_after,
       (SELECT count(DISTINCT id) FROM s
         WHERE s.load_id = st.load_id
           AND id IN (SELECT s2.id FROM s s2 WHERE s2.step < st.step)) AS replaced
FROM steps st
"""

ORPHAN_TOPIC_ROWS_SQL = """
SELECT _row_id, _parent_id, _list_idx, value
FROM raw_repo_topics
WHERE _parent_id NOT IN (SELECT _row_id FROM raw_repos)
QUALIFY row_number() OVER (PARTITION BY _row_id ORDER BY _list_idx) = 1
"""

REBUILD_TOPIC_LISTS_SQL = """
WITH t AS (
    SELECT * FROM raw_repo_topics QUALIFY row_number() OVER (PARTITION BY _row_id ORDER BY _list_idx) = 1
),
p AS (SELECT DISTINCT _row_id FROM raw_repos),
l AS (SELECT _parent_id, list(value ORDER BY _list_idx, _row_id) AS topics FROM t GROUP BY 1)
SELECT p._row_id, coalesce(l.topics, []) AS topics
FROM p LEFT JOIN l ON l._parent_id = p._row_id
"""

KEY_VIOLATIONS_SQL = """
SELECT 'raw_repos' AS table_name, 'null_id' AS kind, CAST(NULL AS VARCHAR) AS value, count(*) AS occurrences
FROM raw_repos WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'raw_repos_early', 'null_id', NULL, count(*) FROM raw_repos_early WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'raw_repos', 'duplicate_row_id', _row_id, count(*) FROM raw_repos GROUP BY _row_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_repos_early', 'duplicate_row_id', _row_id, count(*) FROM raw_repos_early GROUP BY _row_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_repo_topics', 'duplicate_row_id', _row_id, count(*) FROM raw_repo_topics GROUP BY _row_id HAVING count(*) > 1
"""

STRICT_CAST_VIOLATIONS_SQL = COMMITTED_RAW_CTE + """
SELECT _row_id, id, 'stargazers_count' AS column_name, CAST(stargazers_count AS BIGINT) AS value
FROM raw_rows WHERE stargazers_count NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT _row_id, id, 'forks_count', CAST(forks_count AS BIGINT)
FROM raw_rows WHERE forks_count NOT BETWEEN -2147483648 AND 2147483647
"""

LOAD_LEDGER_REPORT_SQL = """
WITH r AS (
    SELECT _row_id, _load_id FROM raw_repos
    UNION ALL SELECT _row_id, _load_id FROM raw_repos_early
),
rd AS (SELECT DISTINCT _row_id, _load_id FROM r),
ids AS (SELECT _load_id AS load_id FROM r UNION SELECT load_id FROM load_ledger),
t AS (SELECT DISTINCT _row_id, _parent_id FROM raw_repo_topics),
roots AS (SELECT _load_id, count(DISTINCT _row_id) AS n FROM rd GROUP BY 1),
kids AS (
    SELECT rd._load_id, count(DISTINCT t._row_id) AS n
    FROM t JOIN rd ON t._parent_id = rd._row_id GROUP BY 1
)
SELECT ids.load_id,
       coalesce(l.status = 0, false) AS committed,
       coalesce(roots.n, 0) AS root_rows,
       coalesce(kids.n, 0) AS topic_rows,
       l.inserted_at,
       v.version AS schema_version
FROM ids
LEFT JOIN load_ledger l ON l.load_id = ids.load_id
LEFT JOIN schema_versions v ON v.version_hash = l.schema_version_hash
LEFT JOIN roots ON roots._load_id = ids.load_id
LEFT JOIN kids ON kids._load_id = ids.load_id
"""

RESUME_INTERRUPTED_LOAD_SQL = """
WITH r AS (
    SELECT _row_id, _load_id, owner__login FROM raw_repos
    UNION ALL SELECT _row_id, _load_id, owner__login FROM raw_repos_early
),
p AS (
    SELECT _load_id AS load_id,
           count(DISTINCT _row_id) AS rows,
           CASE WHEN count(DISTINCT owner__login) = 1 THEN max(owner__login) END AS source
    FROM r WHERE _load_id NOT IN (SELECT load_id FROM load_ledger)
    GROUP BY 1
),
cs AS (SELECT source, max(CAST(last_value AS TIMESTAMPTZ)) AS cursor FROM cursor_state GROUP BY 1)
SELECT p.load_id, p.rows, p.source, cs.cursor
FROM p LEFT JOIN cs ON cs.source = p.source
"""

VERIFY_CURSOR_STATE_SQL = COMMITTED_RAW_CTE + """,
st AS (SELECT source, max(CAST(last_value AS TIMESTAMPTZ)) AS stored FROM cursor_state GROUP BY 1),
ob AS (
    SELECT owner__login AS source, max(updated_at) AS observed
    FROM raw_rows WHERE owner__login IS NOT NULL GROUP BY 1
)
SELECT coalesce(st.source, ob.source) AS source, stored, observed,
       coalesce(stored = observed, false) AS agrees
FROM st FULL JOIN ob ON st.source = ob.source
"""

CURSOR_CURRENT_PER_SOURCE_SQL = """
WITH s AS (
    SELECT * FROM cursor_state QUALIFY row_number() OVER (PARTITION BY state_version ORDER BY created_at) = 1
),
m AS (
    SELECT source, max(CAST(last_value AS TIMESTAMPTZ)) AS lv,
           count(DISTINCT state_version) AS versions, min(created_at) AS first_saved
    FROM s GROUP BY 1
),
b AS (
    SELECT s.source, list_sort(list_distinct(flatten(list(s.boundary_ids)))) AS ids
    FROM s JOIN m ON s.source = m.source AND CAST(s.last_value AS TIMESTAMPTZ) = m.lv
    GROUP BY 1
)
SELECT m.source, m.lv AS last_value, coalesce(b.ids, []) AS boundary_ids, m.versions, m.first_saved
FROM m LEFT JOIN b ON b.source = m.source
"""

STORED_COLUMNS_CTE = """
WITH t AS (
    SELECT version, schema_name, schema, unnest(json_keys(schema, '$.tables')) AS table_name
    FROM schema_versions
),
c AS (
    SELECT version, schema_name, schema, table_name,
           unnest(json_keys(schema, '$.tables."' || table_name || '".columns')) AS column_name
    FROM t
),
cols AS (
    SELECT version, schema_name, table_name, column_name,
           json_extract_string(schema, '$.tables."' || table_name || '".columns."' || column_name || '".data_type') AS data_type,
           coalesce(CAST(json_extract(schema, '$.tables."' || table_name || '".columns."' || column_name || '".nullable') AS BOOLEAN), true) AS nullable
    FROM c
)
"""

STORED_SCHEMA_COLUMNS_SQL = STORED_COLUMNS_CTE + """
SELECT version, table_name, column_name, data_type, nullable FROM cols
"""

SCHEMA_VERSION_HISTORY_SQL = STORED_COLUMNS_CTE + """,
v AS (
    SELECT DISTINCT schema_name, version FROM cols
),
links AS (
    SELECT a.schema_name, a.version,
           (SELECT max(b.version) FROM v b WHERE b.schema_name = a.schema_name AND b.version < a.version) AS prev
    FROM v a
),
now_cols AS (
    SELECT c.*, l.prev FROM cols c JOIN links l USING (schema_name, version)
)
SELECT n.version, n.table_name, n.column_name,
       CASE WHEN o.column_name IS NULL THEN 'added' ELSE 'typed' END AS change,
       n.data_type
FROM now_cols n
LEFT JOIN cols o ON o.schema_name = n.schema_name AND o.version = n.prev
                AND o.table_name = n.table_name AND o.column_name = n.column_name
WHERE o.column_name IS NULL OR o.data_type IS DISTINCT FROM n.data_type
UNION ALL
SELECT l.version, o.table_name, o.column_name, 'dropped', o.data_type
FROM links l
JOIN cols o ON o.schema_name = l.schema_name AND o.version = l.prev
WHERE NOT EXISTS (
    SELECT 1 FROM cols n
    WHERE n.schema_name = l.schema_name AND n.version = l.version
      AND n.table_name = o.table_name AND n.column_name = o.column_name
)
"""

# Landed responses: record count of usable bodies (status 200, JSON array).
PAGES_CTE = """
WITH p AS (
    SELECT *,
           CASE WHEN status = 200 THEN
               CASE WHEN json_valid(body) THEN
                   CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END
               END
           END AS n
    FROM api_pages
),
recs AS (
    SELECT page_id, fetch_id, org, page_no,
           unnest(json_transform(body, '["JSON"]')) AS rec,
           CAST(generate_subscripts(json_transform(body, '["JSON"]'), 1) - 1 AS INTEGER) AS position
    FROM p WHERE n IS NOT NULL
)
"""

WALK_CTE = PAGES_CTE + """,
chosen AS (
    SELECT fetch_id, page_no,
           arg_min(page_id, page_id) AS page_id, arg_min(n, page_id) AS n, arg_min(org, page_id) AS org
    FROM p WHERE n IS NOT NULL GROUP BY 1, 2
),
ends AS (
    SELECT fetch_id, min(page_no) FILTER (WHERE n = 0) AS end_page FROM chosen GROUP BY 1
),
ok AS (
    SELECT e.fetch_id, e.end_page FROM ends e
    WHERE e.end_page IS NOT NULL
      AND (SELECT count(*) FROM chosen c
           WHERE c.fetch_id = e.fetch_id AND c.page_no BETWEEN 1 AND e.end_page) = e.end_page
),
walked_pages AS (
    SELECT c.fetch_id, c.org, c.page_no, c.page_id, CAST(c.n AS INTEGER) AS records
    FROM chosen c JOIN ok USING (fetch_id)
    WHERE c.page_no BETWEEN 1 AND ok.end_page
),
walked AS (
    SELECT w.fetch_id, w.org, CAST(r.rec->>'$.id' AS BIGINT) AS id,
           CAST(r.rec->>'$.updated_at' AS TIMESTAMPTZ) AS updated_at
    FROM walked_pages w JOIN recs r ON r.page_id = w.page_id
    QUALIFY row_number() OVER (
        PARTITION BY w.fetch_id, CAST(r.rec->>'$.id' AS BIGINT) ORDER BY w.page_no, r.position
    ) = 1
),
cur AS (
    SELECT source, max(CAST(last_value AS TIMESTAMPTZ)) AS c FROM cursor_state GROUP BY 1
),
bnd AS (
    SELECT s.source, list_distinct(flatten(list(s.boundary_ids))) AS b
    FROM cursor_state s JOIN cur ON s.source = cur.source AND CAST(s.last_value AS TIMESTAMPTZ) = cur.c
    GROUP BY 1
),
with_cursor AS (
    SELECT w.*, coalesce(cur.c, TIMESTAMPTZ '2000-01-01 00:00:00+00') AS cursor,
           coalesce(bnd.b, []) AS boundary_ids
    FROM walked w LEFT JOIN cur ON cur.source = w.org LEFT JOIN bnd ON bnd.source = w.org
),
admitted AS (
    SELECT * FROM with_cursor
    WHERE updated_at > cursor OR (updated_at = cursor AND NOT list_contains(boundary_ids, id))
)
"""

PARSE_API_PAGES_SQL = PAGES_CTE + """
SELECT page_id, position,
       CAST(rec->>'$.id' AS BIGINT) AS id,
       rec->>'$.name' AS name,
       rec->>'$.full_name' AS full_name,
       rec->>'$.owner.login' AS owner_login,
       rec->>'$.language' AS language,
       CAST(rec->>'$.stargazers_count' AS BIGINT) AS stargazers_count,
       CAST(rec->>'$.updated_at' AS TIMESTAMPTZ) AS updated_at,
       CAST(rec->>'$.pushed_at' AS TIMESTAMPTZ) AS pushed_at,
       coalesce(CAST(json_transform(rec->'$.topics', '["VARCHAR"]') AS VARCHAR[]), []) AS topics,
       rec->>'$.license.key' AS license_key
FROM recs
"""

QUARANTINE_BAD_PAGES_SQL = """
WITH q AS (
    SELECT *,
           CASE WHEN status <> 200 THEN 'http_error'
                WHEN NOT json_valid(body) THEN 'unparseable'
                WHEN json_type(body) <> 'ARRAY' THEN 'unparseable'
                WHEN NOT coalesce(list_bool_and(list_transform(json_transform(body, '["JSON"]'),
                                                               lambda x: json_type(x) = 'OBJECT')), true)
                     THEN 'unparseable'
           END AS reason
    FROM api_pages
)
SELECT page_id, fetch_id, org, page_no, status, reason, CAST(length(body) AS INTEGER) AS body_chars
FROM q WHERE reason IS NOT NULL
"""

WALK_PAGES_UNTIL_EMPTY_SQL = WALK_CTE + "SELECT * FROM walked_pages"

PAGE_WALK_HEALTH_SQL = WALK_CTE + """,
reads AS (
    SELECT fetch_id, count(*) AS pages_read, sum(records) AS records_read FROM walked_pages GROUP BY 1
),
good AS (
    SELECT fetch_id, page_no, count(*) AS k FROM p WHERE n IS NOT NULL GROUP BY 1, 2
)
SELECT a.fetch_id, first(a.org ORDER BY a.page_id) AS org,
       count(*) AS responses,
       count(*) FILTER (WHERE a.status <> 200) AS errors,
       count(*) FILTER (WHERE a.status = 200 AND a.n IS NULL) AS unparseable,
       coalesce((SELECT sum(k - 1) FROM good g WHERE g.fetch_id = a.fetch_id), 0) AS repeats,
       coalesce(max(r.pages_read), 0) AS pages_read,
       coalesce(max(r.records_read), 0) AS records_read,
       max(r.pages_read) IS NULL AS rejected
FROM p a LEFT JOIN reads r USING (fetch_id)
GROUP BY a.fetch_id
"""

INCREMENTAL_FILTER_SQL = WALK_CTE + """
SELECT fetch_id, org, id, updated_at, cursor FROM with_cursor WHERE updated_at >= cursor
"""

INCREMENTAL_BOUNDARY_DEDUP_SQL = WALK_CTE + """
SELECT fetch_id, org, id, updated_at, cursor FROM admitted
"""

ADVANCE_CURSOR_SQL = WALK_CTE + """,
top AS (
    SELECT org, max(updated_at) AS mx, any_value(cursor) AS old_c, any_value(boundary_ids) AS old_b
    FROM admitted GROUP BY 1
)
SELECT t.org AS source,
       strftime(timezone('UTC', t.mx), '%Y-%m-%dT%H:%M:%SZ') AS last_value,
       list_sort(list_distinct(
           list(a.id) || CASE WHEN t.mx = t.old_c THEN t.old_b ELSE [] END
       )) AS boundary_ids
FROM top t JOIN admitted a ON a.org = t.org AND a.updated_at = t.mx
GROUP BY t.org, t.mx, t.old_c, t.old_b
"""

PENDING_RECORDS_PER_ORG_SQL = WALK_CTE + """
SELECT w.org, any_value(w.cursor) AS cursor, max(w.updated_at) AS newest_seen,
       count(*) FILTER (WHERE w.updated_at > w.cursor) AS pending,
       (SELECT max(fetched_at) FROM api_pages a WHERE a.org = w.org) AS last_fetched_at
FROM with_cursor w GROUP BY w.org
"""

NORMALIZE_TIMESTAMPS_UTC_SQL = PAGES_CTE + """
SELECT page_id, position,
       rec->>'$.updated_at' AS updated_at_text,
       timezone('UTC', CAST(rec->>'$.updated_at' AS TIMESTAMPTZ)) AS updated_at_utc,
       CAST(timezone('UTC', CAST(rec->>'$.updated_at' AS TIMESTAMPTZ)) AS DATE) AS updated_date
FROM recs
"""

FLATTEN_RECORDS_SQL = PAGES_CTE + """
SELECT page_id, position,
       CAST(rec->>'$.id' AS BIGINT) AS id,
       rec->>'$.owner.login' AS owner__login,
       CAST(rec->>'$.owner.id' AS BIGINT) AS owner__id,
       rec->>'$.owner.type' AS owner__type,
       CAST(rec->>'$.owner.site_admin' AS BOOLEAN) AS owner__site_admin,
       rec->>'$.license.key' AS license__key,
       rec->>'$.license.name' AS license__name,
       rec->>'$.license.spdx_id' AS license__spdx_id,
       CAST(rec->>'$.permissions.admin' AS BOOLEAN) AS permissions__admin,
       CAST(rec->>'$.permissions.push' AS BOOLEAN) AS permissions__push,
       CAST(rec->>'$.permissions.pull' AS BOOLEAN) AS permissions__pull
FROM recs
"""

EXPLODE_TOPICS_SQL = PAGES_CTE + """,
t AS (
    SELECT page_id, position, CAST(json_transform(rec->'$.topics', '["VARCHAR"]') AS VARCHAR[]) AS topics
    FROM recs
)
SELECT page_id, position,
       CAST(generate_subscripts(topics, 1) - 1 AS BIGINT) AS list_idx,
       unnest(topics) AS value
FROM t WHERE topics IS NOT NULL AND len(topics) > 0
"""

# The ten most-starred current repositories per language.
TOP_REPOS_PER_LANGUAGE_SQL = STAGED_CTE + """
SELECT language, CAST(rank AS INTEGER) AS rank, repo_id, repo_full_name, stars FROM (
    SELECT *, row_number() OVER (PARTITION BY language ORDER BY stars DESC, repo_id) AS rank
    FROM staged WHERE stars IS NOT NULL
) WHERE rank <= 10
"""

# Current repositories per topic of their surviving version, and their stars.
TOPIC_REPO_COUNTS_SQL = LATEST_CTE + """,
kids AS (
    SELECT * FROM raw_repo_topics
    QUALIFY row_number() OVER (PARTITION BY _row_id ORDER BY _list_idx) = 1
),
carried AS (
    SELECT DISTINCT k.value AS topic, l.id, CAST(l.stargazers_count AS INTEGER) AS stars
    FROM kids k JOIN latest l ON l._row_id = k._parent_id
    WHERE l.name IS NOT NULL
)
SELECT topic, count(*) AS repo_count, sum(stars) AS total_stars FROM carried GROUP BY topic
"""

ORG_ACTIVITY_SUMMARY_SQL = LATEST_CTE + """
SELECT owner__login AS owner_login, count(*) AS repo_count,
       sum(stargazers_count) AS total_stars, max(updated_at) AS last_updated_at,
       count(*) FILTER (WHERE archived) AS archived_count
FROM latest WHERE name IS NOT NULL GROUP BY 1
"""

LICENSE_MIX_SQL = LATEST_CTE + """
SELECT coalesce(license__key, 'none') AS license, count(*) AS repo_count,
       count(*) / (SELECT count(*) FROM latest WHERE name IS NOT NULL) AS share
FROM latest WHERE name IS NOT NULL GROUP BY 1
"""

# Topics carried by at least 5% of committed topic rows, with exact counts.
APPROX_TOP_TOPICS_SQL = """
WITH kids AS (
    SELECT * FROM raw_repo_topics
    QUALIFY row_number() OVER (PARTITION BY _row_id ORDER BY _list_idx) = 1
),
rows AS (
    SELECT value FROM kids
    WHERE _parent_id IN (SELECT _row_id FROM raw_repos
                         WHERE _load_id IN (SELECT load_id FROM load_ledger))
)
SELECT value AS topic, count(*) AS approx_count FROM rows GROUP BY 1
HAVING count(*) >= 0.05 * (SELECT count(*) FROM rows)
"""

# Exact distinct repositories per language (the estimate must lie within 5%).
DISTINCT_REPOS_PER_LANGUAGE_SQL = COMMITTED_RAW_CTE + """
SELECT coalesce(language, 'Unknown') AS language, count(DISTINCT id) AS repos
FROM raw_rows GROUP BY 1
"""

# Per language: n and the star values at exact ranks ceil(q * n).
STAR_QUANTILE_RANKS_SQL = STAGED_CTE + """,
ranked AS (
    SELECT language, stars,
           row_number() OVER (PARTITION BY language ORDER BY stars) AS r,
           count(stars) OVER (PARTITION BY language) AS n
    FROM staged WHERE stars IS NOT NULL
)
SELECT language, max(n) AS n,
       max(stars) FILTER (WHERE r = ceil(0.5 * n)) AS p50,
       max(stars) FILTER (WHERE r = ceil(0.9 * n)) AS p90,
       max(stars) FILTER (WHERE r = ceil(0.99 * n)) AS p99
FROM ranked GROUP BY 1
"""

# Records admitted by the load job, one per (walk, id), as loaded.
LOAD_ORG_PAGES_SQL = WALK_CTE + """,
full_recs AS (
    SELECT w.fetch_id, w.org, r.rec
    FROM walked_pages w JOIN recs r ON r.page_id = w.page_id
    QUALIFY row_number() OVER (
        PARTITION BY w.fetch_id, CAST(r.rec->>'$.id' AS BIGINT) ORDER BY w.page_no, r.position
    ) = 1
)
SELECT a.fetch_id, a.id, a.org,
       f.rec->>'$.name' AS name,
       f.rec->>'$.full_name' AS full_name,
       f.rec->>'$.language' AS language,
       CAST(f.rec->>'$.stargazers_count' AS BIGINT) AS stargazers_count,
       a.updated_at,
       CAST(f.rec->>'$.pushed_at' AS TIMESTAMPTZ) AS pushed_at,
       coalesce(json_transform(f.rec->'$.topics', '["VARCHAR"]'), []) AS topics
FROM admitted a JOIN full_recs f ON f.fetch_id = a.fetch_id AND CAST(f.rec->>'$.id' AS BIGINT) = a.id
"""

# The per-language mart at each midnight of September 2025, from loads committed by then.
BACKFILL_LANGUAGE_MART_SQL = f"""
WITH days AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2025-09-01 00:00:00+00',
                                  TIMESTAMPTZ '2025-10-01 00:00:00+00', INTERVAL 1 DAY)) AS as_of
),
raw_all AS (
    SELECT * FROM raw_repos UNION ALL BY NAME SELECT * FROM raw_repos_early
),
committed AS (
    SELECT r.*, l.inserted_at AS committed_at
    FROM raw_all r JOIN load_ledger l ON l.load_id = r._load_id
    QUALIFY row_number() OVER (PARTITION BY r._row_id ORDER BY r._load_id) = 1
),
snap AS (
    SELECT d.as_of, c.*
    FROM days d JOIN committed c ON c.committed_at <= d.as_of
    QUALIFY row_number() OVER (
        PARTITION BY d.as_of, c.id
        ORDER BY c.updated_at DESC NULLS LAST,
                 CAST(c._load_id AS DECIMAL(38, 10)) DESC NULLS LAST, c._row_id ASC
    ) = 1
)
SELECT as_of, coalesce(language, 'Unknown') AS language, count(*) AS repo_count,
       {_rounded('sum(stargazers_count)', 'count(stargazers_count)', 1)} AS avg_stars,
       {_rounded('sum(forks_count)', 'count(forks_count)', 1)} AS avg_forks
FROM snap
WHERE name IS NOT NULL AND updated_at >= as_of - INTERVAL 7 DAY
GROUP BY 1, 2
"""

# Row counts of one refresh: staged rows, window rows and rows of each mart.
STAGE_ROW_COUNTS_SQL = STAGED_CTE + WINDOW_CTE + """
SELECT 'staged_rows' AS metric, (SELECT count(*) FROM staged) AS value
UNION ALL SELECT 'window_rows', (SELECT count(*) FROM win)
UNION ALL SELECT 'repos_per_language_rows', (SELECT count(DISTINCT language) FROM win)
UNION ALL SELECT 'daily_activity_rows',
    (SELECT count(*) FROM (SELECT DISTINCT CAST(pushed_at AS DATE) FROM win))
"""

# Each mart of one refresh: rows written, or skipped when the window is empty.
REFRESH_MARTS_SQL = STAGED_CTE + WINDOW_CTE + """,
counts AS (
    SELECT 'repos_per_language' AS mart, (SELECT count(DISTINCT language) FROM win) AS n
    UNION ALL
    SELECT 'daily_activity', (SELECT count(*) FROM (SELECT DISTINCT CAST(pushed_at AS DATE) FROM win))
)
SELECT mart,
       CASE WHEN (SELECT count(*) FROM win) = 0 THEN 0 ELSE n END AS row_count,
       CASE WHEN (SELECT count(*) FROM win) = 0 THEN 'skipped' ELSE 'written' END AS status
FROM counts
"""

# Committed raw rows, once per row id, tagged with their table.
COMMITTED_ROWS_ONLY_SQL = """
WITH tagged AS (
    SELECT _row_id, _load_id, id, updated_at, 'raw_repos' AS source_table FROM raw_repos
    UNION ALL
    SELECT _row_id, _load_id, id, updated_at, 'raw_repos_early' FROM raw_repos_early
)
SELECT * FROM tagged WHERE _load_id IN (SELECT load_id FROM load_ledger)
QUALIFY row_number() OVER (PARTITION BY _row_id ORDER BY source_table, _load_id) = 1
"""

# The current version per id with that version's own topic list.
UPSERT_LATEST_PER_REPO_SQL = LATEST_CTE + """,
kids AS (
    SELECT * FROM raw_repo_topics
    QUALIFY row_number() OVER (PARTITION BY _row_id ORDER BY _list_idx) = 1
)
SELECT l.id, l._row_id, l._load_id, l.updated_at,
       coalesce(list(k.value ORDER BY k._list_idx, k._row_id) FILTER (WHERE k.value IS NOT NULL
                                                                       OR k._row_id IS NOT NULL),
                []) AS topics
FROM latest l LEFT JOIN kids k ON k._parent_id = l._row_id
GROUP BY l.id, l._row_id, l._load_id, l.updated_at
"""

MART_LANGUAGE_TOTALS_SQL = STAGED_CTE + WINDOW_CTE + """
SELECT language, count(repo_id) AS repo_count, sum(stars) AS total_stars,
       sum(forks) AS total_forks
FROM win GROUP BY language
"""

DAILY_ACTIVITY_BY_LANGUAGE_SQL = STAGED_CTE + WINDOW_CTE + f""",
daily AS (
    SELECT language, CAST(pushed_at AS DATE) AS push_date, count(repo_id) AS push_count
    FROM win GROUP BY 1, 2
),
framed AS (
    SELECT language, push_date, push_count,
           sum(push_count) OVER w AS s, count(push_count) OVER w AS n
    FROM daily
    WINDOW w AS (PARTITION BY language ORDER BY push_date ASC NULLS FIRST
                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT language, push_date, push_count, {_rounded('s', 'n', 2)} AS rolling_7d_avg FROM framed
"""

ROLLING_MEAN_CALENDAR_DAYS_SQL = STAGED_CTE + WINDOW_CTE + f""",
daily AS (
    SELECT CAST(pushed_at AS DATE) AS push_date, count(repo_id) AS push_count
    FROM win WHERE pushed_at IS NOT NULL GROUP BY 1
),
framed AS (
    SELECT push_date, push_count,
           sum(push_count) OVER w AS s, count(push_count) OVER w AS n
    FROM daily
    WINDOW w AS (ORDER BY push_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT push_date, push_count, {_rounded('s', 'n', 2)} AS rolling_7d_avg FROM framed
"""

# Records of readable responses as JSON values, and their top-level fields.
RECORD_FIELDS_CTE = """
WITH p AS (
    SELECT body FROM api_pages
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
recs AS (
    SELECT row_number() OVER () AS rid, rec
    FROM (SELECT unnest(json_transform(body, '["JSON"]')) AS rec FROM p)
),
top AS (
    SELECT rid, k, json_extract(rec, '$."' || k || '"') AS v
    FROM (SELECT rid, rec, unnest(json_keys(rec)) AS k FROM recs)
)
"""

ISO_PATTERN_SQL = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})'"

# Top-level fields holding strings: whether every non-null value is an ISO date-time.
DETECT_TIMESTAMP_FIELDS_SQL = RECORD_FIELDS_CTE + f"""
SELECT k AS field,
       bool_and(json_type(v) = 'VARCHAR' AND regexp_full_match(v->>'$', {ISO_PATTERN_SQL}))
           AS is_timestamp,
       count(*) AS values_checked
FROM top WHERE json_type(v) <> 'NULL'
GROUP BY k HAVING bool_or(json_type(v) = 'VARCHAR')
"""

# Flattened columns (objects one level deep, lists left out) and their types.
INFER_RECORD_SCHEMA_SQL = RECORD_FIELDS_CTE + f""",
nested AS (
    SELECT rid, k || '__' || k2 AS col, json_extract(v, '$."' || k2 || '"') AS v
    FROM (SELECT rid, k, v, unnest(json_keys(v)) AS k2 FROM top WHERE json_type(v) = 'OBJECT')
),
parents AS (SELECT DISTINCT k FROM top WHERE json_type(v) IN ('OBJECT', 'ARRAY')),
leaves AS (
    SELECT rid, k AS col, v FROM top WHERE k NOT IN (SELECT k FROM parents)
    UNION ALL SELECT rid, col, v FROM nested
),
kinds AS (
    SELECT col,
           count(*) FILTER (WHERE json_type(v) <> 'NULL') AS non_null,
           list_distinct(list(CASE json_type(v)
               WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
               WHEN 'DOUBLE' THEN 'number' ELSE NULL END)) AS ks,
           bool_and(regexp_full_match(v->>'$', {ISO_PATTERN_SQL}))
               FILTER (WHERE json_type(v) = 'VARCHAR') AS all_iso
    FROM leaves GROUP BY col
)
SELECT col AS column_name,
       CASE WHEN non_null = 0 THEN NULL
            WHEN ks = ['integer'] THEN 'bigint'
            WHEN ks = ['boolean'] THEN 'bool'
            WHEN ks = ['string'] AND all_iso THEN 'timestamp'
            WHEN ks = ['number'] THEN 'double'
            ELSE 'text' END AS data_type,
       non_null < (SELECT count(*) FROM recs) AS nullable
FROM kinds
"""

FORK_SHARE_PER_LANGUAGE_SQL = LATEST_CTE + f""",
cur AS (SELECT * FROM latest WHERE name IS NOT NULL)
SELECT coalesce(language, 'Unknown') AS language,
       count(*) AS repo_count,
       count(*) FILTER (WHERE fork) AS fork_count,
       count(*) FILTER (WHERE fork) / count(*) AS fork_share,
       {_rounded('sum(stargazers_count) FILTER (WHERE fork)',
                 'count(stargazers_count) FILTER (WHERE fork)', 1)} AS avg_stars_forks,
       {_rounded('sum(stargazers_count) FILTER (WHERE NOT fork)',
                 'count(stargazers_count) FILTER (WHERE NOT fork)', 1)} AS avg_stars_sources
FROM cur GROUP BY 1
"""

# Current, not archived repositories idle for 180 days before 2025-10-01.
STALE_REPOSITORIES_SQL = LATEST_CTE + """
SELECT owner__login AS owner_login, id AS repo_id, full_name AS repo_full_name,
       stargazers_count AS stars, updated_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-10-01 00:00:00+00') - epoch_us(updated_at))
                  / 86400000000) AS BIGINT) AS days_idle
FROM latest
WHERE name IS NOT NULL AND NOT coalesce(archived, false)
  AND updated_at < TIMESTAMPTZ '2025-10-01 00:00:00+00' - INTERVAL 180 DAY
"""

# Per source: newest committed update, newest waiting (walked) record, lag in hours.
CURSOR_LAG_PER_SOURCE_SQL = WALK_CTE + """,
raw_all AS (
    SELECT _load_id, owner__login, updated_at FROM raw_repos
    UNION ALL SELECT _load_id, owner__login, updated_at FROM raw_repos_early
),
ctop AS (
    SELECT owner__login AS source, max(updated_at) AS newest_committed FROM raw_all
    WHERE _load_id IN (SELECT load_id FROM load_ledger) AND owner__login IS NOT NULL
    GROUP BY 1
),
wtop AS (SELECT org AS source, max(updated_at) AS newest_waiting FROM walked GROUP BY 1)
SELECT coalesce(c.source, w.source) AS source, c.newest_committed, w.newest_waiting,
       (epoch_us(w.newest_waiting) - epoch_us(c.newest_committed)) / 3.6e9 AS lag_hours
FROM ctop c FULL JOIN wtop w ON c.source = w.source
"""

# Loads judged one after another: copies of a row id first, then counts beyond
# 32 bits, then versions that an accepted row already has.
CHECK_LOADS_BEFORE_COMMIT_SQL = """
WITH arrived AS (
    SELECT *, CAST(_load_id AS DECIMAL(38, 10)) AS load_no,
           coalesce(abs(stargazers_count + 0.5) > 2147483648, false)
               OR coalesce(abs(forks_count + 0.5) > 2147483648, false) AS uncastable
    FROM (SELECT * FROM raw_repos UNION ALL BY NAME SELECT * FROM raw_repos_early)
    WHERE _load_id IN (SELECT load_id FROM load_ledger)
),
copies AS (SELECT *, row_number() OVER (PARTITION BY _row_id ORDER BY load_no) AS copy_no FROM arrived),
versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY copy_no = 1 AND NOT uncastable, id, updated_at ORDER BY load_no) AS version_no
    FROM copies
)
SELECT _load_id AS load_id,
       count(*) AS rows,
       count(*) FILTER (copy_no = 1 AND NOT uncastable AND version_no = 1) AS accepted,
       count(*) FILTER (copy_no > 1) AS repeated_rows,
       count(*) FILTER (copy_no = 1 AND uncastable) AS uncastable,
       count(*) FILTER (copy_no = 1 AND NOT uncastable AND version_no > 1) AS repeated_versions
FROM versions GROUP BY _load_id
"""

ERASE_PRIVATE_REPOSITORIES_SQL = LATEST_CTE + """,
gone AS (SELECT id FROM latest WHERE private),
parents AS (
    SELECT _row_id FROM raw_repos WHERE id IN (SELECT id FROM gone)
    UNION SELECT _row_id FROM raw_repos_early WHERE id IN (SELECT id FROM gone)
),
marked AS (
    SELECT 'raw_repos' AS table_name, id IN (SELECT id FROM gone) AS hit FROM raw_repos
    UNION ALL SELECT 'raw_repos_early', id IN (SELECT id FROM gone) FROM raw_repos_early
    UNION ALL SELECT 'raw_repo_topics', _parent_id IN (SELECT _row_id FROM parents) FROM raw_repo_topics
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (hit) AS erased, count(*) FILTER (NOT hit) AS rows_after
FROM marked GROUP BY table_name
"""

# Loads committed from 15 to before 22 September 2025 are taken back.
ROLL_BACK_LOADS_SQL = COMMITTED_RAW_CTE + """,
wrong AS (
    SELECT load_id FROM load_ledger
    WHERE inserted_at >= TIMESTAMPTZ '2025-09-15 00:00:00+00' AND inserted_at < TIMESTAMPTZ '2025-09-22 00:00:00+00'
),
ranked AS (
    SELECT *, _load_id IN (SELECT load_id FROM wrong) AS taken_back FROM raw_rows
),
old AS (
    SELECT id, updated_at, _row_id FROM ranked QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, CAST(_load_id AS DECIMAL(38, 10)) DESC, _row_id) = 1
),
left_over AS (
    SELECT id, updated_at, _row_id FROM ranked WHERE NOT taken_back QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, CAST(_load_id AS DECIMAL(38, 10)) DESC, _row_id) = 1
)
SELECT old.id,
       CASE WHEN left_over.id IS NULL THEN 'gone' WHEN left_over._row_id <> old._row_id THEN 'reverted' ELSE 'kept' END AS change,
       old.updated_at AS before,
       left_over.updated_at AS after
FROM old LEFT JOIN left_over ON old.id = left_over.id
WHERE old.id IN (SELECT id FROM ranked WHERE taken_back)
"""

REPOSITORY_RETENTION_SQL = LATEST_CTE + """,
cohorts AS (
    SELECT id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS cohort FROM latest
    WHERE timezone('UTC', created_at) >= '2025-01-01' AND timezone('UTC', created_at) < '2025-10-01'
),
months AS (SELECT CAST(m AS DATE) AS month FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-10-01', INTERVAL 1 MONTH) AS r(m))
SELECT cohort, month, count(*) AS repositories, count(*) FILTER (active) AS active, count(*) FILTER (active) / count(*) AS share
FROM (
    SELECT cohort, month, EXISTS (
        SELECT 1 FROM raw_rows
        WHERE raw_rows.id = cohorts.id AND CAST(date_trunc('month', timezone('UTC', updated_at)) AS DATE) = month) AS active
    FROM cohorts JOIN months ON month >= cohort
)
GROUP BY cohort, month
"""
