"""DuckDB common table expressions (CTEs) and SQL fragments shared across queries."""


def strip_whitespace(expr: str) -> str:
    """Build a SQL expression that trims leading and trailing Unicode whitespace."""
    whitespace_pattern = r"[\t-\r\x{85}\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def label(expr: str) -> str:
    """Build a SQL expression that normalizes a label for comparison: trimmed, lowercased, and null if blank."""
    return f"nullif(lower({strip_whitespace(expr)}), '')"


ENTRIES_CTE = r"""
entries AS (
    SELECT *,
        regexp_extract(path, '(?s)^(.*)/', 1) AS folder,
        regexp_extract(path, '[^/]*$') AS filename,
        regexp_extract(filename, '(?s)^.+(\.[^.]+)$', 1) AS suffix,
        lower(suffix) AS extension,
        kind = 'file' AND extension IN ('.png', '.jpg', '.jpeg') AS supported,
        is_locked IS TRUE AS locked
    FROM storage_entries
)"""

HEADERS_CTE = """
segments(path, rest) AS (
    SELECT path, hex(content)[5:] FROM storage_entries WHERE hex(content) LIKE 'FFD8%'
    UNION ALL
    SELECT path, CASE
        WHEN rest LIKE 'FFFF%' THEN rest[3:]
        WHEN regexp_matches(rest, '^FF(01|D[0-7])') THEN rest[5:]
        ELSE rest[5 + 2 * TRY_CAST('0x' || rest[5:8] AS BIGINT):] END
    FROM segments
    WHERE rest LIKE 'FF%' AND NOT regexp_matches(rest, '^FF(00|D[89A]|C[^48C])')
),
any_headers AS (
    SELECT path, 'JPEG' AS format,
        TRY_CAST('0x' || rest[15:18] AS BIGINT) AS width,
        TRY_CAST('0x' || rest[11:14] AS BIGINT) AS height,
        MAP {'01': 'L', '03': 'RGB', '04': 'CMYK'}[rest[19:20]] AS mode
    FROM segments
    WHERE regexp_matches(rest, '^FFC[^48C]')
        AND TRY_CAST('0x' || rest[5:8] AS BIGINT) BETWEEN 8 AND length(rest) / 2 - 2
    UNION ALL
    SELECT path, 'PNG', TRY_CAST('0x' || bytes[33:40] AS BIGINT), TRY_CAST('0x' || bytes[41:48] AS BIGINT),
        MAP {'00': 'L', '02': 'RGB', '03': 'P', '04': 'LA', '06': 'RGBA'}[bytes[51:52]]
    FROM (SELECT path, hex(content) AS bytes FROM storage_entries)
    WHERE bytes LIKE '89504E470D0A1A0A0000000D49484452%' AND length(bytes) >= 66
),
headers AS (
    SELECT path, width::INT AS width, height::INT AS height, format, mode FROM any_headers
    WHERE mode IS NOT NULL AND least(width, height) > 0 AND greatest(width, height) <= 2147483647
)"""

STUB_PREDICTIONS_CTE = """
stub AS (
    SELECT path,
        list_filter(['healthy', 'blight', 'rust', 'spot', 'mildew', 'rot', 'scab'],
            lambda word: contains(lower(filename), word))[1] AS keyword,
        sha256(lower(filename)) AS digest,
        ['blight', 'leaf_spot', 'powdery_mildew', 'rust', 'root_rot', 'scab', 'healthy']
            [1 + ('0x' || digest[1:8])::BIGINT % 7] AS hash_class,
        (55 + ('0x' || digest[9:12])::BIGINT % 35) / 100 AS hash_confidence,
        coalesce(MAP {'spot': 'leaf_spot', 'mildew': 'powdery_mildew', 'rot': 'root_rot'}[keyword],
            keyword, hash_class) AS predicted_class,
        CASE WHEN keyword = 'healthy' THEN 0.97 WHEN keyword IS NOT NULL THEN 0.88
            ELSE hash_confidence END AS confidence,
        if(keyword IS NULL, 'stub_hash', 'stub_rule') AS source_type
    FROM entries WHERE kind = 'file'
)"""

# Supported files joined with their parsed header and, if the header is valid, their stub prediction.
WITH_IMAGES = f"""
WITH RECURSIVE {ENTRIES_CTE}, {HEADERS_CTE}, {STUB_PREDICTIONS_CTE},
images AS (
    SELECT entries.*, width, height, format, mode, keyword, predicted_class, confidence, source_type,
        format IS NOT NULL AS readable, readable AND NOT locked AS successful
    FROM entries
    LEFT JOIN headers USING (path)
    LEFT JOIN stub ON stub.path = headers.path
    WHERE supported
),
inbox AS (SELECT * FROM images WHERE folder = 'inbox')"""

RUN_COUNTERS = """
count(path) AS total_files,
count(*) FILTER (successful) AS successful_files,
count(*) FILTER (NOT successful) AS failed_files,
coalesce(round_even(avg(round(confidence * 10000)) FILTER (successful), 0) / 10000, 0) AS avg_confidence"""

WITH_OUTPUTS = rf"""
WITH outputs AS (
    SELECT *,
        failure IS NOT NULL OR payload IS NULL AS failed,
        {strip_whitespace("payload.confidence")} AS typed,
        if(regexp_full_match(typed, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)'),
            TRY_CAST(typed AS DOUBLE), 0) AS number,
        printf('%.4f', CASE WHEN number > 1 THEN 1 WHEN number > 0 THEN number ELSE 0 END)::DOUBLE
            AS confidence,
        regexp_extract(emitted_at,
            '^(\d{{4}}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{{1,6}})?)'
            || '(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?$', ['local', 'sign', 'offset']) AS iso,
        TRY_CAST(iso['local'] AS TIMESTAMP) - if(iso['sign'] = '-', -1, 1)
            * if(iso['offset'] = '', '00:00', iso['offset'])::INTERVAL AS emitted_time
    FROM (SELECT DISTINCT * FROM model_outputs)
)"""

WITH_OBSERVATIONS = r"""
WITH in_order AS (
    SELECT *,
        CASE WHEN size_bytes IS NOT NULL AND mtime_ns IS NOT NULL THEN [size_bytes, mtime_ns] END AS signature,
        row_number() OVER (PARTITION BY path ORDER BY observed_at, size_bytes NULLS FIRST, mtime_ns NULLS FIRST)
            AS turn
    FROM (SELECT DISTINCT * FROM inbox_observations)
    WHERE regexp_full_match(path, 'inbox/[^/]+\.(?i:png|jpg|jpeg)')
),
compared AS (SELECT *, lag(signature) OVER (PARTITION BY path ORDER BY turn) AS previous FROM in_order),
looks AS (
    SELECT *, signature IS DISTINCT FROM previous AS changed,
        max(CASE WHEN signature IS DISTINCT FROM previous THEN observed_at END)
            OVER (PARTITION BY path ORDER BY turn) AS since
    FROM compared
),
released AS (
    SELECT * FROM looks WHERE signature = previous AND observed_at >= since + INTERVAL 3 SECOND
    QUALIFY turn = min(turn) OVER (PARTITION BY path)
)"""

TOP_DISEASES_CTE = """
top_diseases AS (
    SELECT run_id,
        row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, predicted_class)::INT AS position,
        predicted_class, count(*) AS count
    FROM predictions WHERE lower(predicted_class) <> 'healthy'
    GROUP BY run_id, predicted_class QUALIFY position <= 5
)"""

WITH_SUMMARIES = f"""
WITH {TOP_DISEASES_CTE},
run_ids AS (
    SELECT run_id FROM runs UNION SELECT run_id FROM run_files UNION SELECT run_id FROM predictions
    UNION SELECT run_id FROM run_errors UNION SELECT run_id FROM review_flags
),
summaries AS (
    SELECT r.run_id, started_at, finished_at, notes,
        coalesce(total_files, 0) AS total_files,
        coalesce(successful_files, 0) AS successful_files,
        coalesce(failed_files, 0) AS failed_files,
        (SELECT count(*) FROM run_files WHERE run_id = r.run_id) AS files_discovered,
        (SELECT count(*) FROM predictions WHERE run_id = r.run_id) AS predictions_generated,
        (SELECT count(*) FROM run_errors WHERE run_id = r.run_id) AS errors_logged,
        coalesce((SELECT avg(confidence) FROM predictions WHERE run_id = r.run_id), 0) AS average_confidence,
        coalesce((SELECT sum(is_low_confidence::INT) / count(*) FROM predictions WHERE run_id = r.run_id), 0)
            AS low_confidence_rate,
        (SELECT least(count(*), 25) FROM review_flags WHERE run_id = r.run_id AND status = 'pending')
            AS review_queue_count,
        (SELECT count(*) FROM review_flags WHERE run_id = r.run_id AND status = 'pending')
            AS pending_review_total,
        coalesce((SELECT list({{'predicted_class': predicted_class, 'count': count}} ORDER BY position)
            FROM top_diseases WHERE run_id = r.run_id), []) AS top_classes
    FROM run_ids r LEFT JOIN runs USING (run_id)
)"""

NEWEST_RUN_FIRST = "started_at DESC NULLS LAST, run_id DESC"
