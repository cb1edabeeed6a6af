"""Reference SQL (DuckDB dialect) for the request-log queries."""

_TEXT = ["category", "unique_id", "title", "description", "follower_count", "tag_list",
         "is_image_or_video", "image_src", "save_location"]
_INTS = ["index", "downloaded"]


def _int_value(f: str) -> str:
    s = f"json_extract_string(b, '$.{f}')"
    return f"""CASE json_type(b, '$.{f}')
      WHEN 'BIGINT' THEN TRY_CAST({s} AS BIGINT) WHEN 'UBIGINT' THEN TRY_CAST({s} AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT)
      WHEN 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1 ELSE 0 END
      WHEN 'VARCHAR' THEN CASE WHEN regexp_matches({s}, '^\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*$')
                          THEN TRY_CAST(trunc(TRY_CAST(trim({s}, ' \t\n\r') AS DECIMAL(38,10))) AS BIGINT) END
    END"""


def _ok(f: str) -> str:
    if f in _INTS:
        return f"coalesce(({_int_value(f)}) BETWEEN -2147483648 AND 2147483647, false)"
    return f"coalesce(json_type(b, '$.{f}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN'), false)"


_FIELDS = sorted(_TEXT + _INTS)
_BAD = "list_filter([" + ", ".join(f"CASE WHEN NOT {_ok(f)} THEN '{f}' END" for f in _FIELDS) + \
    "], lambda x: x IS NOT NULL)"

_OBJECTS = """
SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
FROM api_requests
"""

VALIDATED_SQL = f"""
SELECT request_id, received_at, client_id, body,
       CASE WHEN b IS NULL THEN ['body'] ELSE {_BAD} END AS bad_fields
FROM ({_OBJECTS})
"""

VALIDATE_POST_REQUESTS_SQL = f"""
SELECT request_id, len(bad_fields) = 0 AS is_valid, bad_fields FROM ({VALIDATED_SQL})
"""

REQUEST_REJECT_REASONS_SQL = f"""
SELECT field, count(*) AS requests FROM (SELECT unnest(bad_fields) AS field FROM ({VALIDATED_SQL})) GROUP BY 1
"""

INVALID_UNIQUE_IDS_SQL = f"""
SELECT request_id, raw, problem FROM (
  SELECT request_id, raw,
    CASE WHEN raw IS NULL THEN 'missing'
         WHEN regexp_full_match(raw, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}') THEN NULL
         WHEN regexp_matches(raw, '^\\s|\\s$') THEN 'white_space'
         WHEN regexp_full_match(lower(raw), '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}')
           THEN 'upper_case'
         ELSE 'not_uuid' END AS problem
  FROM (SELECT request_id, CASE WHEN json_type(b, '$.unique_id') = 'VARCHAR'
                                THEN json_extract_string(b, '$.unique_id') END AS raw
        FROM ({_OBJECTS}) WHERE b IS NOT NULL))
WHERE problem IS NOT NULL
"""

CLIENT_REQUEST_SUMMARY_SQL = f"""
SELECT client_id, count(*) AS requests, count(*) FILTER (WHERE len(bad_fields) > 0) AS invalid,
       count(*) FILTER (WHERE body IS NOT NULL AND body = prev_body) AS retries,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT *, lag(body) OVER (PARTITION BY client_id ORDER BY received_at, request_id) AS prev_body
      FROM ({VALIDATED_SQL}))
GROUP BY client_id
"""
