r"""Reference SQL for the jobs, written for DuckDB over the input tables.

Each constant is a complete query over views named like the input tables
(``review_rows``, ``quality_rules``, ...). The tests run it in DuckDB and
compare its rows with the Spark job's rows: two independent statements of
the same result. The queries share building blocks (the standardized rows,
the rule flags, the stored tables), defined once below as CTE text.

Time values are compared as instants; days are taken in UTC with epoch
arithmetic so that no session time zone is involved.
"""

from __future__ import annotations

_DATE_RE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"


def _utc_date(x: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({x}) / 86400000000) AS INTEGER))"


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _parsed_date(t: str) -> str:
    z = f"regexp_extract({t}, '{_DATE_RE}', 4)"
    canonical = (
        f"regexp_extract({t}, '{_DATE_RE}', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({t}, '{_DATE_RE}', 2), ''), '00:00:00') || '.' || "
        f"rpad(regexp_extract({t}, '{_DATE_RE}', 3), 6, '0') || "
        f"CASE WHEN {z} IN ('', 'Z') THEN '+00:00' "
        f"WHEN length({z}) = 5 THEN substr({z}, 1, 3) || ':' || substr({z}, 4, 2) ELSE {z} END"
    )
    return (
        f"CASE WHEN regexp_full_match({t}, '{_DATE_RE}') "
        f"THEN try_strptime({canonical}, '%Y-%m-%d %H:%M:%S.%f%z') END"
    )


def _parsed_rating(t: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\.[0-9]+)?') "
        rf"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


TEXT = (
    "review_id, reviewer_name, review_title, review_rating, review_content, review_ip_address, "
    "business_id, business_name, reviewer_id, email_address, reviewer_country, review_date"
)
RAW = TEXT + ", batch_id, received_at"
STORED = (
    "review_id, reviewer_name, review_title, review_rating, review_content, review_ip_address, "
    "business_id, business_name, reviewer_id, email_address, reviewer_country, review_date, "
    "last_updated, ingestion_date"
)
STANDARDIZED = STORED + ", batch_id"

# Raw rows with their typed readings and the day of their file.
_PARSED = f"""
parsed AS (
  SELECT {RAW},
         {_parsed_rating('_rt')} AS _rating,
         {_parsed_date('_dt')} AS _date,
         _rt,
         {_utc_date('received_at')} AS _received_day
  FROM (SELECT *, {_trim('review_rating')} AS _rt, {_trim('review_date')} AS _dt FROM review_rows)
)"""

# The declared rules, one value per rule kind.
_RULES = """
rules AS (
  SELECT
    max(CASE WHEN rule_kind = 'not_null' THEN rule_name END) AS n_not_null,
    max(CASE WHEN rule_kind = 'unique' THEN rule_name END) AS n_unique,
    max(CASE WHEN rule_kind = 'type' AND argument = 'integer' THEN rule_name END) AS n_integer,
    max(CASE WHEN rule_kind = 'allowed_values' THEN rule_name END) AS n_allowed,
    max(CASE WHEN rule_kind = 'type' AND argument = 'date' THEN rule_name END) AS n_date,
    max(CASE WHEN rule_kind = 'max_date' THEN rule_name END) AS n_max_date,
    max(CASE WHEN rule_kind = 'regex' AND column_name = 'email_address' THEN rule_name END) AS n_email,
    max(CASE WHEN rule_kind = 'regex' AND column_name = 'review_ip_address' THEN rule_name END) AS n_ip,
    max(CASE WHEN rule_kind = 'min_length' THEN rule_name END) AS n_min_length,
    max(CASE WHEN rule_kind = 'primary_key' THEN rule_name END) AS n_primary_key,
    max(CASE WHEN rule_kind = 'allowed_values' THEN argument END) AS allowed,
    max(CASE WHEN rule_kind = 'regex' AND column_name = 'email_address' THEN argument END) AS email_re,
    max(CASE WHEN rule_kind = 'regex' AND column_name = 'review_ip_address' THEN argument END) AS ip_re,
    max(CASE WHEN rule_kind = 'min_length' THEN CAST(argument AS INTEGER) END) AS min_length
  FROM quality_rules
)"""


def _flags(run_day: str, key_scope: str = "") -> str:
    """Rule flags per raw row; ``key_scope`` adds columns that scope key counts."""
    partition = f"{key_scope}, review_id" if key_scope else "review_id"
    return f"""
flags AS (
  SELECT p.*,
    p.review_id IS NULL AS f_not_null,
    p.review_id IS NOT NULL AND count(*) OVER (PARTITION BY {partition}) > 1 AS f_unique,
    p.review_rating IS NOT NULL
      AND NOT (regexp_full_match(p._rt, '[+-]?[0-9]+') AND TRY_CAST(p._rt AS INTEGER) IS NOT NULL) AS f_integer,
    coalesce(NOT list_contains(CAST(r.allowed AS INTEGER[]), p._rating), false) AS f_allowed,
    p.review_date IS NOT NULL AND p._date IS NULL AS f_date,
    coalesce({_utc_date('p._date')} > {run_day}, false) AS f_max_date,
    p.email_address IS NOT NULL AND NOT regexp_full_match(p.email_address, r.email_re) AS f_email,
    p.review_ip_address IS NOT NULL AND NOT regexp_full_match(p.review_ip_address, r.ip_re) AS f_ip,
    p.review_content IS NOT NULL AND length(p.review_content) < r.min_length AS f_min_length,
    p.review_id IS NULL OR count(*) OVER (PARTITION BY {partition}) > 1 AS f_primary_key
  FROM parsed p CROSS JOIN rules r
)"""


_ROW_RULES_PASS = (
    "NOT (f_not_null OR f_integer OR f_allowed OR f_date OR f_max_date OR f_email OR f_ip OR f_min_length)"
)
_ALL_RULES_PASS = f"NOT (f_unique OR f_primary_key) AND {_ROW_RULES_PASS}"

_FAILED_NAMES = """list_sort(list_filter([
    CASE WHEN f_not_null THEN n_not_null END, CASE WHEN f_unique THEN n_unique END,
    CASE WHEN f_integer THEN n_integer END, CASE WHEN f_allowed THEN n_allowed END,
    CASE WHEN f_date THEN n_date END, CASE WHEN f_max_date THEN n_max_date END,
    CASE WHEN f_email THEN n_email END, CASE WHEN f_ip THEN n_ip END,
    CASE WHEN f_min_length THEN n_min_length END, CASE WHEN f_primary_key THEN n_primary_key END
  ], lambda x: x IS NOT NULL))"""


def _standardized(source: str, last_updated: str) -> str:
    return (
        f"SELECT review_id, reviewer_name, review_title, _rating AS review_rating, review_content, "
        f"review_ip_address, business_id, business_name, reviewer_id, email_address, reviewer_country, "
        f"_date AS review_date, {last_updated} AS last_updated, "
        f"{_utc_date(last_updated)} AS ingestion_date, batch_id FROM {source}"
    )


def _latest(source: str, partition: str = "review_id") -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in STANDARDIZED.split(", ") if c != "last_updated")
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY "
        f"coalesce(review_date, last_updated) DESC NULLS LAST, last_updated DESC NULLS LAST, {order}) AS _rn "
        f"FROM {source}) WHERE _rn = 1"
    )


_RUN_TS = "TIMESTAMPTZ '2025-01-01 12:00:00+00:00'"
_RUN_DAY = "DATE '2025-01-01'"

# The table the batch ingest stores: row rules at the run day, then the latest per review.
_INGESTED = f"""WITH {_PARSED}, {_RULES}, {_flags(_RUN_DAY)},
valid AS (SELECT * FROM flags WHERE {_ROW_RULES_PASS}),
std AS ({_standardized('valid', _RUN_TS)}),
stored AS (SELECT {STORED} FROM ({_latest('std')}))"""

# The table left by loading every file in arrival order.
_BACKFILLED = f"""WITH {_PARSED}, {_RULES}, {_flags('_received_day')},
valid AS (SELECT * FROM flags WHERE {_ROW_RULES_PASS}),
files AS (
  SELECT batch_id, min(received_at) AS received_at, {_utc_date('min(received_at)')} AS ingestion_date
  FROM valid GROUP BY batch_id
),
holders AS (
  SELECT ingestion_date, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY ingestion_date ORDER BY received_at DESC, batch_id DESC) AS _rn
    FROM files) WHERE _rn = 1
),
std AS ({_standardized('(SELECT * FROM valid WHERE batch_id IN (SELECT batch_id FROM holders))', 'received_at')}),
stored AS (SELECT {STORED} FROM ({_latest('std', 'batch_id, review_id')}))"""

# The standardized rows of every raw line.
_STANDARDIZED = f"""WITH {_PARSED}, std AS ({_standardized('parsed', 'received_at')})"""


def _most_frequent(column: str, where: str = "TRUE") -> str:
    return (
        f"(SELECT {column} FROM review_rows WHERE {column} IS NOT NULL AND {column} <> '' AND {where} "
        f"GROUP BY {column} ORDER BY count(*) DESC, {column} ASC LIMIT 1)"
    )


def _masked(role: str) -> str:
    """The stored columns as governed_view shows them to a masked role."""
    if role == "legal":
        return STORED
    return (
        "review_id, '[REDACTED]' AS reviewer_name, review_title, review_rating, review_content, "
        "CASE WHEN regexp_full_match(review_ip_address, '[0-9]{1,3}(\\.[0-9]{1,3}){3}') "
        "THEN regexp_replace(review_ip_address, '[0-9]{1,3}$', '***') "
        "WHEN review_ip_address IS NOT NULL THEN '[REDACTED]' END AS review_ip_address, "
        "business_id, '[REDACTED]' AS business_name, reviewer_id, sha256(email_address) AS email_address, "
        "reviewer_country, review_date, last_updated, ingestion_date"
    )


def _expect(flag: str) -> str:
    return f"WITH {_PARSED}, {_RULES}, {_flags('_received_day')} SELECT {RAW} FROM flags WHERE {flag}"


EXPECT_NOT_NULL = _expect("f_not_null")
EXPECT_UNIQUE = _expect("f_unique")
EXPECT_INTEGER = _expect("f_integer")
EXPECT_ALLOWED_VALUES = _expect("f_allowed")
EXPECT_DATE = _expect("f_date")
EXPECT_MAX_DATE = _expect("f_max_date")
EXPECT_EMAIL_SHAPE = _expect("f_email")
EXPECT_IP_SHAPE = _expect("f_ip")
EXPECT_MIN_LENGTH = _expect("f_min_length")
EXPECT_PRIMARY_KEY = _expect("f_primary_key")

VALID_REVIEW_ROWS = _expect(_ALL_RULES_PASS)

REJECTED_REVIEW_ROWS = (
    f"WITH {_PARSED}, {_RULES}, {_flags('_received_day')} "
    f"SELECT {RAW}, {_FAILED_NAMES} AS failed_rules FROM flags CROSS JOIN rules WHERE NOT ({_ALL_RULES_PASS})"
)


def _failure_counts(group: str, select_total: str, scope: str) -> str:
    kinds = [
        ("not_null", "f_not_null", "n_not_null"), ("unique", "f_unique", "n_unique"),
        ("integer", "f_integer", "n_integer"), ("allowed", "f_allowed", "n_allowed"),
        ("date", "f_date", "n_date"), ("max_date", "f_max_date", "n_max_date"),
        ("email", "f_email", "n_email"), ("ip", "f_ip", "n_ip"),
        ("min_length", "f_min_length", "n_min_length"), ("primary_key", "f_primary_key", "n_primary_key"),
    ]
    unions = " UNION ALL ".join(
        f"SELECT {group + ', ' if group else ''}(SELECT {n} FROM rules) AS rule_name, "
        f"count_if({f}) AS failed_rows, count(*) AS {select_total} FROM flags"
        f"{' GROUP BY ' + group if group else ''}"
        for _, f, n in kinds
    )
    return f"WITH {_PARSED}, {_RULES}, {_flags('_received_day', scope)}, counts AS ({unions})"


RULE_FAILURE_REPORT = (
    _failure_counts("", "total_rows", "")
    + " SELECT q.rule_name, q.rule_kind, q.column_name, CAST(c.failed_rows AS BIGINT) AS failed_rows, "
    "CAST(c.total_rows AS BIGINT) AS total_rows FROM quality_rules q JOIN counts c USING (rule_name)"
)

RULE_FAILURES_BY_BATCH = (
    _failure_counts("batch_id", "batch_rows", "batch_id")
    + " SELECT batch_id, rule_name, CAST(failed_rows AS BIGINT) AS failed_rows, "
    "CAST(batch_rows AS BIGINT) AS batch_rows FROM counts"
)

RULE_SET_CHECK = """
SELECT rule_name,
  rule_kind IN ('not_null', 'unique', 'type', 'allowed_values', 'max_date', 'regex', 'min_length', 'primary_key') AS known_kind,
  column_name IN ('review_id', 'reviewer_name', 'review_title', 'review_rating', 'review_content',
    'review_ip_address', 'business_id', 'business_name', 'reviewer_id', 'email_address',
    'reviewer_country', 'review_date') AS known_column,
  (rule_kind IN ('not_null', 'unique', 'type', 'allowed_values', 'max_date', 'regex', 'min_length', 'primary_key'))
  AND (column_name IN ('review_id', 'reviewer_name', 'review_title', 'review_rating', 'review_content',
    'review_ip_address', 'business_id', 'business_name', 'reviewer_id', 'email_address',
    'reviewer_country', 'review_date'))
  AND (rule_kind <> 'type' OR argument IN ('integer', 'date')) AS valid
FROM quality_rules
"""

STANDARDIZED_REVIEWS = f"{_STANDARDIZED} SELECT * FROM std"

CONFORMED_REVIEWS = f"{_STANDARDIZED} SELECT {STORED} FROM std WHERE review_id IS NOT NULL"

LATEST_REVIEWS = f"{_STANDARDIZED} {_latest('std')}"

INGESTED_REVIEWS = f"{_INGESTED} SELECT * FROM stored"

INGESTED_REVIEWS_UNCHECKED = (
    f"WITH {_PARSED} SELECT {STORED} FROM ({_standardized('parsed', _RUN_TS)})"
)

BACKFILLED_REVIEWS = f"{_BACKFILLED} SELECT * FROM stored"

# Reloading the last file to arrive leaves the backfilled table as it was.
RELOADED_REVIEWS = BACKFILLED_REVIEWS

LATEST_INGESTION_DAY = (
    f"{_BACKFILLED} SELECT * FROM stored WHERE ingestion_date = (SELECT max(ingestion_date) FROM stored)"
)

DAILY_COUNTS = (
    f"{_BACKFILLED} SELECT s.ingestion_date, count(*) AS row_count, count(DISTINCT s.review_id) AS reviews, "
    f"h.batch_id FROM stored s LEFT JOIN holders h USING (ingestion_date) GROUP BY s.ingestion_date, h.batch_id"
)

FILE_DAYS = f"""WITH {_PARSED}, {_RULES}, {_flags('_received_day')},
valid AS (SELECT * FROM flags WHERE {_ROW_RULES_PASS})
SELECT batch_id, {_utc_date('min(received_at)')} AS ingestion_date FROM valid GROUP BY batch_id"""

REPLACED_FILES = f"""WITH {_PARSED}, {_RULES}, {_flags('_received_day')},
valid AS (SELECT * FROM flags WHERE {_ROW_RULES_PASS}),
files AS (SELECT batch_id, min(received_at) AS received_at, {_utc_date('min(received_at)')} AS ingestion_date
          FROM valid GROUP BY batch_id)
SELECT * FROM (
  SELECT batch_id, ingestion_date,
         lead(batch_id) OVER (PARTITION BY ingestion_date ORDER BY received_at, batch_id) AS replaced_by
  FROM files) WHERE replaced_by IS NOT NULL"""

CURRENT_REVIEWS = f"""WITH {_PARSED}, {_RULES}, {_flags('_received_day')},
valid AS (SELECT * FROM flags WHERE {_ROW_RULES_PASS}),
std AS ({_standardized('valid', 'received_at')})
SELECT {STORED} FROM ({_latest('std')})"""

BUSINESS_RATING_TREND = f"""
WITH months AS (
  SELECT business_id, CAST(date_trunc('month', review_date AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS reviews,
    count(review_rating) AS rated, sum(review_rating) AS total
  FROM ({CURRENT_REVIEWS}) GROUP BY ALL)
SELECT business_id, month, reviews, rated, CAST(total / nullif(rated, 0) AS DOUBLE) AS average_rating,
  CASE WHEN month IS NOT NULL THEN CAST(
    (SELECT sum(e.total) / nullif(sum(e.rated), 0) FROM months e
     WHERE e.business_id IS NOT DISTINCT FROM m.business_id AND e.month <= m.month) AS DOUBLE) END AS average_to_date
FROM months m
"""

INGEST_STAGE_COUNTS = f"""{_INGESTED}
SELECT 'read' AS stage, (SELECT count(*) FROM review_rows) AS row_count
UNION ALL SELECT 'standardized', (SELECT count(*) FROM review_rows)
UNION ALL SELECT 'valid', (SELECT count(*) FROM valid)
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM stored)
UNION ALL SELECT 'stored', (SELECT count(*) FROM stored)"""

GOVERNED_REVIEWS_ANALYTICS = f"{_INGESTED} SELECT {_masked('analytics')} FROM stored"

GRANTED_COLUMNS_MARKETING = (
    f"{_INGESTED} SELECT reviewer_name, review_title, review_rating, review_content, review_ip_address, "
    f"business_name, email_address FROM (SELECT {_masked('marketing')} FROM stored)"
)

EXPORTED_ROLE_VIEWS = f"{_INGESTED} " + " UNION ALL ".join(
    f"SELECT '{role}' AS role, {_masked(role)} FROM stored"
    for role in ("analytics", "data_engineering", "data_science", "legal", "marketing")
)

EXPORT_SIZES = (
    f"{_INGESTED} SELECT business_id, count(*) AS row_count, count(DISTINCT reviewer_id) AS reviewers "
    f"FROM stored GROUP BY business_id"
)

BUSIEST_BUSINESS_LOOKUP = (
    f"{_INGESTED} SELECT {_masked('analytics')} FROM stored WHERE business_id = {_most_frequent('business_id')}"
)


def _raw_lookup(where: str) -> str:
    return f"{_STANDARDIZED} SELECT {_masked('analytics')} FROM std WHERE {where}"


REVIEWS_OF_BUSIEST_BUSINESS = _raw_lookup(f"business_id = {_most_frequent('business_id')}")
REVIEWS_OF_MOST_ACTIVE_REVIEWER = _raw_lookup(f"reviewer_id = {_most_frequent('reviewer_id')}")
REVIEWS_UNDER_MOST_FREQUENT_EMAIL = _raw_lookup(f"email_address = {_most_frequent('email_address')}")
REVIEWS_BY_BUSINESS_AND_REVIEWER = _raw_lookup(
    f"business_id = {_most_frequent('business_id')} AND reviewer_id = "
    + _most_frequent("reviewer_id", f"business_id = {_most_frequent('business_id')}")
)

ACCOUNT_OF_MOST_ACTIVE_REVIEWER = (
    f"{_STANDARDIZED} SELECT DISTINCT reviewer_id, '[REDACTED]' AS reviewer_name, "
    f"sha256(email_address) AS email_address, reviewer_country, "
    f"CASE WHEN regexp_full_match(review_ip_address, '[0-9]{{1,3}}(\\.[0-9]{{1,3}}){{3}}') "
    f"THEN regexp_replace(review_ip_address, '[0-9]{{1,3}}$', '***') "
    f"WHEN review_ip_address IS NOT NULL THEN '[REDACTED]' END AS review_ip_address "
    f"FROM std WHERE reviewer_id = {_most_frequent('reviewer_id')}"
)

ACCOUNT_DIRECTORY = (
    f"{_STANDARDIZED} SELECT DISTINCT reviewer_id, '[REDACTED]' AS reviewer_name, "
    f"sha256(email_address) AS email_address, reviewer_country, "
    f"CASE WHEN regexp_full_match(review_ip_address, '[0-9]{{1,3}}(\\.[0-9]{{1,3}}){{3}}') "
    f"THEN regexp_replace(review_ip_address, '[0-9]{{1,3}}$', '***') "
    f"WHEN review_ip_address IS NOT NULL THEN '[REDACTED]' END AS review_ip_address FROM std"
)

_REQUEST_COUNTS = f"""{_INGESTED},
req AS (
  SELECT request_id, role,
         nullif(business_id, '') AS b, nullif(reviewer_id, '') AS u, nullif(email_address, '') AS e,
         email_address AS given_email,
         coalesce(role IN ('legal', 'data_engineering', 'data_science', 'marketing', 'analytics'), false) AS ok
  FROM lookup_requests
),
counted AS (
  SELECT r.request_id, r.role, r.given_email, r.ok,
    CASE WHEN r.ok THEN (SELECT count(*) FROM stored s
      WHERE (r.b IS NULL OR s.business_id = r.b) AND (r.u IS NULL OR s.reviewer_id = r.u)
        AND (r.e IS NULL OR s.email_address = r.e)) ELSE 0 END AS row_count,
    r.e
  FROM req r
)"""

SERVED_REQUESTS = (
    f"{_REQUEST_COUNTS} SELECT request_id, role, CASE WHEN ok THEN 'served' ELSE 'rejected' END AS status, "
    f"CAST(row_count AS BIGINT) AS row_count FROM counted"
)

EMAIL_PROBES = (
    f"{_REQUEST_COUNTS} SELECT request_id, role, given_email AS email_address, "
    f"CAST(row_count AS BIGINT) AS row_count FROM counted "
    f"WHERE ok AND role <> 'legal' AND e IS NOT NULL AND row_count > 0"
)

POLICY_MATRIX = """
WITH roles AS (SELECT DISTINCT role FROM access_grants),
cells AS (
  SELECT r.role, t.column_name, t.tag, m.mask,
    EXISTS (SELECT 1 FROM access_grants g WHERE g.role = r.role AND (
      g.granted = '*' OR (g.granted LIKE '%*' AND starts_with(t.tag, rtrim(g.granted, '*')))
      OR g.granted = t.tag)) AS granted,
    EXISTS (SELECT 1 FROM access_grants g WHERE g.role = r.role AND g.granted = t.tag) AS exact
  FROM roles r, column_tags t LEFT JOIN tag_masks m ON m.tag = t.tag
)
SELECT role, column_name, tag, mask, granted,
  CASE WHEN mask IS NOT NULL AND NOT exact THEN 'masked'
       WHEN mask IS NOT NULL OR granted THEN 'clear' ELSE 'hidden' END AS shown
FROM cells
"""

POLICY_CHECK = """
SELECT t.column_name, t.tag, m.mask,
  NOT (coalesce(starts_with(t.tag, 'pii.'), false)
       AND coalesce(m.mask NOT IN ('hash_sha256', 'partial_mask', 'redact'), true)) AS valid
FROM column_tags t LEFT JOIN (SELECT DISTINCT tag, mask FROM tag_masks) m ON m.tag = t.tag
"""

BATCH_RECONCILE = """
SELECT b.batch_id, b.declared_rows, coalesce(a.n, 0) AS actual_rows,
  CASE WHEN b.declared_rows IS NULL THEN 'undeclared'
       WHEN b.declared_rows = coalesce(a.n, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM review_batches b LEFT JOIN (SELECT batch_id, count(*) AS n FROM review_rows GROUP BY batch_id) a
USING (batch_id)
"""

DUPLICATE_REVIEW_IDS = f"""
SELECT review_id, count(*) AS row_count, count(DISTINCT batch_id) AS files,
  count(DISTINCT ({TEXT})) AS versions
FROM review_rows WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) >= 2
"""

CROSS_DAY_DUPLICATES = f"""
SELECT review_id, count(DISTINCT d) AS days, min(d) AS first_day, max(d) AS last_day
FROM (SELECT review_id, {_utc_date('received_at')} AS d FROM review_rows WHERE review_id IS NOT NULL)
GROUP BY review_id HAVING count(DISTINCT d) >= 2
"""

UNPARSED_VALUES = f"""WITH {_PARSED}
SELECT 'review_rating' AS column_name, review_rating AS raw_value, count(*) AS row_count
FROM parsed WHERE review_rating IS NOT NULL AND _rating IS NULL GROUP BY review_rating
UNION ALL
SELECT 'review_date', review_date, count(*) FROM parsed
WHERE review_date IS NOT NULL AND _date IS NULL GROUP BY review_date"""

FILE_DIFF_FIRST_LAST = f"""
WITH l AS (SELECT {TEXT}, row_number() OVER (PARTITION BY {TEXT}) AS k FROM review_rows
           WHERE batch_id = (SELECT min(batch_id) FROM review_rows)),
r AS (SELECT {TEXT}, row_number() OVER (PARTITION BY {TEXT}) AS k FROM review_rows
      WHERE batch_id = (SELECT max(batch_id) FROM review_rows))
SELECT 'left_only' AS side, {TEXT} FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL
SELECT 'right_only' AS side, {TEXT} FROM (SELECT * FROM r EXCEPT SELECT * FROM l)
"""

REJECTION_SUMMARY = (
    f"WITH {_PARSED}, {_RULES}, {_flags('_received_day')} "
    f"SELECT batch_id, {_FAILED_NAMES} AS failed_rules, count(*) AS row_count "
    f"FROM flags CROSS JOIN rules WHERE NOT ({_ALL_RULES_PASS}) GROUP BY ALL"
)

STORED_COLUMN_TAGS = "WITH cols(col_position, column_name) AS (VALUES " + ", ".join(
    f"({i + 1}, '{c}')" for i, c in enumerate(STORED.split(", "))
) + """)
SELECT c.col_position, c.column_name, t.tag
FROM cols c LEFT JOIN column_tags t ON lower(t.column_name) = lower(c.column_name)
"""

STAMPED_REVIEWS = f"SELECT {RAW}, {_RUN_TS} AS last_updated FROM review_rows"

RATING_AS_INTEGER = (
    f"WITH {_PARSED} SELECT review_id, reviewer_name, review_title, _rating AS review_rating, "
    f"review_content, review_ip_address, business_id, business_name, reviewer_id, email_address, "
    f"reviewer_country, review_date, batch_id, received_at FROM parsed"
)

DATE_AS_TIMESTAMP = (
    f"WITH {_PARSED} SELECT review_id, reviewer_name, review_title, review_rating, "
    f"review_content, review_ip_address, business_id, business_name, reviewer_id, email_address, "
    f"reviewer_country, _date AS review_date, batch_id, received_at FROM parsed"
)

WITH_INGESTION_DAY = (
    f"SELECT {RAW}, received_at AS last_updated, {_utc_date('received_at')} AS ingestion_date FROM review_rows"
)

DAY_TABLE = f"{_STANDARDIZED} SELECT {STORED} FROM std"

LATEST_DAY_REPLACED = f"""{_STANDARDIZED},
last_file AS (SELECT batch_id, ingestion_date FROM std ORDER BY last_updated DESC, batch_id DESC LIMIT 1)
SELECT {STORED} FROM std WHERE ingestion_date <> (SELECT ingestion_date FROM last_file)
UNION ALL
SELECT {STORED} FROM std WHERE batch_id = (SELECT batch_id FROM last_file)"""

HASHED_EMAILS = "SELECT review_id, sha256(email_address) AS email_address FROM review_rows"

MASKED_ADDRESSES = (
    "SELECT review_id, CASE WHEN regexp_full_match(review_ip_address, '[0-9]{1,3}(\\.[0-9]{1,3}){3}') "
    "THEN regexp_replace(review_ip_address, '[0-9]{1,3}$', '***') "
    "WHEN review_ip_address IS NOT NULL THEN '[REDACTED]' END AS review_ip_address FROM review_rows"
)

REDACTED_NAMES = (
    "SELECT review_id, '[REDACTED]' AS reviewer_name, '[REDACTED]' AS business_name FROM review_rows"
)

MASKED_BY_TAG_DATA_SCIENCE = f"{_STANDARDIZED} SELECT {_masked('data_science')} FROM std"

ROLE_GRANTS = """
SELECT r.role, t.column_name, t.tag,
  EXISTS (SELECT 1 FROM access_grants g WHERE g.role = r.role AND g.granted = t.tag) AS clear
FROM (SELECT DISTINCT role FROM access_grants) r, column_tags t JOIN tag_masks m ON m.tag = t.tag
"""

BAD_SHAPE_ROWS = _expect("f_email OR f_ip")

RULE_FAILURES_BY_SENDER = (
    f"WITH {_PARSED}, {_RULES}, {_flags('_received_day')}, "
    "sent AS (SELECT f.*, b.sender FROM flags f LEFT JOIN review_batches b USING (batch_id)), "
    "counts AS (" + " UNION ALL ".join(
        f"SELECT sender, (SELECT {n} FROM rules) AS rule_name, count_if({f}) AS failed_rows, "
        f"count(*) AS sender_rows FROM sent GROUP BY sender"
        for f, n in (
            ("f_not_null", "n_not_null"), ("f_unique", "n_unique"), ("f_integer", "n_integer"),
            ("f_allowed", "n_allowed"), ("f_date", "n_date"), ("f_max_date", "n_max_date"),
            ("f_email", "n_email"), ("f_ip", "n_ip"), ("f_min_length", "n_min_length"),
            ("f_primary_key", "n_primary_key"),
        )
    ) + ") SELECT sender, rule_name, CAST(failed_rows AS BIGINT) AS failed_rows, "
    "CAST(sender_rows AS BIGINT) AS sender_rows FROM counts"
)

ERASED_REVIEWS = (
    f"{_BACKFILLED} SELECT * FROM stored WHERE reviewer_id IS DISTINCT FROM (SELECT reviewer_id FROM review_rows "
    "WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id ORDER BY count(*) DESC, reviewer_id LIMIT 1)"
)

# Row rules pass and standardized, as the table of current reviews takes rows in.
_CURRENT_INPUT = f"""WITH {_PARSED}, {_RULES}, {_flags('_received_day')},
valid AS (SELECT * FROM flags WHERE {_ROW_RULES_PASS}),
std AS ({_standardized('valid', 'received_at')})"""


def _same(left: str, right: str) -> str:
    return " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in STORED.split(", "))


CURRENT_REVIEWS_HISTORY = f"""{_CURRENT_INPUT},
latest AS ({_latest('std')}),
versions AS (SELECT DISTINCT {STANDARDIZED} FROM std),
names AS (SELECT batch_id, min(file_name) AS file_name FROM review_batches GROUP BY batch_id)
SELECT v.*, n.file_name, EXISTS (SELECT 1 FROM latest l WHERE {_same('l', 'v')}) AS is_current
FROM versions v LEFT JOIN names n USING (batch_id)"""

CHANGED_REVIEWS_ANALYTICS = f"""{_CURRENT_INPUT},
latest AS ({_latest('std')}),
earlier AS ({_latest("(SELECT * FROM std WHERE last_updated < TIMESTAMPTZ '2024-04-01 00:00:00+00:00')")}),
changes AS (
  SELECT CASE WHEN o.review_id IS NULL THEN 'added' ELSE 'changed' END AS change, n.*
  FROM latest n LEFT JOIN earlier o ON o.review_id = n.review_id
  WHERE o.review_id IS NULL OR NOT ({_same('o', 'n')}))
SELECT change, {_masked('analytics')} FROM changes"""

_RISK_COLUMNS = ("business_id", "reviewer_country", "review_rating", "review_ip_address", "day")
_RISK_SET = ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c.replace('day', 'review_date')}' END" for c in _RISK_COLUMNS)

REIDENTIFICATION_RISK = f"""{_INGESTED},
shown AS ({" UNION ALL ".join(
    f"SELECT '{role}' AS role, reviewer_id, {_utc_date('review_date')} AS day, business_id, reviewer_country, review_rating, "
    f"review_ip_address FROM (SELECT {_masked(role)} FROM stored)"
    for role in ("analytics", "data_engineering", "data_science", "legal", "marketing"))}),
sized AS (
  SELECT role, list_filter([{_RISK_SET}], lambda c: c IS NOT NULL) AS column_set, count(*) AS n,
    count(DISTINCT reviewer_id) + max(CAST(reviewer_id IS NULL AS INTEGER)) AS people
  FROM shown GROUP BY role, CUBE ({", ".join(_RISK_COLUMNS)}))
SELECT role, column_set, count(*) AS all_groups, count_if(people < 5) AS small_groups,
  CAST(coalesce(sum(n) FILTER (people < 5), 0) AS BIGINT) AS risky_rows
FROM sized WHERE len(column_set) > 0 GROUP BY role, column_set"""

LINKED_REVIEWER_ACCOUNTS = f"""WITH RECURSIVE {_RULES},
uses AS (
  SELECT DISTINCT reviewer_id, CASE WHEN regexp_full_match(email_address, email_re) THEN lower(email_address) END AS email
  FROM (SELECT reviewer_id, email_address FROM review_rows UNION ALL SELECT reviewer_id, email_address FROM relayed_reviews)
  CROSS JOIN rules WHERE reviewer_id <> ''),
links AS (SELECT DISTINCT a.reviewer_id AS a, b.reviewer_id AS b FROM uses a JOIN uses b USING (email)),
reached AS (
  SELECT reviewer_id AS a, reviewer_id AS b FROM uses
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
people AS (SELECT a AS reviewer_id, min(b) AS person_id FROM reached GROUP BY a),
persons AS (
  SELECT person_id, count(DISTINCT reviewer_id) AS accounts, count(DISTINCT email) AS emails
  FROM uses JOIN people USING (reviewer_id) GROUP BY person_id)
SELECT reviewer_id, person_id, accounts, emails FROM people JOIN persons USING (person_id)"""


_WHITE = r"[\s\x0B\x85\p{Z}]"
_PEOPLE = ("reviewer_name", "email_address", "review_ip_address")

PEOPLE_NAMED_IN_REVIEWS = f"""{_CURRENT_INPUT.replace("FROM review_rows", f"FROM (SELECT {RAW} FROM review_rows UNION ALL SELECT {RAW} FROM relayed_reviews)")},
latest AS ({_latest('std')}),
held AS ({" UNION ".join(
    f"SELECT review_id, reviewer_id, '{c}' AS personal_column, "
    f"lower(regexp_replace({c}, '^{_WHITE}+|{_WHITE}+$', '', 'g')) AS value FROM latest" for c in _PEOPLE)}),
texts AS (
  SELECT review_id, reviewer_id, t.tag_column AS text_column, lower(t.body) AS body
  FROM (SELECT review_id, reviewer_id, unnest([
    {{'tag_column': 'review_title', 'body': review_title}}, {{'tag_column': 'review_content', 'body': review_content}}]) AS t FROM latest)
  WHERE t.tag_column IN (SELECT column_name FROM column_tags WHERE tag = 'public.text')),
named AS (
  SELECT t.*, v.personal_column, v.value FROM texts t
  JOIN (SELECT DISTINCT personal_column, value FROM held WHERE value <> '') v ON contains(t.body, v.value)
  WHERE regexp_matches(t.body, '(^|[^\\p{{L}}\\p{{Nd}}])' || regexp_escape(v.value) || '($|[^\\p{{L}}\\p{{Nd}}])'))
SELECT review_id, text_column, personal_column, count(DISTINCT value) AS foreign_values
FROM named n WHERE NOT EXISTS (
  SELECT 1 FROM held h WHERE h.personal_column = n.personal_column AND h.value = n.value
    AND (h.review_id = n.review_id OR h.reviewer_id = n.reviewer_id))
GROUP BY review_id, text_column, personal_column"""

DRIFT_BETWEEN_FILES = f"""WITH {_PARSED},
files AS (SELECT batch_id, min(received_at) AS received FROM review_rows GROUP BY batch_id),
follows AS (
  SELECT batch_id, lag(batch_id) OVER (PARTITION BY sender ORDER BY received, batch_id) AS previous_batch_id
  FROM files LEFT JOIN review_batches USING (batch_id)),
seen AS (
  SELECT batch_id AS b, m.measure, coalesce(m.x, -9223372036854775808) AS x
  FROM (SELECT batch_id, unnest([
    {{'measure': 'rating', 'x': CAST(_rating AS BIGINT)}}, {{'measure': 'length', 'x': length(review_content)}},
    {{'measure': 'age', 'x': epoch_us(received_at) - epoch_us(_date)}}]) AS m FROM parsed)),
both_files AS (
  SELECT f.batch_id, f.previous_batch_id, s.measure, s.x, CAST(s.b = f.batch_id AS INTEGER) AS own
  FROM follows f JOIN seen s ON s.b IN (f.batch_id, f.previous_batch_id) WHERE f.previous_batch_id IS NOT NULL),
shares AS (
  SELECT *, sum(own) OVER w / CAST(sum(own) OVER p AS DOUBLE) - sum(1 - own) OVER w / CAST(sum(1 - own) OVER p AS DOUBLE) AS apart
  FROM both_files WINDOW p AS (PARTITION BY batch_id, measure), w AS (PARTITION BY batch_id, measure ORDER BY x))
SELECT batch_id, measure, previous_batch_id, max(abs(apart)) AS distance FROM shares GROUP BY ALL"""
