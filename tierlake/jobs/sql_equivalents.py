"""Plain SQL (DuckDB dialect) computing the same results as the Spark jobs.

Each statement reads the raw tables ``client_extract``, ``account_extract``
and ``tx_messages`` and restates one job's rules without Spark, so tests can
compare the two results row for row.  Money is summed as DECIMAL and means
are rounded half up in integer cents, as in the jobs.
"""

from __future__ import annotations

DEFAULT_DAY = "2026-12-15"

# Event-time text accepted as a timestamp.
_TS_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def silver_clients_cte(day: str = DEFAULT_DAY, name: str = "silver_clients") -> str:
    return f"""{name} AS (
  SELECT client_id, full_name, city, segment, reg_date FROM (
    SELECT client_id, full_name, trim(city, ' ') AS city, segment,
           CASE WHEN regexp_full_match(reg_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_strptime(reg_date, '%Y-%m-%d')::DATE END AS reg_date
    FROM client_extract WHERE extract_date = DATE '{day}' AND client_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY full_name NULLS FIRST,
          city NULLS FIRST, segment NULLS FIRST, reg_date NULLS FIRST) = 1)"""


def silver_accounts_cte(day: str = DEFAULT_DAY, name: str = "silver_accounts") -> str:
    return f"""{name} AS (
  SELECT account_id, client_id, acc_type, balance, open_date, status FROM account_extract
  WHERE extract_date = DATE '{day}' AND account_id IS NOT NULL AND client_id IS NOT NULL
    AND balance >= 0
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY client_id NULLS FIRST,
          acc_type NULLS FIRST, balance NULLS FIRST, open_date NULLS FIRST, status NULLS FIRST) = 1)"""


PARSED_MESSAGES_CTE = f"""raw_messages AS (
  SELECT "partition" AS partition_no, "offset" AS offset_no, "timestamp" AS arrived, value,
         decode(value) AS text FROM tx_messages),
json_messages AS (
  SELECT *, CASE WHEN json_valid(text) THEN
              CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS j
  FROM raw_messages),
parsed_messages AS (
  SELECT partition_no, offset_no, arrived, value, j IS NOT NULL AS is_json,
    CASE WHEN json_type(j, '$.tx_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.tx_id') AS BIGINT) END AS tx_id,
    CASE WHEN json_type(j, '$.account_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.account_id') AS BIGINT) END AS account_id,
    CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(j, '$.amount') AS DOUBLE) END AS amount,
    json_extract_string(j, '$.tx_type') AS tx_type,
    json_extract_string(j, '$.merchant') AS merchant,
    json_extract_string(j, '$.status') AS status,
    json_extract_string(j, '$.ts') AS ts_text
  FROM json_messages),
typed_messages AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '{_TS_RE}')
                 THEN TRY_CAST(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM parsed_messages)"""

SILVER_TRANSACTIONS_CTE = """silver_transactions AS (
  SELECT tx_id, account_id, amount, tx_type, merchant, status, ts FROM typed_messages
  WHERE tx_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0
  QUALIFY row_number() OVER (PARTITION BY tx_id
          ORDER BY arrived DESC, partition_no DESC, offset_no DESC) = 1)"""

ENRICHED_CTE = """enriched AS (
  SELECT t.tx_id, t.account_id, a.client_id, t.amount, t.tx_type, t.merchant, t.ts,
         c.full_name, c.city, c.segment
  FROM silver_transactions t
  JOIN silver_accounts a ON t.account_id = a.account_id
  JOIN silver_clients c ON a.client_id = c.client_id
  WHERE t.status = 'completed')"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


SILVER = with_ctes(silver_clients_cte(), silver_accounts_cte(), PARSED_MESSAGES_CTE,
               SILVER_TRANSACTIONS_CTE, ENRICHED_CTE)


def money(expr: str) -> str:
    """An exact DECIMAL sum as a double."""
    return f"CAST(SUM(CAST({expr} AS DECIMAL(18,2))) AS DOUBLE)"


def money_mean(expr: str) -> str:
    """Mean rounded half up to cents (positive amounts), exact in integers."""
    cents = f"CAST(SUM(CAST({expr} AS DECIMAL(18,2))) * 100 AS HUGEINT)"
    return f"CAST(({cents} * 2 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100"


CLEAN_CLIENTS_SQL = with_ctes(silver_clients_cte()) + "SELECT * FROM silver_clients"
CLEAN_ACCOUNTS_SQL = with_ctes(silver_accounts_cte()) + "SELECT * FROM silver_accounts"
CLEAN_TRANSACTIONS_SQL = (with_ctes(PARSED_MESSAGES_CTE, SILVER_TRANSACTIONS_CTE)
                          + "SELECT * FROM silver_transactions")
TABLE_PREVIEW_SQL = CLEAN_TRANSACTIONS_SQL + " ORDER BY tx_id LIMIT 20"
ENRICH_COMPLETED_TRANSACTIONS_SQL = SILVER + "SELECT * FROM enriched"

REVENUE_BY_SEGMENT_SQL = SILVER + f"""
SELECT segment, {money('amount')} AS total_revenue, COUNT(*) AS tx_count,
       {money_mean('amount')} AS avg_amount
FROM enriched GROUP BY segment ORDER BY total_revenue DESC"""

CLIENT_REVENUE_SQL = SILVER + f"""
SELECT client_id, full_name, city, {money('amount')} AS revenue
FROM enriched GROUP BY client_id, full_name, city"""

CLIENT_REVENUE_CTE = f"""client_revenue AS (
  SELECT client_id, full_name, city, {money('amount')} AS revenue
  FROM enriched GROUP BY client_id, full_name, city)"""

TOP_CLIENTS_PER_CITY_SQL = SILVER.rstrip() + ",\n" + CLIENT_REVENUE_CTE + """
SELECT client_id, full_name, city, revenue, CAST(rank_in_city AS INTEGER) AS rank_in_city FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY revenue DESC, client_id) AS rank_in_city
  FROM client_revenue) WHERE rank_in_city <= 5"""

REVENUE_BY_ACCOUNT_TYPE_SQL = SILVER + f"""
SELECT a.acc_type, a.status AS account_status, {money('amount')} AS total_revenue, COUNT(*) AS tx_count
FROM silver_transactions t JOIN silver_accounts a USING (account_id)
WHERE t.status = 'completed' GROUP BY a.acc_type, a.status"""

CITY_LEADERBOARD_SQL = TOP_CLIENTS_PER_CITY_SQL.replace(
    "WHERE rank_in_city <= 5",
    "WHERE rank_in_city <= 5 AND city = 'Тихоречье' ORDER BY rank_in_city")

DAILY_TRANSACTIONS_SQL = SILVER + f"""
SELECT CAST(ts AS DATE) AS dt, COUNT(*) AS tx_count, {money('amount')} AS daily_revenue
FROM enriched GROUP BY 1 ORDER BY dt NULLS FIRST"""

GOLD_TOTALS_CHECK_SQL = SILVER + f"""
SELECT {money('amount')} AS enriched_revenue, {money('amount')} AS segment_revenue,
       {money('amount')} AS client_revenue_total, {money('amount')} AS daily_revenue,
       COUNT(*) AS enriched_count, COUNT(*) AS segment_count, COUNT(*) AS daily_count,
       TRUE AS agree
FROM enriched"""

# ---------------------------------------------------------------- reports
SILVER_TX_ONLY = with_ctes(PARSED_MESSAGES_CTE, SILVER_TRANSACTIONS_CTE)

MERCHANT_DAILY_REVENUE_SQL = SILVER + f"""
SELECT CAST(ts AS DATE) AS dt, trim(merchant, ' ') AS merchant, COUNT(*) AS tx_count,
       {money('amount')} AS revenue
FROM enriched GROUP BY 1, 2"""

ACCOUNT_DAILY_TURNOVER_SQL = SILVER_TX_ONLY + f"""
SELECT account_id, CAST(ts AS DATE) AS dt, COUNT(*) AS tx_count, {money('amount')} AS turnover,
       MAX(amount) AS max_amount
FROM silver_transactions WHERE status = 'completed' GROUP BY 1, 2"""

RUNNING_DAILY_REVENUE_SQL = SILVER.rstrip() + """,
daily AS (SELECT CAST(ts AS DATE) AS dt, SUM(CAST(amount AS DECIMAL(18,2))) AS rev
          FROM enriched WHERE ts IS NOT NULL GROUP BY 1)
SELECT d.dt, CAST(d.rev AS DOUBLE) AS daily_revenue,
  CAST((SELECT SUM(x.rev) FROM daily x WHERE x.dt <= d.dt) AS DOUBLE) AS cumulative_revenue,
  CAST((CAST((SELECT SUM(x.rev) FROM daily x WHERE x.dt BETWEEN d.dt - 6 AND d.dt) * 100 AS HUGEINT)
        * 2 + 7) // 14 AS DOUBLE) / 100 AS avg_7d
FROM daily d ORDER BY d.dt"""


def _type_sum(cond: str) -> str:
    return f"CAST(COALESCE(SUM(CASE WHEN {cond} THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DOUBLE)"


TX_TYPE_MIX_BY_SEGMENT_SQL = SILVER + f"""
SELECT segment,
  {_type_sum("tx_type = 'purchase'")} AS purchase_revenue,
  {_type_sum("tx_type = 'withdrawal'")} AS withdrawal_revenue,
  {_type_sum("tx_type = 'transfer'")} AS transfer_revenue,
  {_type_sum("tx_type = 'refund'")} AS refund_revenue,
  {_type_sum("tx_type IS NULL OR tx_type NOT IN ('purchase', 'withdrawal', 'transfer', 'refund')")}
    AS other_revenue
FROM enriched GROUP BY segment"""

CLIENT_360_SQL = SILVER.rstrip() + """,
holdings AS (SELECT client_id, COUNT(*) AS n, SUM(CAST(balance AS DECIMAL(18,2))) AS bal
             FROM silver_accounts GROUP BY 1),
activity AS (SELECT client_id, COUNT(*) AS n, SUM(CAST(amount AS DECIMAL(18,2))) AS s,
                    MAX(ts) AS last_ts FROM enriched GROUP BY 1)
SELECT c.client_id, c.full_name, c.city, c.segment, COALESCE(h.n, 0) AS accounts,
       CAST(COALESCE(h.bal, 0) AS DOUBLE) AS total_balance, COALESCE(a.n, 0) AS completed_tx,
       CAST(COALESCE(a.s, 0) AS DOUBLE) AS revenue, a.last_ts AS last_tx_ts
FROM silver_clients c LEFT JOIN holdings h ON h.client_id = c.client_id
LEFT JOIN activity a ON a.client_id = c.client_id"""

INACTIVE_ACCOUNTS_SQL = with_ctes(silver_accounts_cte(), PARSED_MESSAGES_CTE, SILVER_TRANSACTIONS_CTE) + """
SELECT account_id, client_id, acc_type, balance, status FROM silver_accounts
WHERE account_id NOT IN (SELECT account_id FROM silver_transactions WHERE status = 'completed')"""

HOURLY_TX_PROFILE_SQL = SILVER_TX_ONLY + f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, status, COUNT(*) AS tx_count, {money('amount')} AS amount_sum
FROM silver_transactions WHERE ts IS NOT NULL GROUP BY 1, 2"""

STATUS_BY_DAY_SQL = SILVER_TX_ONLY + """
SELECT CAST(ts AS DATE) AS dt,
  COUNT(*) FILTER (WHERE status = 'completed') AS completed,
  COUNT(*) FILTER (WHERE status = 'pending') AS pending,
  COUNT(*) FILTER (WHERE status = 'failed') AS failed,
  COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'pending', 'failed')) AS other,
  COUNT(*) AS total
FROM silver_transactions GROUP BY 1"""

AMOUNT_OUTLIERS_PER_ACCOUNT_SQL = SILVER_TX_ONLY.rstrip() + """,
done AS (SELECT tx_id, account_id, amount, CAST(CAST(amount AS DECIMAL(18,2)) * 100 AS HUGEINT) AS c
         FROM silver_transactions WHERE status = 'completed'),
stats AS (SELECT account_id, COUNT(*) AS n, SUM(c) AS s, SUM(c * c) AS q FROM done
          GROUP BY 1 HAVING COUNT(*) >= 10)
SELECT d.tx_id, d.account_id, d.amount, CAST(s.s AS DOUBLE) / s.n / 100 AS account_mean,
       sqrt(CAST(s.n * s.q - s.s * s.s AS DOUBLE)) / s.n / 100 AS account_std
FROM done d JOIN stats s ON d.account_id = s.account_id
WHERE s.n * d.c - s.s > 0 AND (s.n * d.c - s.s) * (s.n * d.c - s.s) > 9 * (s.n * s.q - s.s * s.s)"""

TOP_MERCHANTS_PER_CITY_SQL = SILVER.rstrip() + f""",
per_city AS (SELECT city, trim(merchant, ' ') AS merchant, {money('amount')} AS revenue,
                    COUNT(*) AS tx_count FROM enriched GROUP BY 1, 2)
SELECT city, CAST(merchant_rank AS INTEGER) AS merchant_rank, merchant, revenue, tx_count FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY revenue DESC, merchant) AS merchant_rank
  FROM per_city) WHERE merchant_rank <= 3"""

TOP_ACCOUNTS_BY_ACTIVITY_SQL = SILVER_TX_ONLY + f"""
SELECT CAST(row_number() OVER (ORDER BY tx_count DESC, account_id) AS INTEGER) AS activity_rank,
       account_id, tx_count, revenue FROM (
  SELECT account_id, COUNT(*) AS tx_count, {money('amount')} AS revenue
  FROM silver_transactions WHERE status = 'completed' GROUP BY 1)
ORDER BY tx_count DESC, account_id LIMIT 20"""

SEGMENT_CITY_REVENUE_ROLLUP_SQL = SILVER + f"""
SELECT CASE GROUPING(segment, city) WHEN 0 THEN 'segment_city' WHEN 1 THEN 'segment' ELSE 'all' END
         AS level, segment, city, {money('amount')} AS total_revenue, COUNT(*) AS tx_count
FROM enriched GROUP BY ROLLUP (segment, city)"""

ORPHAN_TRANSACTIONS_SQL = SILVER + """
SELECT t.tx_id, t.account_id, CASE WHEN a.account_id IS NOT NULL THEN a.client_id END AS client_id,
       CASE WHEN a.account_id IS NULL THEN 'no_account' ELSE 'no_client' END AS reason
FROM silver_transactions t LEFT JOIN silver_accounts a ON t.account_id = a.account_id
LEFT JOIN silver_clients c ON a.client_id = c.client_id
WHERE a.account_id IS NULL OR c.client_id IS NULL"""

_REASON = """CASE WHEN NOT is_json THEN 'not_json' WHEN tx_id IS NULL THEN 'null_tx_id'
       WHEN account_id IS NULL THEN 'null_account_id'
       WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount' END"""

QUARANTINE_BAD_MESSAGES_SQL = with_ctes(PARSED_MESSAGES_CTE) + f"""
SELECT partition_no AS "partition", offset_no AS "offset", timezone('UTC', arrived) AS "timestamp",
       value, reason
FROM (SELECT *, {_REASON} AS reason FROM parsed_messages) WHERE reason IS NOT NULL"""

TX_QUALITY_REPORT_SQL = with_ctes(PARSED_MESSAGES_CTE).rstrip() + """,
t AS (SELECT * FROM typed_messages)
SELECT 'messages' AS check_name, COUNT(*) AS messages FROM t
UNION ALL SELECT 'not_json', COUNT(*) FILTER (WHERE NOT is_json) FROM t
UNION ALL SELECT 'null_tx_id', COUNT(*) FILTER (WHERE is_json AND tx_id IS NULL) FROM t
UNION ALL SELECT 'null_account_id', COUNT(*) FILTER (WHERE is_json AND account_id IS NULL) FROM t
UNION ALL SELECT 'bad_amount', COUNT(*) FILTER (WHERE is_json AND (amount IS NULL OR amount <= 0)) FROM t
UNION ALL SELECT 'bad_ts', COUNT(*) FILTER (WHERE ts IS NULL) FROM t
UNION ALL SELECT 'redelivered', COUNT(*) - COUNT(DISTINCT value) FROM t
UNION ALL SELECT 'updated_tx', COUNT(*) FROM (SELECT tx_id FROM t WHERE tx_id IS NOT NULL
          GROUP BY tx_id HAVING COUNT(DISTINCT value) >= 2)
UNION ALL SELECT 'late', COUNT(*) FILTER (WHERE ts IS NOT NULL
          AND arrived > timezone('UTC', ts) + INTERVAL 24 HOURS) FROM t"""


def _extract_checks(source: str, key: str, checks: dict[str, str]) -> str:
    parts = [f"SELECT '{source}' AS source, extract_date, 'rows' AS check_name, COUNT(*) AS rows "
             f"FROM {source} GROUP BY extract_date",
             f"SELECT '{source}', extract_date, 'exact_copies', SUM(n - 1) FROM "
             f"(SELECT *, COUNT(*) AS n FROM {source} GROUP BY ALL) GROUP BY extract_date",
             f"SELECT '{source}', d.extract_date, 'conflicting_keys', COUNT(k.{key}) FROM "
             f"(SELECT DISTINCT extract_date FROM {source}) d LEFT JOIN "
             f"(SELECT extract_date, {key} FROM (SELECT DISTINCT * FROM {source} WHERE {key} IS NOT NULL) "
             f"GROUP BY ALL HAVING COUNT(*) >= 2) k ON k.extract_date = d.extract_date "
             f"GROUP BY d.extract_date"]
    parts += [f"SELECT '{source}', extract_date, '{name}', COUNT(*) FILTER (WHERE {cond}) "
              f"FROM {source} GROUP BY extract_date" for name, cond in checks.items()]
    return "\nUNION ALL ".join(parts)


EXTRACT_QUALITY_REPORT_SQL = (
    _extract_checks("client_extract", "client_id", {
        "null_client_id": "client_id IS NULL",
        "blank_city": "city IS NULL OR trim(city, ' ') = ''",
        "bad_reg_date": "reg_date IS NULL OR NOT regexp_full_match(reg_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
                        " OR try_strptime(reg_date, '%Y-%m-%d') IS NULL"})
    + "\nUNION ALL " +
    _extract_checks("account_extract", "account_id", {
        "null_account_id": "account_id IS NULL",
        "null_client_id": "client_id IS NULL",
        "bad_balance": "balance IS NULL OR balance < 0"}))

CLIENT_EXTRACT_DIFF_SQL = with_ctes(silver_clients_cte("2026-12-10", "b"),
                                silver_clients_cte("2026-12-15", "a")) + """
SELECT client_id, change, city_before, city_after, segment_before, segment_after FROM (
  SELECT COALESCE(b.client_id, a.client_id) AS client_id,
    CASE WHEN b.client_id IS NULL THEN 'new' WHEN a.client_id IS NULL THEN 'gone'
         WHEN b.city IS DISTINCT FROM a.city OR b.segment IS DISTINCT FROM a.segment THEN 'changed'
         WHEN b.full_name IS DISTINCT FROM a.full_name THEN 'renamed' END AS change,
    b.city AS city_before, a.city AS city_after, b.segment AS segment_before, a.segment AS segment_after
  FROM b FULL OUTER JOIN a ON a.client_id = b.client_id) WHERE change IS NOT NULL"""

INJECT_DEFECTS_SQL = with_ctes(silver_accounts_cte()) + """
SELECT CASE WHEN account_id % 61 = 1 THEN NULL ELSE account_id END AS account_id,
       CASE WHEN account_id % 61 = 3 THEN NULL ELSE client_id END AS client_id, acc_type,
       CASE WHEN account_id % 61 = 2 THEN -balance ELSE balance END AS balance, open_date, status
FROM silver_accounts"""

REPLAY_DUPLICATES_SQL = with_ctes(silver_accounts_cte()) + """
SELECT * FROM silver_accounts UNION ALL SELECT * FROM silver_accounts WHERE account_id % 33 = 0"""

# ---------------------------------------------------------------- client history
_OPEN_END = "DATE '5999-12-31'"
_HASH = "md5(concat_ws('||', city, segment))"


def _snapshot_cte(day: str, name: str) -> str:
    return (silver_clients_cte(day, f"{name}_c") + f""",
{name} AS (SELECT client_id, full_name, city, segment, {_HASH} AS hash_diff FROM {name}_c)""")


def _init_cte(name: str = "h0") -> str:
    return (_snapshot_cte("2026-12-01", "s0") + f""",
{name} AS (SELECT client_id, full_name, city, segment, reg_date AS valid_from,
                  {_HASH} AS hash_diff, {_OPEN_END} AS valid_to, TRUE AS is_current
           FROM s0_c)""")


def _closed_cte(history: str, snap: str, day: str, name: str) -> str:
    return f"""{name} AS (
  SELECT h.client_id, h.full_name, h.city, h.segment, h.valid_from, h.hash_diff,
    CASE WHEN h.is_current AND s.client_id IS NOT NULL AND h.hash_diff <> s.hash_diff
         THEN DATE '{day}' ELSE h.valid_to END AS valid_to,
    CASE WHEN h.is_current AND s.client_id IS NOT NULL AND h.hash_diff <> s.hash_diff
         THEN FALSE ELSE h.is_current END AS is_current
  FROM {history} h LEFT JOIN {snap} s ON h.client_id = s.client_id)"""


def _opened_cte(closed: str, snap: str, day: str, name: str) -> str:
    return f"""{name} AS (
  SELECT s.client_id, s.full_name, s.city, s.segment, DATE '{day}' AS valid_from, s.hash_diff,
         {_OPEN_END} AS valid_to, TRUE AS is_current
  FROM {snap} s WHERE s.client_id IN (
    SELECT client_id FROM {closed} GROUP BY client_id
    HAVING COUNT(*) FILTER (WHERE valid_to = DATE '{day}' AND NOT is_current) > 0
       AND COUNT(*) FILTER (WHERE is_current) = 0))"""


def _inserted_cte(history: str, snap: str, day: str, name: str) -> str:
    return f"""{name} AS (
  SELECT s.client_id, s.full_name, s.city, s.segment, DATE '{day}' AS valid_from, s.hash_diff,
         {_OPEN_END} AS valid_to, TRUE AS is_current
  FROM {snap} s WHERE s.client_id NOT IN (SELECT client_id FROM {history}))"""


def _apply_ctes(history: str, snap: str, day: str, name: str, inserts: bool) -> str:
    parts = [_closed_cte(history, snap, day, f"{name}_closed"),
             _opened_cte(f"{name}_closed", snap, day, f"{name}_opened")]
    union = f"SELECT * FROM {name}_closed UNION ALL SELECT * FROM {name}_opened"
    if inserts:
        parts.append(_inserted_cte(history, snap, day, f"{name}_inserted"))
        union += f" UNION ALL SELECT * FROM {name}_inserted"
    parts.append(f"{name} AS ({union})")
    return ",\n".join(parts)


_SCD2_COLS = "client_id, full_name, city, segment, valid_from, hash_diff, valid_to, is_current"

SCD2_HASH_DIFF_SQL = (with_ctes(silver_clients_cte())
                      + f"SELECT client_id, {_HASH} AS hash_diff FROM silver_clients")
SCD2_INIT_SQL = with_ctes(_init_cte()) + f"SELECT {_SCD2_COLS} FROM h0"
SCD2_CHANGE_SNAPSHOT_SQL = with_ctes(_init_cte()).rstrip() + """,
changed AS (SELECT client_id, full_name,
                   CASE WHEN client_id <= 500 THEN 'Сочи' ELSE city END AS city,
                   CASE WHEN client_id <= 500 THEN 'private' ELSE segment END AS segment
            FROM h0 WHERE is_current)
SELECT client_id, full_name, city, segment, md5(concat_ws('||', city, segment)) AS hash_diff
FROM changed"""
SCD2_CLOSE_SQL = (with_ctes(_init_cte(), _snapshot_cte("2026-12-05", "s1"),
                        _closed_cte("h0", "s1", "2026-12-05", "h1")) + f"SELECT {_SCD2_COLS} FROM h1")
SCD2_OPEN_SQL = (with_ctes(_init_cte(), _snapshot_cte("2026-12-05", "s1"),
                       _closed_cte("h0", "s1", "2026-12-05", "h1"),
                       _opened_cte("h1", "s1", "2026-12-05", "o1")) + f"SELECT {_SCD2_COLS} FROM o1")
SCD2_APPLY_SQL = (with_ctes(_init_cte(), _snapshot_cte("2026-12-05", "s1"),
                        _apply_ctes("h0", "s1", "2026-12-05", "h1", False))
                  + f"SELECT {_SCD2_COLS} FROM h1")
SCD2_APPLY_WITH_INSERTS_SQL = (with_ctes(_init_cte(), _snapshot_cte("2026-12-05", "s1"),
                                     _apply_ctes("h0", "s1", "2026-12-05", "h1", True))
                               + f"SELECT {_SCD2_COLS} FROM h1")

REPLAYED_HISTORY_CTES = [
    _init_cte(),
    _snapshot_cte("2026-12-05", "s1"), _apply_ctes("h0", "s1", "2026-12-05", "h1", True),
    _snapshot_cte("2026-12-10", "s2"), _apply_ctes("h1", "s2", "2026-12-10", "h2", True),
    _snapshot_cte("2026-12-15", "s3"), _apply_ctes("h2", "s3", "2026-12-15", "h3", True),
    f"history AS (SELECT {_SCD2_COLS} FROM h3)",
]
_REPLAYED = with_ctes(*REPLAYED_HISTORY_CTES)

SCD2_REPLAY_EXTRACTS_SQL = _REPLAYED + "SELECT * FROM history"
SCD2_CURRENT_SQL = _REPLAYED + "SELECT * FROM history WHERE is_current"
SCD2_CLIENT_HISTORY_SQL = _REPLAYED + """
SELECT client_id, city, segment, valid_from, valid_to, is_current FROM history WHERE client_id = 1
ORDER BY valid_from NULLS FIRST, valid_to NULLS FIRST"""
SCD2_SUMMARY_SQL = _REPLAYED + """
SELECT COUNT(*) AS total_versions, COUNT(*) FILTER (WHERE is_current) AS current_versions,
       COUNT(*) FILTER (WHERE NOT is_current) AS closed_versions FROM history"""
SCD2_AS_OF_LOOKUP_SQL = _REPLAYED + """
SELECT client_id, full_name, city, segment, valid_from, valid_to FROM history
WHERE (valid_from IS NULL OR valid_from <= DATE '2026-12-07') AND DATE '2026-12-07' < valid_to"""
SCD2_INTEGRITY_CHECK_SQL = _REPLAYED + f"""
SELECT DISTINCT client_id, violation FROM (
  SELECT client_id, 'current_count' AS violation FROM history GROUP BY client_id
    HAVING COUNT(*) FILTER (WHERE is_current) <> 1
  UNION ALL SELECT client_id, 'flag' FROM history
    WHERE (is_current AND valid_to <> {_OPEN_END}) OR (NOT is_current AND valid_to = {_OPEN_END})
  UNION ALL SELECT client_id, 'gap' FROM (
    SELECT client_id, valid_to, lead(valid_from) OVER w AS next_from, lead(1) OVER w AS has_next
    FROM history WINDOW w AS (PARTITION BY client_id ORDER BY valid_to, valid_from))
    WHERE has_next IS NOT NULL AND valid_to IS DISTINCT FROM next_from
  UNION ALL SELECT client_id, 'overlap' FROM history GROUP BY client_id, valid_to HAVING COUNT(*) > 1)"""
SCD2_SEGMENT_TRANSITIONS_SQL = _REPLAYED + """
SELECT from_segment, segment AS to_segment, COUNT(*) AS transitions FROM (
  SELECT segment, lag(segment) OVER w AS from_segment, lag(1) OVER w AS has_prev FROM history
  WINDOW w AS (PARTITION BY client_id ORDER BY valid_to, valid_from))
WHERE has_prev IS NOT NULL AND from_segment IS DISTINCT FROM segment GROUP BY 1, 2"""

REVENUE_BY_SEGMENT_POINT_IN_TIME_SQL = with_ctes(
    silver_accounts_cte(), PARSED_MESSAGES_CTE, SILVER_TRANSACTIONS_CTE,
    *REPLAYED_HISTORY_CTES) + f"""
SELECT h.segment, {money('t.amount')} AS total_revenue, COUNT(*) AS tx_count,
       {money_mean('t.amount')} AS avg_amount
FROM silver_transactions t JOIN silver_accounts a ON t.account_id = a.account_id
LEFT JOIN history h ON h.client_id = a.client_id AND t.ts IS NOT NULL
  AND (h.valid_from IS NULL OR h.valid_from <= CAST(t.ts AS DATE)) AND CAST(t.ts AS DATE) < h.valid_to
WHERE t.status = 'completed'
GROUP BY h.segment ORDER BY total_revenue DESC"""

# ---------------------------------------------------------------- landing, streams, serving
INGEST_CLIENT_EXTRACT_SQL = """
SELECT extract_date, client_id, full_name, city, segment, reg_date FROM client_extract"""
INGEST_ACCOUNT_EXTRACT_SQL = """
SELECT extract_date, account_id, client_id, acc_type, balance, open_date, status FROM account_extract"""
EXPORT_EXTRACT_CSV_SQL = INGEST_CLIENT_EXTRACT_SQL

INGEST_TX_STREAM_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
SELECT tx_id, account_id, amount, tx_type, merchant, status, ts_text AS ts FROM parsed_messages"""

TX_SILVER_INCREMENTAL_MERGE_SQL = CLEAN_TRANSACTIONS_SQL

STREAM_DEDUPE_MESSAGES_SQL = """
SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value FROM tx_messages
QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") = 1"""

STREAM_HOURLY_MERCHANT_COUNTS_SQL = with_ctes(PARSED_MESSAGES_CTE) + f"""
SELECT window_start, merchant, COUNT(*) AS tx_count, {money('amount')} AS amount_sum FROM (
  SELECT DISTINCT ON (window_start, merchant, tx_id) window_start, merchant, tx_id, amount FROM (
    SELECT date_trunc('hour', ts) AS window_start, trim(merchant, ' ') AS merchant, tx_id, amount
    FROM typed_messages
    WHERE tx_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0 AND ts IS NOT NULL))
GROUP BY 1, 2"""

STREAM_LATE_ARRIVAL_MONITOR_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
SELECT date_trunc('hour', timezone('UTC', arrived)) AS arrival_hour, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE ts IS NOT NULL AND arrived > timezone('UTC', ts) + INTERVAL 24 HOURS)
         AS late_messages,
       MAX(CASE WHEN ts IS NOT NULL THEN (epoch_us(arrived) - epoch_us(ts)) / 1000000.0 END)
         AS max_lag_seconds
FROM typed_messages GROUP BY 1"""

STREAM_DAILY_COMPLETED_TOTALS_SQL = SILVER_TX_ONLY + f"""
SELECT CAST(ts AS DATE) AS dt, COUNT(*) AS tx_count, {money('amount')} AS revenue
FROM silver_transactions WHERE status = 'completed' GROUP BY 1"""

STREAM_ACCOUNT_SPEND_ALERTS_SQL = SILVER_TX_ONLY + f"""
SELECT account_id, CAST(ts AS DATE) AS dt, {money('amount')} AS total, COUNT(*) AS tx_count
FROM silver_transactions WHERE status = 'completed' AND ts IS NOT NULL GROUP BY 1, 2
HAVING SUM(CAST(amount AS DECIMAL(18,2))) > 50000"""

ACCOUNTS_UPSERT_FROM_EXTRACTS_SQL = """
WITH cleaned AS (
  SELECT account_id, client_id, acc_type, balance, open_date, status, extract_date
  FROM account_extract WHERE account_id IS NOT NULL AND client_id IS NOT NULL AND balance >= 0
  QUALIFY row_number() OVER (PARTITION BY extract_date, account_id ORDER BY client_id NULLS FIRST,
          acc_type NULLS FIRST, balance NULLS FIRST, open_date NULLS FIRST, status NULLS FIRST) = 1)
SELECT account_id, client_id, acc_type, balance, open_date, status, extract_date AS last_extract_date
FROM cleaned QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY extract_date DESC) = 1"""

SILVER_TIME_TRAVEL_SQL = with_ctes(silver_clients_cte("2026-12-01")) + "SELECT * FROM silver_clients"

GOLD_MARTS_BUILD_SQL = SILVER.rstrip() + ",\n" + CLIENT_REVENUE_CTE + """
SELECT 'daily_transactions' AS mart, COUNT(DISTINCT CAST(ts AS DATE))
       + MAX(CASE WHEN ts IS NULL THEN 1 ELSE 0 END) AS rows FROM enriched
UNION ALL SELECT 'revenue_by_segment', COUNT(DISTINCT segment)
       + MAX(CASE WHEN segment IS NULL THEN 1 ELSE 0 END) FROM enriched
UNION ALL SELECT 'top_clients', COUNT(*) FROM (
  SELECT row_number() OVER (PARTITION BY city ORDER BY revenue DESC, client_id) AS r
  FROM client_revenue) WHERE r <= 5"""

PUBLISH_MART_SQL = SILVER.rstrip() + ",\n" + CLIENT_REVENUE_CTE + """
SELECT city, CAST(rank_in_city AS INTEGER) AS rank_in_city, client_id, full_name, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY revenue DESC, client_id) AS rank_in_city
  FROM client_revenue) WHERE rank_in_city <= 5"""

SERVING_REPORT_SQL = REVENUE_BY_SEGMENT_SQL

MERCHANT_STATUS_MIX_SQL = SILVER_TX_ONLY + """
SELECT trim(merchant, ' ') AS merchant,
  COUNT(*) FILTER (WHERE status = 'completed') AS completed,
  COUNT(*) FILTER (WHERE status = 'pending') AS pending,
  COUNT(*) FILTER (WHERE status = 'failed') AS failed,
  COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'pending', 'failed')) AS other,
  COUNT(*) AS total,
  COUNT(*) FILTER (WHERE status = 'failed') / COUNT(*) AS failed_share
FROM silver_transactions GROUP BY 1"""

ACCOUNT_EXTRACT_DIFF_SQL = with_ctes(silver_accounts_cte("2026-12-10", "b"),
                                     silver_accounts_cte("2026-12-15", "a")) + """
SELECT account_id, change, balance_before, balance_after, status_before, status_after FROM (
  SELECT COALESCE(b.account_id, a.account_id) AS account_id,
    CASE WHEN b.account_id IS NULL THEN 'new' WHEN a.account_id IS NULL THEN 'gone'
         WHEN b.client_id IS DISTINCT FROM a.client_id OR b.acc_type IS DISTINCT FROM a.acc_type
           OR b.balance IS DISTINCT FROM a.balance OR b.open_date IS DISTINCT FROM a.open_date
           OR b.status IS DISTINCT FROM a.status THEN 'changed' END AS change,
    b.balance AS balance_before, a.balance AS balance_after,
    b.status AS status_before, a.status AS status_after
  FROM b FULL OUTER JOIN a ON a.account_id = b.account_id) WHERE change IS NOT NULL"""

PARTITION_LAG_REPORT_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
SELECT partition_no AS "partition", COUNT(*) AS messages,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share,
       COUNT(*) FILTER (WHERE ts IS NOT NULL AND arrived > timezone('UTC', ts) + INTERVAL 24 HOURS)
         AS late_messages,
       MAX(CASE WHEN ts IS NOT NULL THEN (epoch_us(arrived) - epoch_us(ts)) / 1000000.0 END)
         AS max_lag_seconds,
       MAX(offset_no) AS last_offset
FROM typed_messages GROUP BY partition_no"""

# ---------------------------------------------------------------- oversight
CLIENT_CHURN_REPORT_SQL = """
WITH dates AS (
  SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_extract_date
  FROM (SELECT DISTINCT extract_date FROM client_extract WHERE extract_date IS NOT NULL)),
clients AS (
  SELECT extract_date, client_id, trim(city, ' ') AS city, segment FROM client_extract
  WHERE client_id IS NOT NULL AND extract_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY extract_date, client_id ORDER BY full_name NULLS FIRST,
          trim(city, ' ') NULLS FIRST, segment NULLS FIRST) = 1),
fates AS (
  SELECT c.extract_date, d.next_extract_date, c.segment, c.city,
    NOT EXISTS (SELECT 1 FROM clients n WHERE n.client_id = c.client_id
                AND n.extract_date = d.next_extract_date) AS gone,
    EXISTS (SELECT 1 FROM clients n WHERE n.client_id = c.client_id
            AND n.extract_date > d.next_extract_date) AS later
  FROM clients c JOIN dates d ON d.extract_date = c.extract_date WHERE d.next_extract_date IS NOT NULL)
SELECT extract_date, next_extract_date, segment, city, COUNT(*) AS clients,
       COUNT(*) FILTER (WHERE gone) AS gone, COUNT(*) FILTER (WHERE gone AND later) AS returned
FROM fates GROUP BY ALL"""

BLOCKED_ACCOUNT_ACTIVITY_SQL = SILVER_TX_ONLY.rstrip() + f""",
accounts AS (
  SELECT extract_date, account_id, client_id, status FROM account_extract
  WHERE account_id IS NOT NULL AND client_id IS NOT NULL AND balance >= 0 AND extract_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY extract_date, account_id ORDER BY client_id NULLS FIRST,
          acc_type NULLS FIRST, balance NULLS FIRST, open_date NULLS FIRST, status NULLS FIRST) = 1),
placed AS (
  SELECT t.account_id, t.amount, t.ts, a.client_id, a.status
  FROM silver_transactions t ASOF JOIN accounts a
    ON t.account_id = a.account_id AND CAST(t.ts AS DATE) >= a.extract_date
  WHERE t.status = 'completed' AND t.ts IS NOT NULL)
SELECT account_id, arg_max(client_id, ts) AS client_id, COUNT(*) AS tx_count,
       {money('amount')} AS total_amount, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM placed WHERE status = 'blocked' GROUP BY account_id"""

DAILY_REVENUE_AS_KNOWN_SQL = with_ctes(PARSED_MESSAGES_CTE).rstrip() + f""",
arrivals AS (SELECT DISTINCT CAST(timezone('UTC', arrived) AS DATE) AS known_on FROM typed_messages),
latest AS (
  SELECT k.known_on, m.tx_id, m.status, m.amount, m.ts FROM arrivals k
  JOIN typed_messages m ON CAST(timezone('UTC', m.arrived) AS DATE) <= k.known_on
  WHERE m.tx_id IS NOT NULL AND m.account_id IS NOT NULL AND m.amount > 0
  QUALIFY row_number() OVER (PARTITION BY k.known_on, m.tx_id
          ORDER BY m.arrived DESC, m.partition_no DESC, m.offset_no DESC) = 1)
SELECT CAST(ts AS DATE) AS dt, known_on, COUNT(*) AS tx_count, {money('amount')} AS revenue
FROM latest WHERE status = 'completed' AND ts IS NOT NULL GROUP BY 1, 2"""

PENDING_SETTLEMENT_REPORT_SQL = with_ctes(PARSED_MESSAGES_CTE).rstrip() + f""",
valid AS (
  SELECT tx_id, status, amount, arrived, row_number() OVER (ORDER BY arrived, partition_no, offset_no) AS place
  FROM typed_messages WHERE tx_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0),
starts AS (SELECT * FROM valid WHERE status = 'pending'
           QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY place) = 1),
waits AS (
  SELECT s.amount, s.arrived AS since, e.arrived AS until, COALESCE(e.status, 'open') AS outcome
  FROM starts s LEFT JOIN valid e
    ON e.tx_id = s.tx_id AND e.place > s.place AND e.status IN ('completed', 'failed')
  QUALIFY row_number() OVER (PARTITION BY s.tx_id ORDER BY e.place) = 1)
SELECT CAST(timezone('UTC', since) AS DATE) AS pending_date, outcome, COUNT(*) AS tx_count,
       {money('amount')} AS amount_sum, AVG(epoch_us(until) - epoch_us(since)) / 1000000 AS avg_wait_seconds,
       MAX(epoch_us(until) - epoch_us(since)) / 1000000 AS max_wait_seconds
FROM waits GROUP BY 1, 2"""

TOPIC_SCHEMA_DRIFT_SQL = with_ctes(PARSED_MESSAGES_CTE).rstrip() + """,
numbered AS (SELECT row_number() OVER () AS message_no, arrived, j FROM json_messages WHERE j IS NOT NULL),
fields AS (
  SELECT DISTINCT message_no, timezone('UTC', arrived) AS arrived, e.key AS field,
    CASE WHEN e.type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
         WHEN e.type = 'VARCHAR' THEN 'string' ELSE lower(e.type) END AS json_type
  FROM numbered, json_each(numbered.j) e)
SELECT field, json_type, COUNT(*) AS messages, MIN(arrived) AS first_seen, MAX(arrived) AS last_seen,
  (field IN ('tx_id', 'account_id', 'amount') AND json_type IN ('number', 'null'))
  OR (field IN ('tx_type', 'merchant', 'status', 'ts') AND json_type IN ('string', 'null')) AS expected
FROM fields GROUP BY field, json_type"""

SCD2_LATE_EXTRACT_SQL = with_ctes(
    *REPLAYED_HISTORY_CTES,
    _apply_ctes("h0", "s2", "2026-12-10", "e2", True), _apply_ctes("e2", "s3", "2026-12-15", "e3", True),
    f"without_late AS (SELECT {_SCD2_COLS} FROM e3)") + """
SELECT 'added' AS action, * FROM (SELECT * FROM history EXCEPT ALL SELECT * FROM without_late)
UNION ALL SELECT 'removed', * FROM (SELECT * FROM without_late EXCEPT ALL SELECT * FROM history)"""

CLIENT_FEATURE_SNAPSHOTS_SQL = with_ctes(PARSED_MESSAGES_CTE).rstrip() + """,
dates AS (SELECT DISTINCT extract_date AS d FROM client_extract WHERE extract_date IS NOT NULL),
clients AS (
  SELECT extract_date AS d, client_id, trim(city, ' ') AS city, segment FROM client_extract
  WHERE client_id IS NOT NULL AND extract_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY extract_date, client_id ORDER BY full_name NULLS FIRST,
          trim(city, ' ') NULLS FIRST, segment NULLS FIRST) = 1),
accounts AS (
  SELECT extract_date AS d, account_id, client_id, balance FROM account_extract
  WHERE account_id IS NOT NULL AND client_id IS NOT NULL AND balance >= 0
  QUALIFY row_number() OVER (PARTITION BY extract_date, account_id ORDER BY client_id NULLS FIRST,
          acc_type NULLS FIRST, balance NULLS FIRST, open_date NULLS FIRST, status NULLS FIRST) = 1),
known AS (
  SELECT d, tx_id, account_id, amount, status, ts FROM typed_messages JOIN dates ON arrived < d + INTERVAL 1 DAY
  WHERE tx_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0
  QUALIFY row_number() OVER (PARTITION BY d, tx_id ORDER BY arrived DESC, partition_no DESC, offset_no DESC) = 1),
held AS (
  SELECT d, client_id, COUNT(*) AS n, SUM(CAST(balance AS DECIMAL(18,2))) AS balance FROM accounts GROUP BY ALL),
active AS (
  SELECT a.d, a.client_id, COUNT(*) FILTER (WHERE status = 'completed') AS completed_tx,
         COUNT(*) FILTER (WHERE status = 'failed') AS failed_tx,
         SUM(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE status = 'completed') AS amount
  FROM accounts a JOIN known k ON a.d = k.d AND a.account_id = k.account_id
  WHERE CAST(k.ts AS DATE) BETWEEN a.d - 6 AND a.d GROUP BY ALL)
SELECT c.d AS extract_date, c.client_id, c.city, c.segment, COALESCE(h.n, 0) AS accounts,
       CAST(COALESCE(h.balance, 0) AS DOUBLE) AS total_balance, COALESCE(completed_tx, 0) AS completed_tx,
       COALESCE(failed_tx, 0) AS failed_tx, CAST(COALESCE(amount, 0) AS DOUBLE) AS completed_amount,
       CASE WHEN c.d < (SELECT MAX(d) FROM dates) THEN NOT EXISTS (
         SELECT 1 FROM clients n WHERE n.client_id = c.client_id
         AND n.d = (SELECT MIN(d) FROM dates WHERE dates.d > c.d)) END AS left_next
FROM clients c LEFT JOIN held h ON c.d = h.d AND c.client_id = h.client_id
LEFT JOIN active a ON c.d = a.d AND c.client_id = a.client_id"""

REPLAY_REPAIRED_MESSAGES_SQL = with_ctes(PARSED_MESSAGES_CTE, SILVER_TRANSACTIONS_CTE).rstrip() + """,
texts AS (
  SELECT t.*, CASE WHEN json_type(j, '$.tx_id') = 'VARCHAR' THEN json_extract_string(j, '$.tx_id') END AS id_text,
         CASE WHEN json_type(j, '$.amount') = 'VARCHAR' THEN json_extract_string(j, '$.amount') END AS amount_text
  FROM typed_messages t JOIN json_messages m USING (partition_no, offset_no, arrived, value)),
repaired AS (
  SELECT COALESCE(tx_id, CASE WHEN regexp_full_match(id_text, 'x?[0-9]+')
                              THEN TRY_CAST(ltrim(id_text, 'x') AS BIGINT) END) AS tx_id, account_id,
         COALESCE(amount, CASE WHEN regexp_full_match(amount_text, '[0-9]+([.,][0-9]{1,2})?')
                               THEN TRY_CAST(replace(amount_text, ',', '.') AS DOUBLE) END) AS amount,
         tx_type, merchant, status, ts, arrived, partition_no, offset_no FROM texts),
replayed AS (
  SELECT tx_id, account_id, amount, tx_type, merchant, status, ts FROM repaired
  WHERE tx_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY arrived DESC, partition_no DESC, offset_no DESC) = 1)
SELECT *, CASE WHEN tx_id IN (SELECT tx_id FROM silver_transactions) THEN 'changed' ELSE 'new' END AS change
FROM (SELECT * FROM replayed EXCEPT SELECT * FROM silver_transactions)"""

# The shared copies joined over the original ids; keys depend on a secret and are left out.
SHARED_TRANSACTIONS_SQL = SILVER + """
SELECT tx_id, amount, tx_type, merchant, t.status, ts, city, segment, t.account_id, a.client_id
FROM silver_transactions t LEFT JOIN silver_accounts a USING (account_id)
LEFT JOIN silver_clients c ON a.client_id = c.client_id"""
