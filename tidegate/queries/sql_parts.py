"""DuckDB SQL fragments shared across queries."""


def floor_to(time_expr: str, size: int) -> str:
    """Return SQL that rounds ``time_expr`` down to a multiple of ``size``."""
    return f"({time_expr} - (({time_expr} % {size}) + {size}) % {size})"


def _json_type_check_sql(field: str, *json_types: str) -> str:
    allowed_types = ", ".join(f"'{json_type}'" for json_type in ("NULL", *json_types))
    return f"coalesce(json_type(doc, '$.{field}'), 'NULL') IN ({allowed_types})"


_WELL_FORMED = " AND ".join(
    [
        "coalesce(json_type(doc) = 'OBJECT', false)",
        *[
            _json_type_check_sql(name, "BIGINT", "UBIGINT")
            for name in ("userId", "itemId", "ts")
        ],
        *[
            _json_type_check_sql(name, "VARCHAR")
            for name in ("category", "clientIp", "action")
        ],
    ]
)

# ``messages``: the log with its decoded fields, which are null unless ``well_formed``.
MESSAGES_CTE = f"""
texts AS MATERIALIZED (SELECT *, try(decode(payload)) AS body FROM behavior_log),
docs AS MATERIALIZED (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM texts),
checked AS MATERIALIZED (SELECT *, CASE WHEN {_WELL_FORMED} THEN doc END AS event FROM docs),
messages AS MATERIALIZED (
    SELECT topic, partition_id, msg_offset, payload, event IS NOT NULL AS well_formed,
           epoch_us(logged_at) AS logged_us,
           {floor_to("epoch_us(logged_at)", 1000)} // 1000 AS logged_ms,
           (event ->> '$.userId')::BIGINT AS user_id, (event ->> '$.itemId')::BIGINT AS item_id,
           event ->> '$.category' AS category, event ->> '$.clientIp' AS client_ip,
           event ->> '$.action' AS action_name, (event ->> '$.ts')::BIGINT AS event_ms
    FROM checked)"""

# ``both_feeds``: the union of the two feeds, with each row tagged by ``side``.
BOTH_FEEDS_CTE = """
both_feeds AS (
    SELECT 'left' AS side, * FROM left_feed UNION ALL SELECT 'right' AS side, * FROM right_feed)"""


def numbered_feed(table: str) -> str:
    """Return a subquery that adds a per-key row number ``n`` and ``running`` total to a feed.

    Rows with a null key or amount are excluded.
    """
    return f"""(
    SELECT *, row_number() OVER by_key AS n, (sum(amount) OVER by_key)::BIGINT AS running
    FROM {table} WHERE feed_key IS NOT NULL AND amount IS NOT NULL
    WINDOW by_key AS (PARTITION BY feed_key ORDER BY seq))"""
