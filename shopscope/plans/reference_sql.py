"""Reference SQL (DuckDB dialect) for the report jobs at their default parameters.

Each constant states, independently of the Spark code, what one job returns when the
raw tables are registered as views under their own names and the report time is the
default (as of 2024-12-31 23:59:59 UTC, 30-day range, previous 30 days for comparison).
Tests run both and compare. Timestamps with a zone are read as UTC wall-clock times.
"""

from __future__ import annotations

CURRENT_START = "TIMESTAMP '2024-12-02 00:00:00'"
CURRENT_END = "TIMESTAMP '2024-12-31 23:59:59'"
PREVIOUS_START = "TIMESTAMP '2024-11-02 00:00:00'"
PREVIOUS_END = "TIMESTAMP '2024-12-01 23:59:59'"

# Canonical orders from the typed layout: newest version per id, billing address with
# the largest id, greatest payment meta values.
ORDERS_CTE = r"""
typed_newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, type, status, parent_order_id, timezone('UTC', date_created_gmt) AS created_at,
           total_amount, customer_id, billing_email,
           row_number() OVER (PARTITION BY id ORDER BY
             date_updated_gmt DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
             type DESC NULLS LAST, parent_order_id DESC NULLS LAST, date_created_gmt DESC NULLS LAST,
             customer_id DESC NULLS LAST, billing_email DESC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1
),
billing AS (
  SELECT order_id, country, state FROM (
    SELECT order_id, country, state, row_number() OVER (PARTITION BY order_id ORDER BY id DESC) AS rn
    FROM order_addresses WHERE address_type = 'billing') WHERE rn = 1
),
pay AS (
  SELECT order_id,
         max(meta_value) FILTER (WHERE meta_key = '_payment_method') AS payment_method,
         max(meta_value) FILTER (WHERE meta_key = '_payment_method_title') AS payment_title
  FROM order_meta WHERE meta_key IN ('_payment_method', '_payment_method_title') GROUP BY order_id
),
orders AS (
  SELECT o.id AS order_id, o.type, o.status, o.parent_order_id, o.created_at,
         CAST(o.total_amount AS DECIMAL(26,8)) AS total, coalesce(o.customer_id, 0) AS customer_id,
         lower(regexp_replace(o.billing_email, '^\s+|\s+$', '', 'g')) AS email,
         b.country, b.state, p.payment_method, p.payment_title,
         b.order_id IS NOT NULL AS has_billing_address
  FROM typed_newest o LEFT JOIN billing b ON b.order_id = o.id LEFT JOIN pay p ON p.order_id = o.id
)"""

FACTS_CTE = ORDERS_CTE + r""",
refunds AS (
  SELECT parent_order_id AS order_id, coalesce(sum(abs(total)), 0) AS refund
  FROM orders WHERE type = 'shop_order_refund' GROUP BY parent_order_id
),
facts AS (
  SELECT o.order_id, o.status, o.created_at, o.total, o.customer_id, o.email, o.country, o.state,
         o.payment_method, o.payment_title, o.has_billing_address,
         CASE WHEN o.customer_id > 0 THEN CAST(o.customer_id AS VARCHAR) ELSE o.email END AS customer_key,
         CAST(coalesce(r.refund, 0) AS DECIMAL(38,8)) AS refund,
         r.order_id IS NOT NULL AS has_refund,
         CAST(o.total - coalesce(r.refund, 0) AS DECIMAL(38,8)) AS net
  FROM orders o LEFT JOIN refunds r USING (order_id)
  WHERE o.type = 'shop_order' AND o.status IN ('wc-completed', 'wc-processing', 'wc-on-hold', 'wc-refunded')
),
lifetime AS (
  SELECT customer_key, min(created_at) AS first_order_at, max(created_at) AS last_order_at,
         count(*) AS orders, CAST(coalesce(sum(net), 0) AS DECIMAL(38,8)) AS net_spend
  FROM facts GROUP BY customer_key
),
periods AS (
  SELECT * FROM (VALUES ('current', """ + CURRENT_START + ", " + CURRENT_END + """),
                        ('previous', """ + PREVIOUS_START + ", " + PREVIOUS_END + """)) AS t(period, p_start, p_end)
)"""

# Percentage with one decimal, half away from zero, on integers.
def _pct_counts(part: str, whole: str) -> str:
    return (
        f"CASE WHEN ({whole}) > 0 THEN CAST(sign({part}) * ((2000 * abs({part}) + ({whole})) // (2 * ({whole}))) "
        f"AS DOUBLE) / 10 ELSE 0.0 END"
    )


def _pct_money(part: str, whole: str) -> str:
    return f"CASE WHEN ({whole}) > 0 THEN CAST(round(CAST({part} AS DECIMAL(38,8)) * 100 / ({whole}), 1) AS DOUBLE) ELSE 0.0 END"


ORDERS_TYPED_INGEST_SQL = "WITH " + ORDERS_CTE + "\nSELECT * FROM orders"

ORDER_FACTS_SQL = "WITH " + FACTS_CTE + "\nSELECT * FROM facts"

CUSTOMER_LIFETIME_SQL = "WITH " + FACTS_CTE + "\nSELECT * FROM lifetime"

SALES_KPIS_SQL = "WITH " + FACTS_CTE + """
SELECT p.period,
       CAST(greatest(coalesce(sum(f.total), 0) - coalesce(sum(f.refund), 0), 0) AS DECIMAL(38,8)) AS sales,
       count(f.order_id) AS orders,
       CASE WHEN count(f.order_id) > 0
            THEN CAST(greatest(coalesce(sum(f.total), 0) - coalesce(sum(f.refund), 0), 0) AS DOUBLE) / count(f.order_id)
            ELSE 0.0 END AS aov
FROM periods p LEFT JOIN facts f ON f.created_at BETWEEN p.p_start AND p.p_end
GROUP BY p.period"""

NEW_CUSTOMERS_SQL = "WITH " + FACTS_CTE + """
SELECT p.period, count(l.customer_key) AS new_customers
FROM periods p LEFT JOIN lifetime l ON l.first_order_at BETWEEN p.p_start AND p.p_end AND l.customer_key IS NOT NULL
GROUP BY p.period"""

VISITS_CTE = """
visits AS (SELECT ID AS visit_id, last_visit - INTERVAL 3 HOUR AS last_visit, hits FROM visitor_stats)"""

TRAFFIC_KPIS_SQL = "WITH " + FACTS_CTE + "," + VISITS_CTE + """
SELECT p.period, count(v.visit_id) AS sessions,
       CASE WHEN count(v.visit_id) > 0 THEN 100.0::DOUBLE * count_if(v.hits <= 1) / count(v.visit_id) ELSE 0.0 END
         AS bounce_rate,
       CASE WHEN count(v.hits) > 0
            THEN CAST(sign(sum(v.hits)) * ((2 * abs(sum(v.hits) * 45) + count(v.hits)) // (2 * count(v.hits))) AS BIGINT)
            ELSE 0 END AS avg_duration
FROM periods p LEFT JOIN visits v ON v.last_visit BETWEEN p.p_start AND p.p_end
GROUP BY p.period"""

SALES_TIMELINE_SQL = "WITH " + FACTS_CTE + """
SELECT CAST(created_at AS DATE) AS day,
       CAST(greatest(coalesce(sum(total), 0) - sum(refund), 0) AS DECIMAL(38,8)) AS sales,
       count(*) AS orders
FROM facts WHERE created_at BETWEEN """ + CURRENT_START + " AND " + CURRENT_END + """
GROUP BY 1 ORDER BY 1"""

DAILY_TRAFFIC_SQL = "WITH " + VISITS_CTE + """
SELECT CAST(last_visit AS DATE) AS day, count(*) AS sessions, count_if(hits <= 1) AS bounced
FROM visits WHERE last_visit BETWEEN """ + CURRENT_START + " AND " + CURRENT_END + """
GROUP BY 1 ORDER BY 1"""

ORDER_HEATMAP_SQL = "WITH " + FACTS_CTE + """,
grid AS (SELECT d AS day_of_week, h AS hour FROM range(1, 8) t(d), range(0, 24) u(h)),
cells AS (
  SELECT dayofweek(created_at + INTERVAL 3 HOUR) + 1 AS day_of_week, hour(created_at + INTERVAL 3 HOUR) AS hour,
         count(*) AS orders
  FROM facts WHERE created_at BETWEEN """ + CURRENT_START + " AND " + CURRENT_END + """
  GROUP BY 1, 2
)
SELECT CAST(g.day_of_week % 7 + 1 AS INTEGER) AS day_rank, CAST(g.day_of_week AS INTEGER) AS day_of_week,
       CAST(g.hour AS INTEGER) AS hour, coalesce(c.orders, 0) AS orders
FROM grid g LEFT JOIN cells c USING (day_of_week, hour)
ORDER BY day_rank, hour"""

MONTHLY_SALES_SQL = "WITH " + FACTS_CTE + """,
m AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
         CAST(coalesce(sum(total), 0) AS DECIMAL(38,8)) AS gross, CAST(sum(refund) AS DECIMAL(38,8)) AS refunds,
         count(*) AS orders
  FROM facts GROUP BY 1
),
n AS (
  SELECT CAST(date_trunc('month', first_order_at) AS DATE) AS month, count(*) AS new_customers
  FROM lifetime WHERE customer_key IS NOT NULL GROUP BY 1
)
SELECT m.month, m.gross, m.refunds, CAST(greatest(m.gross - m.refunds, 0) AS DECIMAL(38,8)) AS sales, m.orders,
       CAST(greatest(m.gross - m.refunds, 0) AS DOUBLE) / m.orders AS aov, coalesce(n.new_customers, 0) AS new_customers
FROM m LEFT JOIN n USING (month) ORDER BY m.month"""

REFUND_LAG_SQL = "WITH " + FACTS_CTE + """
SELECT CAST(date_diff('day', CAST(f.created_at AS DATE), CAST(o.created_at AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS refunds, CAST(coalesce(sum(abs(o.total)), 0) AS DECIMAL(38,8)) AS amount
FROM orders o JOIN facts f ON f.order_id = o.parent_order_id
WHERE o.type = 'shop_order_refund'
GROUP BY 1 ORDER BY 1"""

CUSTOMER_VALUE_SQL = "WITH " + FACTS_CTE + """
SELECT coalesce(avg(net_spend)::DOUBLE, 0.0) AS avg_clv, count_if(orders > 1) AS repeat_customers,
       count_if(orders = 1) AS onetime_customers
FROM lifetime"""

REVENUE_SHARE_SQL = "WITH " + FACTS_CTE + """,
s AS (
  SELECT CAST(coalesce(sum(f.net) FILTER (WHERE l.orders > 1), 0) AS DECIMAL(38,8)) AS returning_revenue,
         CAST(coalesce(sum(f.net) FILTER (WHERE l.orders <= 1), 0) AS DECIMAL(38,8)) AS new_revenue
  FROM facts f JOIN lifetime l ON l.customer_key = f.customer_key
  WHERE f.created_at BETWEEN """ + CURRENT_START + " AND " + CURRENT_END + """
)
SELECT returning_revenue, new_revenue,
       """ + _pct_money("returning_revenue", "returning_revenue + new_revenue") + """ AS returning_pct,
       """ + _pct_money("new_revenue", "returning_revenue + new_revenue") + """ AS new_pct
FROM s"""

COHORT_ACTIVITY_SQL = "WITH " + FACTS_CTE + """,
c AS (
  SELECT customer_key, CAST(date_trunc('month', first_order_at) AS DATE) AS cohort_month FROM lifetime
  WHERE customer_key IS NOT NULL AND customer_key <> ''
    AND date_trunc('month', first_order_at) BETWEEN DATE '2024-07-01' AND DATE '2024-12-01'
),
a AS (
  SELECT c.cohort_month, CAST(date_trunc('month', f.created_at) AS DATE) AS order_month, f.customer_key
  FROM facts f JOIN c USING (customer_key)
)
SELECT cohort_month, order_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS month_offset,
       count(DISTINCT customer_key) AS active_customers
FROM a WHERE date_diff('month', cohort_month, order_month) BETWEEN 0 AND 5
GROUP BY 1, 2, 3 ORDER BY 1, 3"""

COHORT_RETENTION_SQL = "WITH " + COHORT_ACTIVITY_SQL[len("WITH "):].replace(
    "\nSELECT cohort_month, order_month,", ",\nact AS (SELECT cohort_month, order_month,", 1
).replace("GROUP BY 1, 2, 3 ORDER BY 1, 3", "GROUP BY 1, 2, 3)") + """,
w AS (
  SELECT cohort_month,
         max(active_customers) FILTER (WHERE month_offset = 0) AS a0,
         max(active_customers) FILTER (WHERE month_offset = 1) AS a1,
         max(active_customers) FILTER (WHERE month_offset = 2) AS a2,
         max(active_customers) FILTER (WHERE month_offset = 3) AS a3,
         max(active_customers) FILTER (WHERE month_offset = 4) AS a4,
         max(active_customers) FILTER (WHERE month_offset = 5) AS a5
  FROM act GROUP BY cohort_month
)
SELECT cohort_month, a0 AS total_size,
""" + ",\n".join(
    f"       CASE WHEN a{i} IS NULL THEN NULL ELSE {_pct_counts(f'a{i}', 'a0')} END AS m{i}" for i in range(6)
) + """
FROM w WHERE a0 IS NOT NULL ORDER BY cohort_month"""

RFM_CUSTOMERS_SQL = "WITH " + FACTS_CTE + """,
r AS (
  SELECT customer_key, CAST(date_diff('day', CAST(last_order_at AS DATE), DATE '2024-12-31') AS INTEGER) AS recency_days,
         orders AS frequency, CAST(greatest(net_spend, 0) AS DECIMAL(38,8)) AS monetary
  FROM lifetime
)
SELECT *, CASE WHEN frequency >= 3 AND recency_days <= 60 THEN 'champions'
               WHEN frequency >= 2 AND recency_days <= 120 THEN 'loyal'
               WHEN frequency = 1 AND recency_days <= 30 THEN 'new_customers'
               WHEN frequency = 1 AND recency_days <= 90 THEN 'promising'
               WHEN frequency >= 2 AND recency_days > 120 THEN 'at_risk'
               ELSE 'lost' END AS segment
FROM r"""

RFM_SEGMENTS_SQL = "WITH " + RFM_CUSTOMERS_SQL[len("WITH "):].replace(
    "\nSELECT *, CASE", ",\nrfm AS (SELECT *, CASE", 1
) + """),
segs AS (SELECT * FROM (VALUES (1, 'champions'), (2, 'loyal'), (3, 'new_customers'), (4, 'promising'),
                               (5, 'at_risk'), (6, 'lost')) t(ord, segment)),
agg AS (
  SELECT s.ord, s.segment, count(rfm.segment) AS customers,
         CAST(coalesce(sum(rfm.monetary), 0) AS DECIMAL(38,8)) AS revenue
  FROM segs s LEFT JOIN rfm USING (segment) GROUP BY s.ord, s.segment
)
SELECT segment, customers, revenue, """ + _pct_money("revenue", "sum(revenue) OVER ()") + """ AS pct
FROM agg ORDER BY ord"""

INVENTORY_HEALTH_SQL = """
SELECT CAST(coalesce(sum(stock_quantity) FILTER (WHERE stock_quantity > 0), 0) AS BIGINT) AS total_units,
       count_if(stock_status = 'instock' AND stock_quantity IS NOT NULL AND stock_quantity <= 2) AS low_stock,
       count_if(stock_status = 'outofstock') AS out_of_stock
FROM stock_lookup"""

_COUNTRY = "CASE WHEN upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) IS NULL OR upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) = '' THEN 'OTHER' ELSE upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) END"

SALES_BY_COUNTRY_SQL = "WITH " + FACTS_CTE + """,
g AS (
  SELECT """ + _COUNTRY + """ AS code,
         coalesce(sum(total), 0) - sum(refund) AS net, count(*) AS orders
  FROM facts WHERE created_at BETWEEN """ + CURRENT_START + " AND " + CURRENT_END + """ AND has_billing_address
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY net DESC, code) AS INTEGER) AS rank, code,
       CAST(greatest(net, 0) AS DECIMAL(38,8)) AS sales, orders,
       """ + _pct_money("greatest(net, 0)", "sum(greatest(net, 0)) OVER ()") + """ AS percentage
FROM g ORDER BY rank"""

_PAY_CODE = "CASE WHEN regexp_replace(payment_method, '^\\s+|\\s+$', '', 'g') IS NULL OR regexp_replace(payment_method, '^\\s+|\\s+$', '', 'g') = '' THEN 'other' ELSE regexp_replace(payment_method, '^\\s+|\\s+$', '', 'g') END"
_PAY_TITLE = "CASE WHEN regexp_replace(payment_title, '^\\s+|\\s+$', '', 'g') IS NULL OR regexp_replace(payment_title, '^\\s+|\\s+$', '', 'g') = '' THEN 'Unspecified' ELSE regexp_replace(payment_title, '^\\s+|\\s+$', '', 'g') END"

PAYMENT_METHODS_SQL = "WITH " + FACTS_CTE + """,
g AS (
  SELECT """ + _PAY_CODE + " AS code, " + _PAY_TITLE + """ AS title, count(*) AS orders,
         CAST(coalesce(sum(net), 0) AS DECIMAL(38,8)) AS revenue,
         count_if(status = 'wc-refunded' OR has_refund) AS refunds
  FROM facts WHERE created_at BETWEEN """ + CURRENT_START + " AND " + CURRENT_END + """
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, code, title) AS INTEGER) AS rank, code, title, orders, revenue,
       refunds, """ + _pct_counts("refunds", "orders") + """ AS refund_rate
FROM g ORDER BY rank"""

FIRST_EVENTS_SQL = """
SELECT id, session_id, event_type, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id, event_type ORDER BY created_at, id) AS rn FROM funnel_log
) WHERE rn = 1"""

SESSION_PRESENCE_SQL = """
SELECT session_id, max(ts) AS last_seen FROM (
  SELECT regexp_replace(lower(session_id), '[^a-z0-9_-]', '', 'g') AS session_id,
         date_trunc('second', timezone('UTC', received_at)) AS ts
  FROM tracker_hits WHERE action = 'heartbeat'
) WHERE session_id <> '' AND ts <= TIMESTAMP '2024-12-31 23:59:59'
GROUP BY session_id HAVING max(ts) >= TIMESTAMP '2024-12-31 23:55:00'"""

ACTIVE_SESSIONS_SQL = "SELECT count(*) AS active_sessions FROM (" + SESSION_PRESENCE_SQL + ")"

# Report name -> reference SQL.
REFERENCE_SQL = {
    "orders_typed_ingest": ORDERS_TYPED_INGEST_SQL,
    "order_facts": ORDER_FACTS_SQL,
    "customer_lifetime": CUSTOMER_LIFETIME_SQL,
    "sales_kpis": SALES_KPIS_SQL,
    "new_customers": NEW_CUSTOMERS_SQL,
    "traffic_kpis": TRAFFIC_KPIS_SQL,
    "sales_timeline": SALES_TIMELINE_SQL,
    "daily_traffic": DAILY_TRAFFIC_SQL,
    "order_heatmap": ORDER_HEATMAP_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "refund_lag": REFUND_LAG_SQL,
    "customer_value": CUSTOMER_VALUE_SQL,
    "revenue_share": REVENUE_SHARE_SQL,
    "cohort_activity": COHORT_ACTIVITY_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "rfm_customers": RFM_CUSTOMERS_SQL,
    "rfm_segments": RFM_SEGMENTS_SQL,
    "inventory_health": INVENTORY_HEALTH_SQL,
    "sales_by_country": SALES_BY_COUNTRY_SQL,
    "payment_methods": PAYMENT_METHODS_SQL,
    "first_events": FIRST_EVENTS_SQL,
    "session_presence": SESSION_PRESENCE_SQL,
    "active_sessions": ACTIVE_SESSIONS_SQL,
}


def _with(*fragments: str) -> str:
    return "WITH " + ",".join(fragments)


SALES_KPIS_CTE = """
sales_kpis AS (
  SELECT p.period,
         CAST(greatest(coalesce(sum(f.total), 0) - coalesce(sum(f.refund), 0), 0) AS DECIMAL(38,8)) AS sales,
         count(f.order_id) AS orders
  FROM periods p LEFT JOIN facts f ON f.created_at BETWEEN p.p_start AND p.p_end
  GROUP BY p.period
)"""

TRAFFIC_CTE = VISITS_CTE + """,
traffic AS (
  SELECT p.period, count(v.visit_id) AS sessions,
         CASE WHEN count(v.visit_id) > 0 THEN 100.0::DOUBLE * count_if(v.hits <= 1) / count(v.visit_id) ELSE 0.0 END
           AS bounce_rate
  FROM periods p LEFT JOIN visits v ON v.last_visit BETWEEN p.p_start AND p.p_end
  GROUP BY p.period
)"""

CONVERSION_RATE_SQL = _with(FACTS_CTE, SALES_KPIS_CTE, TRAFFIC_CTE) + """
SELECT period, CASE WHEN sessions > 0 THEN 100.0::DOUBLE * orders / sessions ELSE 0.0 END AS conversion_rate
FROM sales_kpis JOIN traffic USING (period)"""

KPI_CHANGE_SQL = _with(FACTS_CTE, SALES_KPIS_CTE, TRAFFIC_CTE) + """,
w AS (
  SELECT period, CAST(sales AS DOUBLE) AS sales, CAST(orders AS DOUBLE) AS orders,
         CASE WHEN orders > 0 THEN CAST(sales AS DOUBLE) / orders ELSE 0.0 END AS aov,
         CAST(sessions AS DOUBLE) AS sessions, bounce_rate,
         CASE WHEN sessions > 0 THEN 100.0::DOUBLE * orders / sessions ELSE 0.0 END AS conversion_rate
  FROM sales_kpis JOIN traffic USING (period)
),
l AS (UNPIVOT w ON sales, orders, aov, sessions, bounce_rate, conversion_rate INTO NAME metric VALUE value),
c AS (
  SELECT metric, coalesce(max(value) FILTER (WHERE period = 'current'), 0.0) AS current_value,
         coalesce(max(value) FILTER (WHERE period = 'previous'), 0.0) AS previous_value
  FROM l GROUP BY metric
),
d AS (
  SELECT *, CASE WHEN previous_value > 0 THEN (current_value - previous_value) / previous_value * 100.0
                 WHEN current_value > 0 THEN 100.0 ELSE 0.0 END AS pct_change
  FROM c
)
SELECT metric, current_value, previous_value, pct_change,
       CASE WHEN pct_change > 0.01 THEN (CASE WHEN metric = 'bounce_rate' THEN 'negative' ELSE 'positive' END)
            WHEN pct_change < -0.01 THEN (CASE WHEN metric = 'bounce_rate' THEN 'positive' ELSE 'negative' END)
            ELSE 'neutral' END AS status
FROM d"""

RANGE_BOUNDS_CTE = """
bounds AS (
  SELECT "range", period, CAST(s AS TIMESTAMP) AS "start", CAST(e AS TIMESTAMP) AS "end" FROM (VALUES
    ('7days', 'current', '2024-12-25 00:00:00', '2024-12-31 23:59:59'),
    ('7days', 'previous', '2024-12-18 00:00:00', '2024-12-24 23:59:59'),
    ('30days', 'current', '2024-12-02 00:00:00', '2024-12-31 23:59:59'),
    ('30days', 'previous', '2024-11-02 00:00:00', '2024-12-01 23:59:59'),
    ('90days', 'current', '2024-10-03 00:00:00', '2024-12-31 23:59:59'),
    ('90days', 'previous', '2024-07-05 00:00:00', '2024-10-02 23:59:59'),
    ('6months', 'current', '2024-07-05 00:00:00', '2024-12-31 23:59:59'),
    ('6months', 'previous', '2024-01-07 00:00:00', '2024-07-04 23:59:59'),
    ('12months', 'current', '2024-01-02 00:00:00', '2024-12-31 23:59:59'),
    ('12months', 'previous', '2023-01-02 00:00:00', '2024-01-01 23:59:59'),
    ('alltime', 'current', '2000-01-01 00:00:00', '2024-12-31 23:59:59')
  ) AS t("range", period, s, e)
)"""

RANGE_KPIS_SQL = _with(FACTS_CTE, RANGE_BOUNDS_CTE) + """
SELECT b."range", b.period, b."start", b."end",
       CAST(greatest(coalesce(sum(f.total), 0) - coalesce(sum(f.refund), 0), 0) AS DECIMAL(38,8)) AS sales,
       count(f.order_id) AS orders,
       CASE WHEN count(f.order_id) > 0
            THEN CAST(greatest(coalesce(sum(f.total), 0) - coalesce(sum(f.refund), 0), 0) AS DOUBLE) / count(f.order_id)
            ELSE 0.0 END AS aov
FROM bounds b LEFT JOIN facts f ON f.created_at BETWEEN b."start" AND b."end"
GROUP BY ALL"""

KPI_SPARKLINES_SQL = _with(FACTS_CTE, VISITS_CTE) + """,
t AS (
  SELECT CAST(created_at AS DATE) AS day,
         CAST(greatest(coalesce(sum(total), 0) - sum(refund), 0) AS DECIMAL(38,8)) AS sales, count(*) AS orders
  FROM facts WHERE created_at BETWEEN """ + CURRENT_START + " AND " + CURRENT_END + """ GROUP BY 1
),
v AS (
  SELECT CAST(last_visit AS DATE) AS day, count(*) AS sessions, count_if(hits <= 1) AS bounced
  FROM visits WHERE last_visit BETWEEN """ + CURRENT_START + " AND " + CURRENT_END + """ GROUP BY 1
)
SELECT t.day, CAST(round(t.sales, 2) AS DECIMAL(38,2)) AS sales, t.orders,
       CAST(CAST((2 * CAST(t.sales * 100000000 AS HUGEINT) + t.orders * 1000000) // (2 * t.orders * 1000000) AS DECIMAL(38,0))
            / 100 AS DECIMAL(38,2)) AS aov,
       coalesce(v.sessions, 0) AS sessions,
       """ + _pct_counts("coalesce(v.bounced, 0)", "coalesce(v.sessions, 0)") + """ AS bounce,
       """ + _pct_counts("t.orders", "coalesce(v.sessions, 0)") + """ AS conversion
FROM t LEFT JOIN v USING (day) ORDER BY t.day"""

TOP_CUSTOMERS_SQL = _with(FACTS_CTE) + """,
g AS (
  SELECT customer_id, email, count(*) AS orders, CAST(coalesce(sum(net), 0) AS DECIMAL(38,8)) AS total_spend
  FROM facts WHERE created_at BETWEEN """ + CURRENT_START + " AND " + CURRENT_END + """
  GROUP BY customer_id, email
),
top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id ASC NULLS LAST, email ASC NULLS LAST) AS INTEGER)
           AS rank
  FROM g ORDER BY rank LIMIT 5
)
SELECT t.rank, t.customer_id, t.email,
       CASE WHEN t.customer_id > 0 AND u.ID IS NOT NULL
                 AND regexp_replace(coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, ''), '^\\s+|\\s+$', '', 'g') <> ''
            THEN regexp_replace(coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, ''), '^\\s+|\\s+$', '', 'g')
            WHEN t.email IS NOT NULL AND t.email <> '' THEN t.email
            ELSE 'Guest' END AS name,
       t.orders, t.total_spend
FROM top t LEFT JOIN shop_users u ON u.ID = t.customer_id
ORDER BY t.rank"""

ITEMS_CTE = r"""
im AS (
  SELECT order_item_id,
         max(meta_value) FILTER (WHERE meta_key = '_product_id') AS pid,
         max(meta_value) FILTER (WHERE meta_key = '_variation_id') AS vid,
         max(meta_value) FILTER (WHERE meta_key = '_qty') AS qty,
         max(meta_value) FILTER (WHERE meta_key = '_line_total') AS lt
  FROM line_item_meta WHERE meta_key IN ('_product_id', '_variation_id', '_qty', '_line_total')
  GROUP BY order_item_id
),
items AS (
  SELECT li.order_item_id AS item_id, li.order_id,
         CASE WHEN regexp_full_match(trim(im.pid, ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(im.pid, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS BIGINT) END AS product_id,
         coalesce(CASE WHEN regexp_full_match(trim(im.vid, ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(im.vid, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS BIGINT) END, 0) AS variation_id,
         CASE WHEN regexp_full_match(trim(im.qty, ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(im.qty, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS BIGINT) END AS quantity,
         CASE WHEN regexp_full_match(trim(im.lt, ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(trim(im.lt, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DECIMAL(26,8)) END AS line_total
  FROM line_items li JOIN im ON im.order_item_id = li.order_item_id
  WHERE li.order_item_type = 'line_item'
)"""

ORDER_ITEMS_INGEST_SQL = _with(ITEMS_CTE) + "\nSELECT * FROM items WHERE product_id IS NOT NULL"

PRODUCTS_CTE = r"""
pm AS (
  SELECT post_id,
         max(meta_value) FILTER (WHERE meta_key = '_price') AS price,
         max(meta_value) FILTER (WHERE meta_key = '_thumbnail_id') AS thumb
  FROM post_meta WHERE meta_key IN ('_price', '_thumbnail_id') GROUP BY post_id
),
products AS (
  SELECT p.ID AS product_id, p.post_parent AS parent_id, p.post_title AS name,
         CASE WHEN regexp_full_match(trim(pm.price, ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(trim(pm.price, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DECIMAL(26,8)) END AS price,
         CASE WHEN pm.thumb <> '' THEN pm.thumb END AS thumbnail
  FROM store_posts p LEFT JOIN pm ON pm.post_id = p.ID
  WHERE p.post_type IN ('product', 'product_variation')
)"""

PRODUCTS_INGEST_SQL = _with(PRODUCTS_CTE) + "\nSELECT * FROM products"

LINES_CTE = """
period_orders AS (
  SELECT order_id, CAST(created_at AS DATE) AS day FROM facts
  WHERE created_at BETWEEN """ + CURRENT_START + " AND " + CURRENT_END + """
  UNION ALL
  SELECT o.order_id, CAST(f.created_at AS DATE) AS day
  FROM orders o JOIN facts f ON f.order_id = o.parent_order_id
  WHERE o.type = 'shop_order_refund' AND f.created_at BETWEEN """ + CURRENT_START + " AND " + CURRENT_END + """
),
lines AS (
  SELECT i.*, po.day FROM items i JOIN period_orders po USING (order_id)
  WHERE i.line_total IS NOT NULL AND i.product_id IS NOT NULL
),
product_totals AS (
  SELECT product_id, CAST(sum(line_total) AS DECIMAL(38,8)) AS revenue, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
  FROM lines GROUP BY product_id
)"""

TOP_PRODUCTS_SQL = _with(FACTS_CTE, ITEMS_CTE, PRODUCTS_CTE, LINES_CTE) + """,
top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
  FROM product_totals ORDER BY rank LIMIT 5
)
SELECT t.rank, t.product_id, coalesce(p.name, 'Unknown product') AS name, t.revenue, t.quantity, p.price, p.thumbnail,
       """ + _pct_money("t.revenue", "first(t.revenue) OVER (ORDER BY t.rank)") + """ AS pct_of_top
FROM top t LEFT JOIN products p USING (product_id)
ORDER BY t.rank"""

PRODUCT_DAILY_SALES_SQL = _with(FACTS_CTE, ITEMS_CTE, LINES_CTE) + """
SELECT day, product_id, CAST(sum(line_total) AS DECIMAL(38,8)) AS revenue, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       count(*) AS lines
FROM lines GROUP BY day, product_id ORDER BY day, product_id"""

LOW_STOCK_BESTSELLERS_SQL = _with(FACTS_CTE, ITEMS_CTE, LINES_CTE) + """
SELECT t.product_id, t.quantity, t.revenue, s.stock_status, s.stock_quantity
FROM product_totals t JOIN stock_lookup s USING (product_id)
WHERE t.quantity > 0
  AND (s.stock_status IN ('outofstock', 'onbackorder') OR (s.stock_quantity IS NOT NULL AND s.stock_quantity <= 2))"""

PAIRS_CTE = """
baskets AS (
  SELECT i.order_id, i.product_id, min(i.item_id) AS min_item, max(i.item_id) AS max_item
  FROM items i JOIN facts f ON f.order_id = i.order_id
  WHERE i.product_id IS NOT NULL AND f.created_at BETWEEN """ + CURRENT_START + " AND " + CURRENT_END + """
  GROUP BY i.order_id, i.product_id
),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id AND a.min_item < b.max_item
  GROUP BY 1, 2
)"""

PRODUCT_PAIRS_SQL = _with(FACTS_CTE, ITEMS_CTE, PAIRS_CTE) + "\nSELECT * FROM pairs"

PRODUCT_AFFINITY_SQL = _with(FACTS_CTE, ITEMS_CTE, PAIRS_CTE, PRODUCTS_CTE) + """,
cand AS (SELECT * FROM pairs ORDER BY pair_count DESC, product_a, product_b LIMIT 15),
folded AS (
  SELECT least(coalesce(CASE WHEN pa.parent_id > 0 THEN pa.parent_id ELSE pa.product_id END, c.product_a),
               coalesce(CASE WHEN pb.parent_id > 0 THEN pb.parent_id ELSE pb.product_id END, c.product_b)) AS product_a_id,
         greatest(coalesce(CASE WHEN pa.parent_id > 0 THEN pa.parent_id ELSE pa.product_id END, c.product_a),
               coalesce(CASE WHEN pb.parent_id > 0 THEN pb.parent_id ELSE pb.product_id END, c.product_b)) AS product_b_id,
         c.pair_count
  FROM cand c LEFT JOIN products pa ON pa.product_id = c.product_a LEFT JOIN products pb ON pb.product_id = c.product_b
),
g AS (SELECT product_a_id, product_b_id, CAST(sum(pair_count) AS BIGINT) AS pair_count FROM folded GROUP BY 1, 2),
top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY pair_count DESC, product_a_id, product_b_id) AS INTEGER) AS rank
  FROM g ORDER BY rank LIMIT 5
)
SELECT t.rank, t.product_a_id, coalesce(na.name, 'Unknown product') AS product_a_name,
       t.product_b_id, coalesce(nb.name, 'Unknown product') AS product_b_name, t.pair_count
FROM top t LEFT JOIN products na ON na.product_id = t.product_a_id LEFT JOIN products nb ON nb.product_id = t.product_b_id
ORDER BY t.rank"""

REGION_ALIASES_CTE = """
aliases AS (
  SELECT alias, 'EG-' || target AS code FROM (VALUES
    ('C', 'C'), ('ALX', 'ALX'), ('GZ', 'GZ'), ('QAL', 'QAL'), ('DK', 'DK'), ('BH', 'BH'), ('FYM', 'FYM'), ('GH', 'GH'),
    ('KB', 'KB'), ('IS', 'IS'), ('SUZ', 'SUZ'), ('PTS', 'PTS'), ('ASW', 'ASW'), ('AST', 'AST'), ('BNS', 'BNS'),
    ('DA', 'DA'), ('KSH', 'KSH'), ('LX', 'LX'), ('MN', 'MN'), ('MS', 'MS'), ('NS', 'NS'), ('SHG', 'SHG'), ('SHR', 'SHR'),
    ('SS', 'SS'), ('WAD', 'WAD'), ('BA', 'BA'), ('QNA', 'QNA'), ('KH', 'C')
  ) AS t(alias, target)
),
region_sales AS (
  SELECT coalesce(a.code, 'OTHER') AS code,
         CAST(coalesce(sum(f.total), 0) - sum(f.refund) AS DECIMAL(38,8)) AS sales, count(*) AS orders
  FROM facts f LEFT JOIN aliases a ON a.alias = upper(f.state)
  WHERE f.created_at BETWEEN """ + CURRENT_START + " AND " + CURRENT_END + """
    AND upper(regexp_replace(f.country, '^\\s+|\\s+$', '', 'g')) = 'EG'
  GROUP BY 1
  HAVING coalesce(a.code, 'OTHER') <> 'OTHER' OR coalesce(sum(f.total), 0) - sum(f.refund) > 0
),
ranked_regions AS (
  SELECT CAST(row_number() OVER (ORDER BY sales DESC, code) AS INTEGER) AS rank, code, sales, orders FROM region_sales
)"""

TOP_REGIONS_WITH_REST_SQL = _with(FACTS_CTE, REGION_ALIASES_CTE) + """
SELECT rank, code, sales FROM ranked_regions WHERE rank <= 4
UNION ALL
SELECT 5, 'REST', CAST(sum(sales) AS DECIMAL(38,8)) FROM ranked_regions WHERE rank > 4
HAVING count(*) > 0 AND sum(sales) > 0"""

REGION_INTENSITY_SQL = _with(FACTS_CTE, REGION_ALIASES_CTE) + """,
regions AS (SELECT DISTINCT code FROM aliases),
m AS (SELECT max(sales) AS top FROM region_sales),
z AS (
  SELECT r.code, coalesce(s.sales, CAST(0 AS DECIMAL(38,8))) AS sales, coalesce(s.orders, 0) AS orders,
         CASE WHEN m.top > 0 THEN CAST(coalesce(s.sales, 0) AS DOUBLE) / CAST(m.top AS DOUBLE) ELSE 0.0 END AS ratio
  FROM regions r LEFT JOIN region_sales s USING (code), m
)
SELECT code, sales, orders, ratio,
       CAST(CASE WHEN ratio > 0.75 THEN 4 WHEN ratio > 0.4 THEN 3 WHEN ratio > 0.15 THEN 2 WHEN ratio > 0 THEN 1 ELSE 0 END
            AS INTEGER) AS tier
FROM z"""

COUNTRY_NAMES_CTE = """
country_names AS (
  SELECT * FROM (VALUES ('EG', 'Egypt'), ('SA', 'Saudi Arabia'), ('AE', 'United Arab Emirates'), ('KW', 'Kuwait'),
                        ('QA', 'Qatar'), ('OM', 'Oman'), ('BH', 'Bahrain'), ('JO', 'Jordan'), ('IQ', 'Iraq'),
                        ('LB', 'Lebanon'), ('LY', 'Libya'), ('MA', 'Morocco'), ('DZ', 'Algeria'), ('TN', 'Tunisia'),
                        ('SD', 'Sudan'), ('YE', 'Yemen'), ('US', 'United States'), ('GB', 'United Kingdom'),
                        ('CA', 'Canada'), ('DE', 'Germany'), ('FR', 'France'), ('TR', 'Turkey')) AS t(code, name)
)"""

PAYMENT_RISK_SQL = PAYMENT_METHODS_SQL.replace(
    "\nSELECT CAST(row_number()", ",\npm AS (SELECT CAST(row_number()", 1
).replace("FROM g ORDER BY rank", "FROM g)") + """
SELECT *, (lower(code) LIKE '%cod%' OR contains(title, 'عند الاستلام')) AS is_cod,
       CASE WHEN refund_rate > 15 THEN 'high' WHEN refund_rate > 5 THEN 'medium' ELSE 'low' END AS risk
FROM pm ORDER BY rank"""

PAYMENT_RISK_BY_COUNTRY_SQL = _with(FACTS_CTE) + """,
g AS (
  SELECT """ + _COUNTRY + " AS country_code, " + _PAY_CODE + """ AS payment_code, count(*) AS orders,
         count_if(status = 'wc-refunded' OR has_refund) AS refunds
  FROM facts WHERE created_at BETWEEN TIMESTAMP '2024-01-02 00:00:00' AND """ + CURRENT_END + """
  GROUP BY 1, 2
),
r AS (SELECT *, """ + _pct_counts("refunds", "orders") + """ AS refund_rate FROM g)
SELECT country_code, payment_code, orders, refunds, refund_rate, lower(payment_code) LIKE '%cod%' AS is_cod,
       CASE WHEN refund_rate > 15 THEN 'high' WHEN refund_rate > 5 THEN 'medium' ELSE 'low' END AS risk
FROM r ORDER BY country_code, payment_code"""

LEGACY_ORDERS_CTE = r"""
lm AS (
  SELECT post_id,
         max(meta_value) FILTER (WHERE meta_key = '_order_total') AS t,
         max(meta_value) FILTER (WHERE meta_key = '_customer_user') AS cu,
         max(meta_value) FILTER (WHERE meta_key = '_billing_email') AS em,
         max(meta_value) FILTER (WHERE meta_key = '_billing_country') AS country,
         max(meta_value) FILTER (WHERE meta_key = '_billing_state') AS state,
         max(meta_value) FILTER (WHERE meta_key = '_payment_method') AS payment_method,
         max(meta_value) FILTER (WHERE meta_key = '_payment_method_title') AS payment_title
  FROM post_meta GROUP BY post_id
),
legacy AS (
  SELECT p.ID AS order_id, p.post_type AS type, p.post_status AS status, p.post_parent AS parent_order_id,
         timezone('UTC', p.post_date_gmt) AS created_at,
         CASE WHEN regexp_full_match(trim(lm.t, ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(trim(lm.t, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DECIMAL(26,8)) END AS total,
         coalesce(CASE WHEN regexp_full_match(trim(lm.cu, ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(lm.cu, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS BIGINT) END, 0) AS customer_id,
         lower(regexp_replace(lm.em, '^\s+|\s+$', '', 'g')) AS email,
         lm.country, lm.state, lm.payment_method, lm.payment_title, true AS has_billing_address
  FROM store_posts p LEFT JOIN lm ON lm.post_id = p.ID
  WHERE p.post_type IN ('shop_order', 'shop_order_refund')
)"""

ORDERS_LEGACY_INGEST_SQL = _with(LEGACY_ORDERS_CTE) + "\nSELECT * FROM legacy"

LAYOUT_RECONCILIATION_SQL = _with(ORDERS_CTE, LEGACY_ORDERS_CTE) + """
SELECT coalesce(t.order_id, l.order_id) AS order_id,
       CASE WHEN l.order_id IS NULL THEN 'missing_legacy' WHEN t.order_id IS NULL THEN 'missing_typed' ELSE 'mismatch' END
         AS issue,
       t.status AS typed_status, l.status AS legacy_status, t.total AS typed_total, l.total AS legacy_total
FROM orders t FULL OUTER JOIN legacy l ON l.order_id = t.order_id
WHERE l.order_id IS NULL OR t.order_id IS NULL
   OR t.type IS DISTINCT FROM l.type OR t.status IS DISTINCT FROM l.status
   OR t.parent_order_id IS DISTINCT FROM l.parent_order_id OR t.customer_id IS DISTINCT FROM l.customer_id
   OR t.total IS DISTINCT FROM l.total
ORDER BY 1"""

VISITS_INGEST_SQL = "SELECT ID AS visit_id, last_visit - INTERVAL 3 HOUR AS last_visit, hits FROM visitor_stats"

REFERENCE_SQL.update({
    "conversion_rate": CONVERSION_RATE_SQL,
    "kpi_change": KPI_CHANGE_SQL,
    "range_kpis": RANGE_KPIS_SQL,
    "kpi_sparklines": KPI_SPARKLINES_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "order_items_ingest": ORDER_ITEMS_INGEST_SQL,
    "products_ingest": PRODUCTS_INGEST_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "product_daily_sales": PRODUCT_DAILY_SALES_SQL,
    "low_stock_bestsellers": LOW_STOCK_BESTSELLERS_SQL,
    "product_pairs": PRODUCT_PAIRS_SQL,
    "product_affinity": PRODUCT_AFFINITY_SQL,
    "top_regions_with_rest": TOP_REGIONS_WITH_REST_SQL,
    "region_intensity": REGION_INTENSITY_SQL,
    "payment_risk": PAYMENT_RISK_SQL,
    "payment_risk_by_country": PAYMENT_RISK_BY_COUNTRY_SQL,
    "orders_legacy_ingest": ORDERS_LEGACY_INGEST_SQL,
    "layout_reconciliation": LAYOUT_RECONCILIATION_SQL,
    "visits_ingest": VISITS_INGEST_SQL,
})

REGION_NAMES_CTE = """
region_names AS (
  SELECT 'EG-' || alias AS code, name FROM (VALUES
    ('C', 'Cairo'), ('ALX', 'Alexandria'), ('GZ', 'Giza'), ('QAL', 'Qalyubia'), ('DK', 'Dakahlia'), ('BH', 'Beheira'),
    ('FYM', 'Faiyum'), ('GH', 'Gharbia'), ('KB', 'Monufia'), ('IS', 'Ismailia'), ('SUZ', 'Suez'), ('PTS', 'Port Said'),
    ('ASW', 'Aswan'), ('AST', 'Asyut'), ('BNS', 'Beni Suef'), ('DA', 'Damietta'), ('KSH', 'Kafr el-Sheikh'),
    ('LX', 'Luxor'), ('MN', 'Minya'), ('MS', 'Matrouh'), ('NS', 'North Sinai'), ('SHG', 'Sohag'), ('SHR', 'Sharqia'),
    ('SS', 'South Sinai'), ('WAD', 'New Valley'), ('BA', 'Red Sea'), ('QNA', 'Qena')
  ) AS t(alias, name)
)"""

SALES_BY_REGION_SQL = _with(FACTS_CTE, REGION_ALIASES_CTE, REGION_NAMES_CTE) + """
SELECT r.rank, r.code, coalesce(n.name, 'OTHER') AS name, r.sales, r.orders
FROM ranked_regions r LEFT JOIN region_names n USING (code) ORDER BY r.rank"""

COUNTRY_LABELS_SQL = SALES_BY_COUNTRY_SQL.replace(
    "\nSELECT CAST(row_number()", ",\nsc AS (SELECT CAST(row_number()", 1
).replace("FROM g ORDER BY rank", "FROM g)") + ", " + COUNTRY_NAMES_CTE.strip() + """
SELECT sc.rank, sc.code,
       CASE WHEN sc.code = 'OTHER' THEN 'Unspecified' ELSE coalesce(cn.name, sc.code) END AS name,
       CASE WHEN regexp_full_match(sc.code, '[A-Z]{2}')
            THEN chr(127397 + ascii(substr(sc.code, 1, 1))) || chr(127397 + ascii(substr(sc.code, 2, 1)))
            ELSE chr(127760) END AS flag,
       sc.sales, sc.orders, sc.percentage
FROM sc LEFT JOIN country_names cn USING (code) ORDER BY sc.rank"""

HITS_CTE = """
hits AS (SELECT * REPLACE (timezone('UTC', received_at) AS received_at) FROM tracker_hits),
classified AS (
  SELECT id, session_id, 'view_session' AS event_type, 'server' AS origin, received_at AS created_at
  FROM hits WHERE action = 'page_view' AND NOT is_admin
  UNION ALL
  SELECT id, session_id, 'begin_checkout', 'server', received_at
  FROM hits WHERE action = 'page_view' AND NOT is_admin AND page = 'checkout'
  UNION ALL SELECT id, session_id, 'add_to_cart', 'server', received_at FROM hits WHERE action = 'cart_add'
  UNION ALL SELECT id, session_id, 'purchase', 'server', received_at FROM hits WHERE action = 'thank_you'
  UNION ALL SELECT id, session_id, 'add_shipping_info', 'client', received_at FROM hits WHERE action = 'shipping_choice'
  UNION ALL SELECT id, session_id, 'add_payment_info', 'client', received_at FROM hits WHERE action = 'payment_choice'
  UNION ALL SELECT id, session_id, event_type, 'client', received_at FROM hits WHERE action = 'client_event'
),
validated AS (
  SELECT id, s AS session_id, t AS event_type, origin, created_at,
         CASE WHEN s = '' THEN 'empty_session'
              WHEN origin = 'client' AND t NOT IN ('add_to_cart', 'add_shipping_info', 'add_payment_info') THEN 'not_allowed'
         END AS reject_reason
  FROM (
    SELECT *, coalesce(regexp_replace(lower(session_id), '[^a-z0-9_-]', '', 'g'), '') AS s,
              coalesce(regexp_replace(lower(event_type), '[^a-z0-9_-]', '', 'g'), '') AS t
    FROM classified)
),
logged AS (
  SELECT DISTINCT coalesce(regexp_replace(lower(session_id), '[^a-z0-9_-]', '', 'g'), '') AS session_id,
         coalesce(regexp_replace(lower(event_type), '[^a-z0-9_-]', '', 'g'), '') AS event_type
  FROM funnel_log
),
appended AS (
  SELECT id, session_id, event_type, CAST(date_trunc('second', created_at) + INTERVAL 3 HOUR AS TIMESTAMP) AS created_at
  FROM (
    SELECT v.*, row_number() OVER (PARTITION BY v.session_id, v.event_type ORDER BY v.created_at, v.id) AS rn
    FROM validated v ANTI JOIN logged l ON l.session_id = v.session_id AND l.event_type = v.event_type
    WHERE v.reject_reason IS NULL)
  WHERE rn = 1
),
full_log AS (
  SELECT id, session_id, event_type, created_at FROM funnel_log UNION ALL SELECT * FROM appended
),
steps AS (
  SELECT * FROM (VALUES (1, 'view_session'), (2, 'add_to_cart'), (3, 'begin_checkout'), (4, 'add_shipping_info'),
                        (5, 'add_payment_info'), (6, 'purchase')) AS t(step, event_type)
),
step_events AS (
  SELECT l.session_id, s.step, s.event_type, l.created_at - INTERVAL 3 HOUR AS utc_at
  FROM full_log l JOIN steps s USING (event_type)
)"""

CLASSIFY_HITS_SQL = _with(HITS_CTE) + "\nSELECT * FROM classified"

VALIDATE_EVENTS_SQL = _with(HITS_CTE) + "\nSELECT * FROM validated"

FUNNEL_EVENT_INGEST_SQL = _with(HITS_CTE) + "\nSELECT * FROM appended"

FUNNEL_COUNTS_CTE = """
funnel_counts AS (
  SELECT s.step, s.event_type, count(DISTINCT e.session_id) AS sessions
  FROM steps s LEFT JOIN step_events e ON e.event_type = s.event_type
    AND e.utc_at BETWEEN """ + CURRENT_START + " AND " + CURRENT_END + """
  GROUP BY s.step, s.event_type
)"""

FUNNEL_COUNTS_SQL = _with(HITS_CTE, FUNNEL_COUNTS_CTE) + "\nSELECT * FROM funnel_counts ORDER BY step"

FUNNEL_DROPOFF_SQL = _with(FACTS_CTE, TRAFFIC_CTE, HITS_CTE, FUNNEL_COUNTS_CTE) + """,
b AS (
  SELECT fc.*, lag(fc.sessions) OVER (ORDER BY fc.step) AS prev,
         CASE WHEN (SELECT sessions FROM traffic WHERE period = 'current') > 0
                   THEN (SELECT sessions FROM traffic WHERE period = 'current')
              WHEN max(fc.sessions) FILTER (WHERE fc.step = 1) OVER () > 0
                   THEN max(fc.sessions) FILTER (WHERE fc.step = 1) OVER ()
              ELSE 1 END AS base
  FROM funnel_counts fc
)
SELECT step, event_type, sessions, """ + _pct_counts("sessions", "base") + """ AS pct_of_total,
       CASE WHEN prev > 0 THEN """ + _pct_counts("prev - sessions", "prev") + """ ELSE 0.0 END AS drop_off
FROM b ORDER BY step"""

DAILY_FUNNEL_COUNTS_SQL = _with(HITS_CTE) + """,
ev AS (SELECT *, CAST(utc_at AS DATE) AS day FROM step_events WHERE utc_at BETWEEN """ + CURRENT_START + " AND " + CURRENT_END + """),
days AS (SELECT DISTINCT day FROM ev)
SELECT d.day, s.step, s.event_type, count(DISTINCT e.session_id) AS sessions
FROM days d CROSS JOIN steps s LEFT JOIN ev e ON e.day = d.day AND e.event_type = s.event_type
GROUP BY d.day, s.step, s.event_type ORDER BY d.day, s.step"""

SESSION_FUNNEL_SUMMARY_SQL = _with(HITS_CTE) + """
SELECT session_id,
       min(utc_at) FILTER (WHERE step = 1) AS first_view, min(utc_at) FILTER (WHERE step = 2) AS first_cart,
       min(utc_at) FILTER (WHERE step = 3) AS first_checkout, min(utc_at) FILTER (WHERE step = 4) AS first_shipping,
       min(utc_at) FILTER (WHERE step = 5) AS first_payment, min(utc_at) FILTER (WHERE step = 6) AS first_purchase,
       CAST(max(step) AS INTEGER) AS deepest_step, CAST(count(DISTINCT step) AS INTEGER) AS steps_reached
FROM step_events GROUP BY session_id"""

LIVE_COUNT_SERIES_SQL = """
WITH beats AS (
  SELECT DISTINCT regexp_replace(lower(session_id), '[^a-z0-9_-]', '', 'g') AS session_id,
         epoch(date_trunc('second', timezone('UTC', received_at)))::BIGINT AS s
  FROM tracker_hits WHERE action = 'heartbeat'
),
ticks AS (
  SELECT k FROM range(CAST(epoch(TIMESTAMP '2024-12-01 00:00:00') AS BIGINT) // 20,
                      CAST(epoch(TIMESTAMP '2024-12-31 23:59:40') AS BIGINT) // 20 + 1) t(k)
),
hit_ticks AS (
  SELECT session_id, unnest(range(CAST(ceil(s / 20.0) AS BIGINT), CAST(floor((s + 300) / 20.0) AS BIGINT) + 1)) AS k
  FROM beats WHERE session_id <> ''
),
counts AS (SELECT k, count(DISTINCT session_id) AS n FROM hit_ticks GROUP BY k)
SELECT make_timestamp(t.k * 20 * 1000000) AS tick, coalesce(c.n, 0) AS active_sessions
FROM ticks t LEFT JOIN counts c USING (k) ORDER BY tick"""

LIVE_FUNNEL_SQL = _with(HITS_CTE) + """,
seen AS (
  SELECT 'active_sessions' AS signal, regexp_replace(lower(session_id), '[^a-z0-9_-]', '', 'g') AS session_id, received_at AS seen_at FROM hits WHERE action = 'heartbeat'
  UNION ALL SELECT event_type, session_id, created_at FROM validated WHERE reject_reason IS NULL
),
seconds AS (SELECT DISTINCT signal, session_id, epoch(date_trunc('second', seen_at))::BIGINT AS s FROM seen WHERE session_id <> ''),
ticked AS (
  SELECT signal, session_id, unnest(range(CAST(ceil(s / 20.0) AS BIGINT), CAST(floor((s + 300) / 20.0) AS BIGINT) + 1)) AS k FROM seconds
),
counts AS (SELECT k, signal, count(DISTINCT session_id) AS n FROM ticked GROUP BY k, signal)
SELECT make_timestamp(t.k * 20 * 1000000) AS tick, """ + ", ".join(
    f"CAST(coalesce(sum(n) FILTER (WHERE signal = '{signal}'), 0) AS BIGINT) AS {signal}"
    for signal in ["active_sessions", "view_session", "add_to_cart", "begin_checkout", "add_shipping_info", "add_payment_info", "purchase"]
) + """
FROM range(CAST(epoch(TIMESTAMP '2024-12-01 00:00:00') AS BIGINT) // 20, CAST(epoch(TIMESTAMP '2024-12-31 23:59:40') AS BIGINT) // 20 + 1) t(k)
LEFT JOIN counts c USING (k) GROUP BY t.k"""

# Each tick's latest heartbeat per present session, compared with the tick before.
PRESENCE_CHANGES_SQL = """
WITH beats AS (
  SELECT DISTINCT regexp_replace(lower(session_id), '[^a-z0-9_-]', '', 'g') AS session_id,
         epoch(date_trunc('second', timezone('UTC', received_at)))::BIGINT AS s
  FROM tracker_hits WHERE action = 'heartbeat'
),
bounds AS (
  SELECT CAST(epoch(TIMESTAMP '2024-12-01 00:00:00') AS BIGINT) // 20 AS first,
         CAST(epoch(TIMESTAMP '2024-12-31 23:59:40') AS BIGINT) // 20 AS last
),
seen AS (
  SELECT session_id, s, unnest(range(CAST(ceil(s / 20.0) AS BIGINT), CAST(floor((s + 300) / 20.0) AS BIGINT) + 1)) AS k
  FROM beats WHERE session_id <> ''
),
present AS (
  SELECT k, session_id, max(s) AS s FROM seen, bounds WHERE k BETWEEN first AND last GROUP BY k, session_id
),
compared AS (
  SELECT coalesce(now.k, before.k + 1) AS k, coalesce(now.session_id, before.session_id) AS session_id, now.s AS s, before.s AS old_s
  FROM present now FULL JOIN present before ON now.session_id = before.session_id AND now.k = before.k + 1
)
SELECT make_timestamp(k * 20 * 1000000) AS tick, session_id, CASE WHEN s IS NULL THEN 'delete' ELSE 'upsert' END AS change,
       make_timestamp(s * 1000000) AS last_seen
FROM compared, bounds WHERE k <= last AND s IS DISTINCT FROM old_s"""

PAST_RANGES_CTE = """
past AS (
  SELECT CAST(d AS DATE) AS day, r.name AS "range", d - to_days(r.back) AS s, d + INTERVAL 86399 SECOND AS e
  FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d),
       (VALUES ('7days', 6), ('30days', 29), ('90days', 89), ('6months', 179), ('12months', 364)) r(name, back)
)"""

KPI_HISTORY_SQL = _with(FACTS_CTE, VISITS_CTE, PAST_RANGES_CTE) + """,
o AS (
  SELECT day, "range", CAST(greatest(coalesce(sum(f.total), 0) - coalesce(sum(f.refund), 0), 0) AS DECIMAL(38,8)) AS sales, count(f.order_id) AS orders
  FROM past LEFT JOIN facts f ON f.created_at BETWEEN s AND e GROUP BY 1, 2
),
c AS (
  SELECT day, "range", count(l.customer_key) AS new_customers
  FROM past LEFT JOIN lifetime l ON l.first_order_at BETWEEN s AND e AND l.customer_key IS NOT NULL GROUP BY 1, 2
),
v AS (
  SELECT day, "range", count(v.visit_id) AS sessions, count(*) FILTER (WHERE v.hits <= 1) AS bounced, coalesce(sum(v.hits), 0) AS hit_sum, count(v.hits) AS hit_count
  FROM past LEFT JOIN visits v ON v.last_visit BETWEEN s AND e GROUP BY 1, 2
)
SELECT day, "range", s AS "start", e AS "end", sales, orders, CASE WHEN orders > 0 THEN CAST(sales AS DOUBLE) / orders ELSE 0.0 END AS aov,
       new_customers, sessions, CASE WHEN sessions > 0 THEN 100.0::DOUBLE * bounced / sessions ELSE 0.0 END AS bounce_rate,
       CASE WHEN hit_count > 0 THEN CAST(sign(hit_sum) * ((2 * abs(hit_sum * 45) + hit_count) // (2 * hit_count)) AS BIGINT) ELSE 0 END AS avg_duration,
       CASE WHEN sessions > 0 THEN 100.0::DOUBLE * orders / sessions ELSE 0.0 END AS conversion_rate
FROM past JOIN o USING (day, "range") JOIN c USING (day, "range") JOIN v USING (day, "range")"""

FUNNEL_HISTORY_SQL = _with(HITS_CTE, PAST_RANGES_CTE) + """,
seen AS (SELECT DISTINCT step, session_id, CAST(utc_at AS DATE) AS seen_day FROM step_events),
counts AS (
  SELECT p.day, p."range", s.step, count(DISTINCT s.session_id) AS sessions
  FROM past p JOIN seen s ON s.seen_day BETWEEN CAST(p.s AS DATE) AND p.day GROUP BY 1, 2, 3
)
SELECT p.day, p."range", CAST(s.step AS INTEGER) AS step, s.event_type, coalesce(c.sessions, 0) AS sessions
FROM past p CROSS JOIN steps s LEFT JOIN counts c ON c.day = p.day AND c."range" = p."range" AND c.step = s.step"""

SEGMENT_MIGRATION_SQL = _with(FACTS_CTE) + """,
month_ends AS (
  SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS as_of
  FROM range(TIMESTAMP '2022-12-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(m)
),
per_customer AS (
  SELECT month, customer_key, count(*) AS n, date_diff('day', CAST(max(created_at) AS DATE), CAST(any_value(as_of) AS DATE)) AS recency,
         greatest(coalesce(sum(net), 0), 0) AS monetary
  FROM month_ends JOIN facts ON created_at <= as_of GROUP BY 1, 2
),
segments AS (
  SELECT month, customer_key, monetary,
         CASE WHEN n >= 3 AND recency <= 60 THEN 'champions' WHEN n >= 2 AND recency <= 120 THEN 'loyal'
              WHEN n = 1 AND recency <= 30 THEN 'new_customers' WHEN n = 1 AND recency <= 90 THEN 'promising'
              WHEN n >= 2 AND recency > 120 THEN 'at_risk' ELSE 'lost' END AS segment
  FROM per_customer
)
SELECT a.month, coalesce(b.segment, 'none') AS from_segment, a.segment AS to_segment, count(*) AS customers, CAST(sum(a.monetary) AS DECIMAL(38,8)) AS revenue
FROM segments a LEFT JOIN segments b ON b.month = a.month - INTERVAL 1 MONTH AND b.customer_key IS NOT DISTINCT FROM a.customer_key
WHERE a.month >= DATE '2023-01-01' GROUP BY 1, 2, 3"""

# The facts of every month end from the rows known by then, one month end after the other.
SALES_RESTATEMENTS_SQL = """
WITH month_ends AS (SELECT CAST(m AS DATE) AS month_end FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(m)),
known AS (
  SELECT * FROM (
    SELECT e.month_end, o.id, o.type, o.status, o.parent_order_id, o.total_amount, CAST(date_trunc('month', timezone('UTC', o.date_created_gmt)) AS DATE) AS month,
           row_number() OVER (PARTITION BY e.month_end, o.id ORDER BY
             date_updated_gmt DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
             type DESC NULLS LAST, parent_order_id DESC NULLS LAST, date_created_gmt DESC NULLS LAST) AS rn
    FROM month_ends e JOIN shop_orders o ON o.date_updated_gmt IS NULL OR timezone('UTC', o.date_updated_gmt) < e.month_end + INTERVAL 1 MONTH)
  WHERE rn = 1
),
refunds AS (SELECT month_end, parent_order_id AS id, sum(abs(total_amount)) AS refund FROM known WHERE type = 'shop_order_refund' GROUP BY 1, 2),
sums AS (
  SELECT m.month_end AS month, e.month_end, CAST(coalesce(sum(k.total_amount), 0) AS DECIMAL(38,8)) AS gross, CAST(coalesce(sum(r.refund), 0) AS DECIMAL(38,8)) AS refunds,
         count(k.id) AS orders
  FROM month_ends m JOIN month_ends e ON e.month_end >= m.month_end
  LEFT JOIN known k ON k.month_end = e.month_end AND k.month = m.month_end AND k.type = 'shop_order' AND k.status IN ('wc-completed', 'wc-processing', 'wc-on-hold', 'wc-refunded')
  LEFT JOIN refunds r ON r.month_end = e.month_end AND r.id = k.id GROUP BY 1, 2
)
SELECT month, last_day(month_end) AS known_at, gross, refunds, greatest(gross - refunds, 0) AS sales, orders,
       greatest(gross - refunds, 0) - lag(greatest(gross - refunds, 0)) OVER (PARTITION BY month ORDER BY month_end) AS restated
FROM sums"""

TRACKER_SESSIONS_SQL = _with(HITS_CTE) + """,
own AS (
  SELECT regexp_replace(lower(session_id), '[^a-z0-9_-]', '', 'g') AS session_id, id, action, page_url,
         date_trunc('second', timezone('UTC', received_at)) AS ts
  FROM tracker_hits WHERE NOT (action = 'page_view' AND is_admin)
),
gaps AS (SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY session_id ORDER BY ts, id), ts) AS gap FROM own WHERE session_id <> ''),
depth AS (SELECT v.session_id, max(s.step) AS step FROM validated v JOIN steps s USING (event_type) WHERE reject_reason IS NULL GROUP BY 1)
SELECT g.session_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) FILTER (WHERE action = 'page_view') AS page_views,
       (array_agg(page_url ORDER BY ts, id) FILTER (WHERE action = 'page_view'))[1] AS landing_url,
       coalesce(sum(gap) FILTER (WHERE gap <= 300), 0) AS active_seconds, count(*) FILTER (WHERE action = 'page_view') <= 1 AS is_bounce,
       CAST(coalesce(any_value(d.step), 0) AS INTEGER) AS deepest_step
FROM gaps g LEFT JOIN depth d USING (session_id) GROUP BY 1"""

DAILY_SALES_STREAM_SQL = _with(FACTS_CTE) + """
SELECT CAST(created_at AS DATE) AS day,
       CAST(greatest(coalesce(sum(total), 0) - sum(refund), 0) AS DECIMAL(38,8)) AS sales, count(*) AS orders
FROM facts WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1"""

HEARTBEAT_PRESENCE_STREAM_SQL = """
WITH beats AS (
  SELECT regexp_replace(lower(session_id), '[^a-z0-9_-]', '', 'g') AS session_id,
         date_trunc('second', timezone('UTC', received_at)) AS ts
  FROM tracker_hits WHERE action = 'heartbeat'
),
latest AS (SELECT session_id, max(ts) AS last_seen FROM beats WHERE session_id <> '' GROUP BY session_id)
SELECT session_id, last_seen FROM latest
WHERE last_seen >= (SELECT max(ts) FROM beats) - INTERVAL 300 SECOND"""

REFERENCE_SQL.update({
    "sales_by_region": SALES_BY_REGION_SQL,
    "country_labels": COUNTRY_LABELS_SQL,
    "classify_hits": CLASSIFY_HITS_SQL,
    "validate_events": VALIDATE_EVENTS_SQL,
    "funnel_counts": FUNNEL_COUNTS_SQL,
    "funnel_dropoff": FUNNEL_DROPOFF_SQL,
    "daily_funnel_counts": DAILY_FUNNEL_COUNTS_SQL,
    "session_funnel_summary": SESSION_FUNNEL_SUMMARY_SQL,
    "kpi_history": KPI_HISTORY_SQL,
    "segment_migration": SEGMENT_MIGRATION_SQL,
    "tracker_sessions": TRACKER_SESSIONS_SQL,
    "sales_restatements": SALES_RESTATEMENTS_SQL,
    "funnel_history": FUNNEL_HISTORY_SQL,
})
