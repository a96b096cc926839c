"""Plain-SQL statements of what several queries return, for testing them.

Each constant is standard SQL (run by an embedded engine in the tests) over
the source tables registered as views under their own names, with the
default run date 2026-06-01, as-of date 2026-05-31 and all six countries.
They restate the rules set-wise and independently of the DataFrame plans.
"""

from __future__ import annotations

_COUNTRIES = "('MY','TH','TW','ID','VN','PH')"
_T = "DATE '2026-06-01'"
_D = "DATE '2026-05-31'"

# Shared building blocks: scans, the held-back core rows, one supply row per day.
_BASE = f"""
core_scan AS (
  SELECT * FROM daily_core
  WHERE country IN {_COUNTRIES} AND contract_type IN ('B2C','B2B2C')
    AND day >= {_T} - INTERVAL 91 DAY
),
supply_scan AS (
  SELECT * FROM supply_info WHERE country IN {_COUNTRIES} AND day >= {_T} - INTERVAL 42 DAY
),
core AS (
  SELECT c.* FROM core_scan c
  JOIN (SELECT country, max(day) AS md FROM supply_scan GROUP BY country) m ON c.country = m.country
  WHERE c.day <= m.md
),
supply AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY country, sku_id, day
      ORDER BY sourcing_status NULLS LAST, supplier_id NULLS LAST, avg_lead_time NULLS LAST,
               stddev_lead_time NULLS LAST, supplier_name NULLS LAST, item_name NULLS LAST,
               model_name NULLS LAST, merchandiser NULLS LAST) AS rn
    FROM supply_scan)
  WHERE rn = 1
),
ledger AS (
  SELECT l.sku_id, l.reason AS pr_reason, l.quantity AS pr_quantity,
         CAST(to_timestamp(r.ctime) AT TIME ZONE 'UTC' AS DATE) AS pr_date, r.country,
         r.request_id AS pr_id, l.sourcing_status, r.status AS pr_status, r.status_text,
         o.order_id, o.status AS po_status,
         CAST(to_timestamp(o.ctime) AT TIME ZONE 'UTC' AS DATE) AS po_date,
         ol.confirmed_quantity AS po_quantity,
         CAST(to_timestamp(i.inbound_time) AT TIME ZONE 'UTC' AS DATE) AS inbound_time,
         i.quantity AS inbound_quantity, i.inbound_id
  FROM purchase_request r
  LEFT JOIN purchase_request_sku l ON r.id = l.pr_id
  LEFT JOIN purchase_order o ON r.request_id = o.request_id
  LEFT JOIN purchase_order_sku ol ON o.order_id = ol.order_id AND l.sku_id = ol.sku_id
  LEFT JOIN inbound_sku i ON i.order_id = o.order_id AND l.sku_id = i.sku_id
  WHERE r.country IN {_COUNTRIES}
),
kept_ledger AS (
  SELECT * FROM ledger WHERE pr_reason IS DISTINCT FROM 'Re-Inbound'
),
spine AS (
  SELECT country, sku_id,
         CASE WHEN bool_or(real_sales IS NOT DISTINCT FROM 'x') THEN 'n' ELSE 'y' END AS purchasable_today
  FROM core WHERE day = {_D} GROUP BY country, sku_id
),
sales AS (
  SELECT country, sku_id, day, CAST(sales AS HUGEINT) AS x FROM core
  WHERE sales IS NOT NULL AND real_sales IS DISTINCT FROM 'x'
)"""

_TRIMMED = f"""
stats30 AS (
  SELECT country, sku_id, count(*) AS n, sum(x) AS s, sum(x * x) AS ss
  FROM sales WHERE day BETWEEN {_D} - INTERVAL 29 DAY AND {_D} GROUP BY country, sku_id
),
trimmed AS (
  SELECT v.country, v.sku_id,
         avg(CAST(v.x AS DOUBLE)) FILTER (
           WHERE NOT (st.n * v.x > st.s AND (st.n * v.x - st.s) * (st.n * v.x - st.s) * (st.n - 1)
                      > 4 * st.n * (st.n * st.ss - st.s * st.s))) AS l30d_adis
  FROM sales v JOIN stats30 st ON v.country = st.country AND v.sku_id = st.sku_id
  WHERE v.day BETWEEN {_D} - INTERVAL 29 DAY AND {_D}
  GROUP BY v.country, v.sku_id
)"""

_VOLATILITY = f"""
stats85 AS (
  SELECT country, sku_id, count(*) AS n, sum(x) AS s,
         n * sum(x * x) - sum(x) * sum(x) AS spread,
         stddev_samp(CAST(x AS DOUBLE)) AS sd, avg(CAST(x AS DOUBLE)) AS m
  FROM sales WHERE day BETWEEN {_D} - INTERVAL 84 DAY AND {_D} GROUP BY country, sku_id
),
volatility AS (
  SELECT country, sku_id,
         CASE WHEN n = 1 OR spread = 0 THEN 0.0
              WHEN s = 0 THEN 7.0
              ELSE least(sd / m, 7.0) END AS vol_days_sales
  FROM stats85
)"""

_FLAGS = f"""
flags AS (
  SELECT country, sku_id,
    bool_or(po_status IN (1,2,3,5) AND po_date BETWEEN {_D} - INTERVAL 14 DAY AND {_D}
            AND (inbound_time IS NULL OR inbound_time > {_D})) AS po_busy,
    bool_or(pr_status IN (1,3,4) AND pr_date BETWEEN {_D} - INTERVAL 14 DAY AND {_D}
            AND (po_date IS NULL OR po_date > {_D})) AS pr_busy,
    bool_or(po_status IN (1,2,3,5) AND po_date BETWEEN {_D} - INTERVAL 14 DAY AND {_D}) AS po_gen,
    bool_or(pr_status IN (1,3,4) AND pr_date BETWEEN {_D} - INTERVAL 14 DAY AND {_D}) AS pr_gen
  FROM kept_ledger GROUP BY country, sku_id
)"""

TRIMMED_DEMAND_SQL = f"""
WITH {_BASE}, {_TRIMMED}
SELECT sp.country, sp.sku_id, t.l30d_adis
FROM spine sp LEFT JOIN trimmed t ON sp.country = t.country AND sp.sku_id = t.sku_id
"""

DEMAND_VOLATILITY_SQL = f"""
WITH {_BASE}, {_VOLATILITY}
SELECT sp.country, sp.sku_id, v.vol_days_sales
FROM spine sp LEFT JOIN volatility v ON sp.country = v.country AND sp.sku_id = v.sku_id
"""

IN_PROGRESS_FLAGS_SQL = f"""
WITH {_BASE}, {_FLAGS}
SELECT sp.country, sp.sku_id,
       CASE WHEN coalesce(f.pr_busy OR f.po_busy, false) THEN 'y' ELSE 'n' END AS pr_in_progress,
       CASE WHEN coalesce(f.po_busy, false) THEN 'y' ELSE 'n' END AS po_in_progress
FROM spine sp LEFT JOIN flags f ON sp.country = f.country AND sp.sku_id = f.sku_id
"""

GENERATED_FLAGS_SQL = f"""
WITH {_BASE}, {_FLAGS}
SELECT sp.country, sp.sku_id,
       CASE WHEN coalesce(f.pr_gen OR f.po_gen, false) THEN 'y' ELSE 'n' END AS pr_generated,
       CASE WHEN coalesce(f.po_gen, false) THEN 'y' ELSE 'n' END AS po_generated
FROM spine sp LEFT JOIN flags f ON sp.country = f.country AND sp.sku_id = f.sku_id
"""

REORDER_RECOMMENDATION_SQL = f"""
WITH {_BASE}, {_TRIMMED}, {_VOLATILITY}, {_FLAGS},
day_row AS (
  SELECT country, sku_id, max(be_stock) AS be_stock FROM core WHERE day = {_D} GROUP BY country, sku_id
),
inputs AS (
  SELECT sp.country, sp.sku_id, b.be_stock, t.l30d_adis, v.vol_days_sales,
         su.avg_lead_time, su.stddev_lead_time,
         coalesce(f.pr_busy OR f.po_busy, false) AS busy
  FROM spine sp
  JOIN supply su ON su.country = sp.country AND su.sku_id = sp.sku_id AND su.day = {_D}
  LEFT JOIN day_row b ON b.country = sp.country AND b.sku_id = sp.sku_id
  LEFT JOIN trimmed t ON t.country = sp.country AND t.sku_id = sp.sku_id
  LEFT JOIN volatility v ON v.country = sp.country AND v.sku_id = sp.sku_id
  LEFT JOIN flags f ON f.country = sp.country AND f.sku_id = sp.sku_id
  WHERE su.sourcing_status IS NOT NULL
),
decided AS (
  SELECT *,
    CASE WHEN be_stock = 0 THEN 0.0
         WHEN be_stock IS NULL OR l30d_adis IS NULL THEN NULL
         WHEN l30d_adis = 0 THEN CASE WHEN be_stock > 0 THEN 91.0 END
         ELSE be_stock / l30d_adis END AS coverage,
    CASE WHEN stddev_lead_time IS NULL AND vol_days_sales IS NULL THEN 0.0
         WHEN stddev_lead_time IS NULL THEN abs(vol_days_sales)
         ELSE sqrt(stddev_lead_time * stddev_lead_time + vol_days_sales * vol_days_sales) END AS safety_stock
  FROM inputs
)
SELECT country, sku_id, l30d_adis, coverage, safety_stock,
       3 + safety_stock + coalesce(avg_lead_time, 0) AS reorder_point,
       CASE WHEN busy OR coalesce(coverage > 3 + safety_stock + coalesce(avg_lead_time, 0), false)
            THEN 'no' ELSE 'yes' END AS reorder_recommendation
FROM decided
"""

SCAN_DAILY_CORE_SQL = f"""
WITH {_BASE}
SELECT sku_id, day, country, contract_type, category, shopid, sales, flash_sales, real_sales, be_stock,
       l30d_forecast
FROM core_scan
"""

SCAN_SUPPLY_INFO_SQL = f"""
WITH {_BASE}
SELECT * FROM supply_scan
"""

SCAN_STOCK_MART_SQL = f"""
SELECT * FROM stock_mart WHERE country IN {_COUNTRIES} AND day >= {_T} - INTERVAL 91 DAY
"""

SCAN_CATEGORY_MAP_SQL = f"""
SELECT * FROM category_map WHERE country IN {_COUNTRIES}
"""

ALIGN_TO_COMMON_DATE_SQL = f"""
WITH {_BASE}
SELECT sku_id, day, country, contract_type, category, shopid, sales, flash_sales, real_sales, be_stock,
       l30d_forecast
FROM core
"""

PURCHASABLE_FLAG_SQL = f"""
WITH {_BASE}
SELECT country, sku_id, purchasable_today FROM spine
"""

DEDUPE_SUPPLY_INFO_SQL = f"""
WITH {_BASE}
SELECT sku_id, day, country, supplier_id, supplier_name, item_name, model_name, merchandiser,
       sourcing_status, avg_lead_time, stddev_lead_time
FROM supply
"""

PROCUREMENT_LEDGER_SQL = f"""
WITH {_BASE}
SELECT * FROM ledger
"""

LAST_REQUEST_SQL = f"""
WITH {_BASE},
cand AS (
  SELECT country, sku_id, pr_date, pr_id, pr_quantity,
         row_number() OVER (PARTITION BY country, sku_id
                            ORDER BY pr_date DESC, pr_id DESC, pr_quantity DESC NULLS LAST) AS rn
  FROM kept_ledger
  WHERE pr_status IN (1,3,4) AND pr_date BETWEEN {_D} - INTERVAL 84 DAY AND {_D}
    AND (po_status IN (1,2,3,5) OR po_date IS NULL)
)
SELECT sp.country, sp.sku_id, c.pr_date AS pr_creation_date, c.pr_id AS last_pr_id, c.pr_quantity AS incoming_stock
FROM spine sp LEFT JOIN cand c ON c.country = sp.country AND c.sku_id = sp.sku_id AND c.rn = 1
"""

LAST_ORDER_SQL = f"""
WITH {_BASE},
cand AS (
  SELECT country, sku_id, po_date, order_id,
         row_number() OVER (PARTITION BY country, sku_id ORDER BY po_date DESC, order_id DESC) AS rn
  FROM kept_ledger
  WHERE po_status IN (1,2,3,5) AND po_date BETWEEN {_D} - INTERVAL 84 DAY AND {_D}
)
SELECT sp.country, sp.sku_id, c.po_date AS po_creation_date, c.order_id AS last_order_id
FROM spine sp LEFT JOIN cand c ON c.country = sp.country AND c.sku_id = sp.sku_id AND c.rn = 1
"""

LAST_REJECTED_REQUEST_SQL = f"""
WITH {_BASE},
r AS (
  SELECT country, sku_id, max(pr_date) AS last_rejected_pr_date FROM kept_ledger
  WHERE pr_status IN (2,5,6) AND pr_date < {_D} GROUP BY country, sku_id
)
SELECT sp.country, sp.sku_id, r.last_rejected_pr_date
FROM spine sp LEFT JOIN r ON r.country = sp.country AND r.sku_id = sp.sku_id
"""

LAST_INBOUND_DATE_SQL = f"""
WITH {_BASE},
r AS (
  SELECT country, sku_id, max(inbound_time) AS last_inbound_date FROM kept_ledger
  WHERE pr_status = 4 AND po_status IN (2,3,5) AND pr_date < {_D} AND inbound_quantity IS DISTINCT FROM 0
    AND sku_id IS NOT NULL AND pr_reason IS NOT NULL AND pr_quantity IS NOT NULL AND pr_date IS NOT NULL
    AND country IS NOT NULL AND pr_id IS NOT NULL AND sourcing_status IS NOT NULL AND status_text IS NOT NULL
    AND order_id IS NOT NULL AND po_date IS NOT NULL AND po_quantity IS NOT NULL AND inbound_time IS NOT NULL
    AND inbound_id IS NOT NULL
  GROUP BY country, sku_id
)
SELECT sp.country, sp.sku_id, r.last_inbound_date
FROM spine sp LEFT JOIN r ON r.country = sp.country AND r.sku_id = sp.sku_id
"""

CANCELLED_FLAG_SQL = f"""
WITH {_BASE},
r AS (
  SELECT country, sku_id, bool_or(pr_status IN (2,4,5,6) AND pr_date BETWEEN {_D} - INTERVAL 13 DAY AND {_D}) AS c
  FROM kept_ledger GROUP BY country, sku_id
)
SELECT sp.country, sp.sku_id, CASE WHEN coalesce(r.c, false) THEN 'yes' ELSE 'no' END AS cancelled_pr_po
FROM spine sp LEFT JOIN r ON r.country = sp.country AND r.sku_id = sp.sku_id
"""

FULFILLMENT_RATE_SQL = f"""
WITH {_BASE}
SELECT country, sku_id, pr_id, order_id,
       CAST(sum(inbound_quantity) AS DOUBLE) / nullif(CAST(sum(pr_quantity) AS DOUBLE), 0) AS fulfillment_pct
FROM kept_ledger
WHERE inbound_quantity IS NOT NULL AND country IS NOT NULL AND sku_id IS NOT NULL AND pr_id IS NOT NULL
  AND order_id IS NOT NULL
GROUP BY country, sku_id, pr_id, order_id
"""

SKU_PURCHASE_TYPE_SQL = f"""
SELECT country, sku_id, min(purchase_type) AS purchase_type
FROM supplier_sku
WHERE country IN {_COUNTRIES} AND CAST(to_timestamp(ctime) AT TIME ZONE 'UTC' AS DATE) <= {_T}
GROUP BY country, sku_id
"""

FLASH_RESERVED_STOCK_SQL = f"""
SELECT country, CAST(itemid AS VARCHAR) || '_' || CAST(modelid AS VARCHAR) AS sku_id,
       CAST(sum(stock) AS BIGINT) AS reserved_stock
FROM flash_sale_item
WHERE country IN {_COUNTRIES} AND CAST(to_timestamp(start_time) AT TIME ZONE 'UTC' AS DATE) > {_T}
GROUP BY 1, 2
"""

STOCK_ON_DATE_SQL = f"""
SELECT DISTINCT country, sku_id, color, stock_on_hand, cogs
FROM stock_mart WHERE country IN {_COUNTRIES} AND day = {_D}
"""

SALES_90D_SQL = f"""
WITH {_BASE}
SELECT country, sku_id, CAST(coalesce(sum(sales), 0) + coalesce(sum(flash_sales), 0) AS BIGINT) AS total_90d_sales
FROM core WHERE day BETWEEN {_D} - INTERVAL 89 DAY AND {_D}
GROUP BY country, sku_id
"""

COVERAGE_ON_DATE_SQL = f"""
WITH {_BASE},
r AS (SELECT country, sku_id, day, max(be_stock) AS b FROM core GROUP BY country, sku_id, day),
v AS (
  SELECT c.country, c.sku_id, c.day, any_value(r.b) AS b,
         max(c.l30d_forecast) FILTER (WHERE c.be_stock = r.b) AS f
  FROM core c JOIN r ON c.country = r.country AND c.sku_id = r.sku_id AND c.day = r.day
  GROUP BY c.country, c.sku_id, c.day
)
SELECT country, sku_id, day,
  CASE WHEN b = 0 THEN 0.0
       WHEN b IS NULL OR f IS NULL THEN NULL
       WHEN f = 0 THEN CASE WHEN b > 0 THEN 91.0 END
       ELSE b / f END AS coverage
FROM v
"""

STOCK_COLOR_FLAG_SQL = f"""
WITH {_BASE},
bad AS (
  SELECT DISTINCT country, sku_id FROM stock_mart
  WHERE country IN {_COUNTRIES} AND day >= {_T} - INTERVAL 91 DAY
    AND day BETWEEN {_D} - INTERVAL 6 DAY AND {_D} AND color IN ('Grey','Black','Red')
)
SELECT sp.country, sp.sku_id, CASE WHEN b.sku_id IS NULL THEN 'no' ELSE 'yes' END AS red_black_grey_lst_wk
FROM spine sp LEFT JOIN bad b ON b.country = sp.country AND b.sku_id = sp.sku_id
"""

SELLABLE_STOCK_SQL = f"""
WITH {_BASE},
soh AS (
  SELECT country, sku_id, min(stock_on_hand) AS h FROM stock_mart
  WHERE country IN {_COUNTRIES} AND day = {_D} GROUP BY country, sku_id
),
res AS ({FLASH_RESERVED_STOCK_SQL})
SELECT sp.country, sp.sku_id, coalesce(s.h, 0) AS stock_on_hand, r.reserved_stock,
       CASE WHEN coalesce(s.h, 0) = 0 THEN 0 ELSE greatest(s.h - coalesce(r.reserved_stock, 0), 0) END
         AS sellable_stock
FROM spine sp
LEFT JOIN soh s ON s.country = sp.country AND s.sku_id = sp.sku_id
LEFT JOIN res r ON r.country = sp.country AND r.sku_id = sp.sku_id
"""

LATEST_SNAPSHOT_DATE_SQL = f"""
SELECT country, max(day) AS latest_day FROM daily_core WHERE country IN {_COUNTRIES} GROUP BY country
"""

LEDGER_LABELS_SQL = f"""
WITH {_BASE},
p AS (
  SELECT *, CASE WHEN pr_quantity IS NOT NULL AND pr_reason IS NOT NULL AND pr_id IS NOT NULL
                 THEN CAST(pr_quantity AS VARCHAR) || '_' || pr_reason || '_' || pr_id END AS pivot_value
  FROM kept_ledger
)
SELECT country, sku_id, pr_id, order_id, pivot_value,
  CASE WHEN pivot_value IS NOT NULL THEN
    pivot_value || '_' || coalesce(order_id, 'n.a.') || '_' || coalesce(CAST(inbound_quantity AS VARCHAR), 'n.a.')
    || '_' || coalesce(CAST(po_quantity AS VARCHAR), 'n.a.') || '_' || coalesce(strftime(pr_date, '%Y-%m-%d'), 'n.a.')
  END AS color_value
FROM p
"""

OOS_BEFORE_WINDOW_SQL = f"""
WITH {_BASE},
last_day AS (
  SELECT country, sku_id, max(day) AS d FROM core WHERE day < {_T} - INTERVAL 28 DAY GROUP BY country, sku_id
),
flag AS (
  SELECT c.country, c.sku_id, max(CASE WHEN c.real_sales IS NOT DISTINCT FROM 'x' THEN 1 ELSE 0 END) AS f
  FROM core c JOIN last_day l ON c.country = l.country AND c.sku_id = l.sku_id AND c.day = l.d
  GROUP BY c.country, c.sku_id
)
SELECT s.country, s.sku_id, CAST(f.f AS INTEGER) AS previous_date_oos
FROM (SELECT DISTINCT country, sku_id FROM core) s
LEFT JOIN flag f ON f.country = s.country AND f.sku_id = s.sku_id
"""

DAYS_SINCE_PURCHASABLE_SQL = f"""
WITH {_BASE},
lp AS (
  SELECT country, sku_id, max(day) AS d FROM core
  WHERE day <= {_D} AND real_sales IS DISTINCT FROM 'x' GROUP BY country, sku_id
),
j AS (
  SELECT sp.country, sp.sku_id, lp.d AS last_purchasable_date FROM spine sp
  LEFT JOIN lp ON lp.country = sp.country AND lp.sku_id = sp.sku_id
),
e AS (SELECT country, min(last_purchasable_date) AS e FROM j GROUP BY country)
SELECT j.country, j.sku_id, j.last_purchasable_date,
       CAST(date_diff('day', coalesce(j.last_purchasable_date, e.e), {_D}) AS INTEGER) AS days_since_purchasable
FROM j JOIN e ON e.country = j.country
"""

ORGANIC_SALES_SQL = f"""
WITH {_BASE},
st AS (
  SELECT country, sku_id, count(*) AS n, sum(x) AS s, sum(x * x) AS ss FROM sales
  WHERE day BETWEEN {_D} - INTERVAL 30 DAY AND {_D} GROUP BY country, sku_id
),
v AS (SELECT country, sku_id, max(sales) AS v FROM core WHERE day = {_D} GROUP BY country, sku_id)
SELECT sp.country, sp.sku_id,
  CASE WHEN v.v IS NOT NULL AND st.n >= 2 AND st.n * v.v > st.s
            AND (st.n * v.v - st.s) * (st.n * v.v - st.s) * (st.n - 1) > 4 * st.n * (st.n * st.ss - st.s * st.s)
       THEN 0 ELSE v.v END AS organic_sales
FROM spine sp
LEFT JOIN v ON v.country = sp.country AND v.sku_id = sp.sku_id
LEFT JOIN st ON st.country = sp.country AND st.sku_id = sp.sku_id
"""

STOCKOUT_ONSETS_SQL = f"""
WITH {_BASE},
r AS (SELECT DISTINCT country, sku_id, day, real_sales FROM core WHERE day >= {_D} - INTERVAL 27 DAY),
l AS (
  SELECT *, lag(real_sales) OVER (PARTITION BY country, sku_id ORDER BY day, real_sales NULLS FIRST) AS prev
  FROM r
)
SELECT DISTINCT country, sku_id, day AS onset_day FROM l
WHERE real_sales = 'x' AND prev IS NOT NULL AND prev <> 'x'
"""

SUPPLIER_LEAD_TIME_SQL = f"""
WITH {_BASE},
r AS (
  SELECT country, supplier_id, avg_lead_time,
         row_number() OVER (PARTITION BY country, supplier_id ORDER BY day DESC, sku_id) AS rn
  FROM supply WHERE supplier_id IS NOT NULL
)
SELECT country, supplier_id, avg_lead_time FROM r WHERE rn = 1
"""

REORDER_PLAN_SQL = f"""
WITH {_BASE}, decided AS ({REORDER_RECOMMENDATION_SQL}),
stock AS (SELECT country, sku_id, max(be_stock) AS be_stock FROM core WHERE day = {_D} GROUP BY country, sku_id),
cost AS (SELECT country, sku_id, min(cogs) AS cogs FROM stock_mart WHERE day = {_D} GROUP BY country, sku_id),
lines AS (
  SELECT r.country, r.sku_id, u.supplier_id, u.supplier_name,
         CAST(greatest(ceil(r.reorder_point * r.l30d_adis - b.be_stock - 0.000001), 0)
              + CASE WHEN r.reorder_point * r.l30d_adis - b.be_stock IS NULL THEN NULL ELSE 0 END AS BIGINT) AS units, c.cogs
  FROM decided r
  JOIN supply u ON u.country = r.country AND u.sku_id = r.sku_id AND u.day = {_D} AND u.sourcing_status = 0
  LEFT JOIN stock b ON b.country = r.country AND b.sku_id = r.sku_id
  LEFT JOIN cost c ON c.country = r.country AND c.sku_id = r.sku_id
  WHERE r.reorder_recommendation = 'yes'
)
SELECT *, units * cogs AS cost FROM lines
"""

# Unmet demand up to a day is the most by which demand has ever exceeded supply until then.
PROJECTED_STOCKOUTS_SQL = f"""
WITH {_BASE}, decided AS ({REORDER_RECOMMENDATION_SQL}),
stock AS (SELECT country, sku_id, max(be_stock) AS be_stock FROM core WHERE day = {_D} GROUP BY country, sku_id),
skus AS (
  SELECT r.country, r.sku_id, greatest(coalesce(b.be_stock, 0), 0) AS opening,
         greatest(coalesce(r.l30d_adis, 0), 0) AS demand, greatest(coalesce(u.avg_lead_time, 0), 0) AS lead
  FROM decided r JOIN stock b USING (country, sku_id)
  JOIN supply u ON u.country = r.country AND u.sku_id = r.sku_id AND u.day = {_D}
),
arrivals AS (
  SELECT country, sku_id, greatest(o.po_date + CAST(ceil(lead) AS INT), {_T}) AS day, o.units
  FROM (
    SELECT country, sku_id, order_id, max(po_date) AS po_date, coalesce(max(po_quantity), 0) AS units
    FROM kept_ledger k
    WHERE po_status IN (1, 2, 3, 5) AND po_date BETWEEN {_D} - INTERVAL 84 DAY AND {_D}
      AND NOT EXISTS (SELECT 1 FROM kept_ledger i WHERE i.country = k.country AND i.sku_id = k.sku_id
                      AND i.order_id = k.order_id AND i.inbound_time <= {_D})
    GROUP BY country, sku_id, order_id
  ) o JOIN skus USING (country, sku_id)
),
days AS (
  SELECT s.*, t.n, {_T} + CAST(t.n AS INT) AS day,
         coalesce((SELECT sum(units) FROM arrivals a WHERE a.country = s.country AND a.sku_id = s.sku_id
                   AND a.day <= {_T} + CAST(t.n AS INT)), 0) AS arrived
  FROM skus s, range(60) t(n)
),
ends AS (
  SELECT country, sku_id, any_value(opening) AS opening, any_value(demand) AS demand, max(arrived) AS incoming,
         greatest(max(demand * (n + 1) - opening - arrived), 0) AS unmet,
         min(CASE WHEN demand * (n + 1) - opening - arrived > 0.000001 THEN day END) AS stockout_date
  FROM days GROUP BY country, sku_id
)
SELECT country, sku_id, CAST(incoming AS BIGINT) AS incoming_units, CAST(stockout_date AS DATE) AS stockout_date, CAST(unmet AS DOUBLE) AS unmet_units,
       CAST(opening + incoming + unmet - 60 * demand AS DOUBLE) AS closing_stock
FROM ends
"""

OVERDUE_ORDERS_SQL = f"""
WITH {_BASE},
live AS (
  SELECT order_id, CAST(to_timestamp(max(ctime)) AT TIME ZONE 'UTC' AS DATE) AS po_date
  FROM purchase_order WHERE status IN (1, 2, 3, 5) GROUP BY order_id
),
ordered AS (
  SELECT order_id, sku_id, CAST(coalesce(sum(confirmed_quantity), 0) AS BIGINT) AS ordered_units
  FROM (SELECT DISTINCT * FROM purchase_order_sku) GROUP BY order_id, sku_id
),
received AS (
  SELECT order_id, sku_id, CAST(sum(quantity) AS BIGINT) AS n
  FROM (SELECT DISTINCT * FROM inbound_sku WHERE to_timestamp(inbound_time) AT TIME ZONE 'UTC' < {_T}) GROUP BY order_id, sku_id
),
lines AS (
  SELECT u.country, o.order_id, o.sku_id, u.supplier_id, u.supplier_name, l.po_date,
         l.po_date + CAST(ceil(u.avg_lead_time) AS INT) AS due_date, o.ordered_units, coalesce(r.n, 0) AS received_units
  FROM ordered o JOIN live l USING (order_id)
  JOIN supply u ON u.sku_id = o.sku_id AND u.day = {_D}
  LEFT JOIN received r ON r.order_id = o.order_id AND r.sku_id = o.sku_id
)
SELECT country, order_id, sku_id, supplier_id, supplier_name, po_date, due_date,
       CAST({_T} - due_date AS INT) AS days_overdue, ordered_units, received_units
FROM lines WHERE received_units < ordered_units AND (due_date IS NULL OR due_date < {_T})
"""

STOCK_AGEING_SQL = f"""
WITH held AS (
  SELECT country, sku_id, min(stock_on_hand) AS stock, min(cogs) AS cogs
  FROM stock_mart WHERE day = {_D} AND country IN {_COUNTRIES} GROUP BY country, sku_id HAVING min(stock_on_hand) > 0
),
receipts AS (
  SELECT sku_id, CAST(to_timestamp(inbound_time) AT TIME ZONE 'UTC' AS DATE) AS day, sum(quantity) AS q
  FROM (SELECT DISTINCT * FROM inbound_sku) WHERE quantity > 0 AND to_timestamp(inbound_time) AT TIME ZONE 'UTC' < {_T} GROUP BY ALL
),
layers AS (
  SELECT h.*, r.day, least(r.q, h.stock - coalesce((SELECT sum(q) FROM receipts n WHERE n.sku_id = r.sku_id AND n.day > r.day), 0)) AS units
  FROM held h JOIN receipts r USING (sku_id)
  UNION ALL
  SELECT h.*, NULL, h.stock - coalesce((SELECT sum(q) FROM receipts r WHERE r.sku_id = h.sku_id), 0) FROM held h
)
SELECT country, sku_id, CAST(day AS DATE) AS received_date, CAST({_D} - CAST(day AS DATE) AS INT) AS age_days,
       CAST(units AS BIGINT) AS units, CAST(units AS BIGINT) * cogs AS value
FROM layers WHERE units > 0
"""

UNPLACED_PURCHASE_ROWS_SQL = """
WITH reached AS (
  SELECT o.order_id, l.sku_id FROM purchase_order o JOIN purchase_request r USING (request_id) JOIN purchase_request_sku l ON l.pr_id = r.id
),
lost AS (
  SELECT 'purchase_order_sku' AS source, order_id, order_id AS doc_id, sku_id, confirmed_quantity AS units FROM purchase_order_sku
  UNION ALL SELECT 'inbound_sku', order_id, inbound_id, sku_id, quantity FROM inbound_sku
)
SELECT 'purchase_request_sku' AS source, 'unknown_request' AS reason, CAST(pr_id AS VARCHAR) AS doc_id, sku_id, quantity AS units
FROM purchase_request_sku l WHERE NOT EXISTS (SELECT 1 FROM purchase_request r WHERE r.id = l.pr_id)
UNION ALL
SELECT 'purchase_order', 'unknown_request', order_id, NULL, NULL
FROM purchase_order o WHERE NOT EXISTS (SELECT 1 FROM purchase_request r WHERE r.request_id = o.request_id)
UNION ALL
SELECT source,
       CASE WHEN NOT EXISTS (SELECT 1 FROM purchase_order o WHERE o.order_id = t.order_id) THEN 'unknown_order'
            WHEN NOT EXISTS (SELECT 1 FROM purchase_order o JOIN purchase_request r USING (request_id) WHERE o.order_id = t.order_id)
            THEN 'unknown_request' ELSE 'sku_not_requested' END,
       doc_id, sku_id, units
FROM lost t WHERE NOT EXISTS (SELECT 1 FROM reached p WHERE p.order_id = t.order_id AND p.sku_id = t.sku_id)
"""
