"""Reference SQL (DuckDB) for the order-export jobs.

Each constant states, over a view named ``shop_orders`` (and
``category_codes``), what one job returns.  The test-suite runs them in
DuckDB and compares with the Spark jobs.  The shared CTEs spell out the
parsing and the three cleanings once.
"""

# Unicode white space for RE2 (DuckDB's regex engine).
_WS = r"[\s\p{Z}\x{85}\x{0B}]"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trimmed(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(col: str) -> str:
    t = _trimmed(col)
    return f"CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END"


_DATE = ("CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
         "THEN TRY_CAST(order_date AS DATE) END")

TYPED_CTE = f"""
typed AS (
    SELECT order_id, {_DATE} AS order_date, region, category,
           {_number('quantity')} AS quantity, {_number('unit_price')} AS unit_price,
           {_number('discount')} AS discount
    FROM shop_orders
)"""

LIGHT_CTE = f"""
light_base AS (
    SELECT order_id, order_date, region, category, {_number('quantity')} AS quantity,
           CASE WHEN {_number('unit_price')} > 0 THEN {_number('unit_price')} END AS unit_price,
           COALESCE({_number('discount')}, 0.0) AS discount
    FROM shop_orders
),
light_median AS (
    SELECT category, median(unit_price) AS m FROM light_base
    WHERE category IS NOT NULL GROUP BY category
),
light AS (
    SELECT order_id, order_date,
           CASE WHEN region IS NULL OR region = '' THEN 'Unknown' ELSE region END AS region,
           category, quantity, COALESCE(unit_price, m) AS unit_price, discount,
           quantity * COALESCE(unit_price, m) * (1 - discount) AS sales_amount
    FROM light_base LEFT JOIN light_median USING (category)
)"""

STRICT_CTE = TYPED_CTE + """,
strict_base AS (
    SELECT order_id, order_date,
           CASE WHEN region IS NULL OR region = '' THEN 'Unknown' ELSE region END AS region,
           COALESCE(category, 'Unknown') AS category,
           CASE WHEN quantity > 0 THEN quantity END AS quantity,
           CASE WHEN unit_price > 0 THEN unit_price END AS unit_price,
           LEAST(GREATEST(COALESCE(discount, 0.0), 0.0), 1.0) AS discount
    FROM typed
),
strict_median AS (SELECT category, median(unit_price) AS m FROM strict_base GROUP BY category),
strict_fill AS (
    SELECT b.order_id, b.order_date, b.region, b.category, b.quantity,
           COALESCE(b.unit_price, s.m) AS unit_price, b.discount
    FROM strict_base b LEFT JOIN strict_median s USING (category)
),
strict AS (
    SELECT order_id, order_date, region, category, quantity, unit_price, discount,
           quantity * unit_price * (1 - discount) AS sales_amount
    FROM (SELECT * REPLACE (COALESCE(unit_price, (SELECT median(unit_price) FROM strict_fill))
                            AS unit_price) FROM strict_fill)
    WHERE order_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
)"""

FULL_CTE = TYPED_CTE + f""",
full_base AS (
    SELECT order_id, order_date, region, category, quantity,
           CASE WHEN unit_price > 0 THEN unit_price END AS unit_price, discount
    FROM typed
),
full_median AS (
    SELECT category, median(unit_price) AS mp, median(quantity) AS mq FROM full_base
    WHERE category IS NOT NULL GROUP BY category
),
full_imputed AS (
    SELECT order_id, order_date,
           CASE WHEN region IS NULL OR regexp_full_match(region, '{_WS}*') THEN 'Unknown'
                ELSE region END AS region,
           category, COALESCE(quantity, mq) AS quantity, COALESCE(unit_price, mp) AS unit_price,
           COALESCE(discount, 0.0) AS discount
    FROM full_base LEFT JOIN full_median USING (category)
),
quartiles AS (
    SELECT quantile_cont(quantity, 0.25) AS q1q, quantile_cont(quantity, 0.75) AS q3q,
           quantile_cont(unit_price, 0.25) AS q1p, quantile_cont(unit_price, 0.75) AS q3p
    FROM full_imputed
),
fences AS (
    SELECT q1q, q3q, q1q - 1.5 * (q3q - q1q) AS loq, q3q + 1.5 * (q3q - q1q) AS hiq,
           q1p, q3p, q1p - 1.5 * (q3p - q1p) AS lop, q3p + 1.5 * (q3p - q1p) AS hip
    FROM quartiles
),
full_capped AS (
    SELECT f.*, f.quantity AS quantity_before_winsor, f.unit_price AS unit_price_before_winsor,
           CASE WHEN f.quantity < loq THEN loq WHEN f.quantity > hiq THEN hiq ELSE f.quantity END AS q_cap,
           CASE WHEN f.unit_price < lop THEN lop WHEN f.unit_price > hip THEN hip
                ELSE f.unit_price END AS p_cap
    FROM full_imputed f, fences
),
full_clean AS (
    SELECT order_id, order_date,
           COALESCE(strftime(order_date, '%Y-%m-%d'), 'Unknown') AS order_date_display,
           region, category, CAST(round_even(q_cap, 0) AS BIGINT) AS quantity,
           p_cap AS unit_price, discount, quantity_before_winsor, unit_price_before_winsor,
           round_even(round_even(q_cap, 0) * p_cap * (1 - discount) * 100, 0) / 100 AS sales_amount,
           CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(month(order_date) AS INTEGER) AS order_month
    FROM full_capped
)"""

SALES_TYPED_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed"
SALES_CLEAN_LIGHT_SQL = f"WITH {LIGHT_CTE} SELECT * FROM light"
SALES_CLEAN_STRICT_SQL = f"WITH {STRICT_CTE} SELECT * FROM strict"
SALES_CLEAN_FULL_SQL = f"WITH {FULL_CTE} SELECT * FROM full_clean"

REGION_VALUE_COUNTS_SQL = "SELECT region, COUNT(*) AS rows FROM shop_orders GROUP BY region"

PROFILE_NULLS_SQL = f"""WITH {TYPED_CTE}
SELECT * FROM (
    SELECT 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id IS NULL) AS null_count FROM typed
    UNION ALL SELECT 'order_date', COUNT(*) FILTER (WHERE order_date IS NULL) FROM typed
    UNION ALL SELECT 'region', COUNT(*) FILTER (WHERE region IS NULL) FROM typed
    UNION ALL SELECT 'category', COUNT(*) FILTER (WHERE category IS NULL) FROM typed
    UNION ALL SELECT 'quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM typed
    UNION ALL SELECT 'unit_price', COUNT(*) FILTER (WHERE unit_price IS NULL) FROM typed
    UNION ALL SELECT 'discount', COUNT(*) FILTER (WHERE discount IS NULL) FROM typed
)"""


def _numeric_profile(col: str) -> str:
    return (f"SELECT '{col}' AS column_name, COUNT({col}) AS count, AVG({col}) AS mean, "
            f"STDDEV_SAMP({col}) AS std, MIN({col}) AS min, quantile_cont({col}, 0.25) AS p25, "
            f"quantile_cont({col}, 0.5) AS p50, quantile_cont({col}, 0.75) AS p75, "
            f"MAX({col}) AS max FROM typed")


PROFILE_NUMERIC_SQL = (f"WITH {TYPED_CTE} " + " UNION ALL ".join(
    _numeric_profile(c) for c in ("quantity", "unit_price", "discount")))

PROFILE_CHECKS_SQL = f"""WITH {TYPED_CTE}
SELECT MIN(order_date) AS earliest_date, MAX(order_date) AS latest_date,
       MIN(quantity) AS min_quantity, MAX(quantity) AS max_quantity,
       MIN(unit_price) AS min_unit_price, MAX(unit_price) AS max_unit_price,
       COUNT(*) FILTER (WHERE unit_price IS NULL) AS missing_unit_price,
       COUNT(*) FILTER (WHERE unit_price <= 0) AS non_positive_unit_price,
       COUNT(*) FILTER (WHERE order_date IS NULL) AS missing_date,
       COUNT(*) FILTER (WHERE region IS NULL OR regexp_full_match(region, '{_WS}*')) AS blank_region
FROM typed"""

PROFILE_BEFORE_AFTER_SQL = f"""WITH {FULL_CTE}
SELECT 'raw' AS stage, COUNT(*) AS rows, COUNT(*) FILTER (WHERE region IS NULL) AS null_region,
       COUNT(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
       COUNT(*) FILTER (WHERE unit_price IS NULL) AS null_unit_price,
       MAX(quantity) AS max_quantity, MIN(unit_price) AS min_unit_price FROM typed
UNION ALL
SELECT 'cleaned', COUNT(*), COUNT(*) FILTER (WHERE region = 'Unknown'),
       COUNT(*) FILTER (WHERE quantity IS NULL), COUNT(*) FILTER (WHERE unit_price IS NULL),
       CAST(MAX(quantity) AS DOUBLE), MIN(unit_price) FROM full_clean"""

CATEGORY_PRICE_MEDIAN_SQL = f"""WITH {TYPED_CTE}
SELECT category, median(CASE WHEN unit_price > 0 THEN unit_price END) AS median_unit_price
FROM typed WHERE category IS NOT NULL GROUP BY category"""

SALES_IQR_FENCES_SQL = f"""WITH {FULL_CTE}
SELECT 'quantity' AS column_name, q1q AS q1, q3q AS q3, loq AS lower_fence, hiq AS upper_fence,
       (SELECT COUNT(*) FROM full_capped WHERE quantity_before_winsor < loq
                                           OR quantity_before_winsor > hiq) AS outlier_count,
       (SELECT COUNT(*) FROM full_capped WHERE q_cap < loq OR q_cap > hiq) AS remaining_count
FROM fences
UNION ALL
SELECT 'unit_price', q1p, q3p, lop, hip,
       (SELECT COUNT(*) FROM full_capped WHERE unit_price_before_winsor < lop
                                           OR unit_price_before_winsor > hip),
       (SELECT COUNT(*) FROM full_capped WHERE p_cap < lop OR p_cap > hip)
FROM fences"""

WINSORIZE_CHANGED_ROWS_SQL = f"""WITH {FULL_CTE}
SELECT order_id, quantity_before_winsor AS quantity_before, q_cap AS quantity_after,
       unit_price_before_winsor AS unit_price_before, p_cap AS unit_price_after
FROM full_capped
WHERE quantity_before_winsor IS DISTINCT FROM q_cap OR unit_price_before_winsor IS DISTINCT FROM p_cap"""

REGION_CATEGORY_SUMMARY_SQL = f"""WITH {FULL_CTE}
SELECT region, category, COUNT(*) AS order_count,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity,
       round_even(AVG(unit_price) * 100, 0) / 100 AS average_unit_price,
       round_even(AVG(discount) * 10000, 0) / 10000 AS average_discount,
       round_even(COALESCE(SUM(sales_amount), 0) * 100, 0) / 100 AS total_sales
FROM full_clean WHERE category IS NOT NULL GROUP BY region, category"""

SALES_PIVOT_SQL = f"""WITH {FULL_CTE},
base AS (SELECT region, category, sales_amount FROM full_clean WHERE category IS NOT NULL),
r AS (SELECT DISTINCT region FROM base UNION ALL SELECT 'Total'),
c AS (SELECT DISTINCT category FROM base UNION ALL SELECT 'Total')
SELECT r.region, c.category,
       round_even(COALESCE((SELECT SUM(b.sales_amount) FROM base b
                            WHERE (r.region = 'Total' OR b.region = r.region)
                              AND (c.category = 'Total' OR b.category = c.category)), 0) * 100, 0) / 100
           AS total_sales
FROM r, c"""

SALES_BY_REGION_AND_CATEGORY_SQL = f"""WITH {FULL_CTE}
SELECT CASE WHEN GROUPING(region) = 1 THEN 'Total' ELSE region END AS region,
       CASE WHEN GROUPING(category) = 1 THEN 'Total' ELSE category END AS category,
       round_even(COALESCE(SUM(sales_amount), 0) * 100, 0) / 100 AS total_sales
FROM full_clean WHERE category IS NOT NULL GROUP BY CUBE (region, category)"""

CATEGORY_GROUP_SUMMARY_SQL = f"""WITH {FULL_CTE}
SELECT k.category_group, COUNT(*) AS order_count,
       CAST(COALESCE(SUM(f.quantity), 0) AS BIGINT) AS total_quantity,
       round_even(COALESCE(SUM(f.sales_amount), 0) * 100, 0) / 100 AS total_sales
FROM full_clean f JOIN category_codes k ON f.category = k.category
GROUP BY k.category_group"""

CATEGORY_LOOKUP_MATCH_SQL = f"""WITH {FULL_CTE}
SELECT COUNT(*) FILTER (WHERE k.category IS NOT NULL) AS matched_rows,
       COUNT(*) FILTER (WHERE k.category IS NULL) AS unmatched_rows
FROM full_clean f LEFT JOIN category_codes k ON f.category = k.category"""

CATEGORY_SALES_SQL = f"""WITH {LIGHT_CTE}
SELECT category, COUNT(*) AS orders, COALESCE(SUM(quantity), 0.0) AS quantity,
       round_even(COALESCE(SUM(sales_amount), 0.0) * 100, 0) / 100 AS sales
FROM light WHERE category IS NOT NULL GROUP BY category"""

SALES_KPIS_SQL = f"""WITH {LIGHT_CTE}
SELECT COUNT(*) AS orders, CAST(trunc(COALESCE(SUM(quantity), 0)) AS BIGINT) AS total_quantity,
       COALESCE(SUM(sales_amount), 0.0) AS total_sales, AVG(sales_amount) AS average_order
FROM light"""

TOP_REGIONS_SQL = f"""WITH {LIGHT_CTE}
SELECT CAST(row_number() OVER (ORDER BY sales DESC, region) AS INTEGER) AS rank, region, sales
FROM (SELECT region, COALESCE(SUM(sales_amount), 0.0) AS sales FROM light GROUP BY region)
ORDER BY sales DESC, region LIMIT 5"""

DAILY_CTE = STRICT_CTE + """,
daily AS (
    SELECT order_date, COUNT(*) AS orders, SUM(sales_amount) AS sales FROM strict GROUP BY order_date
),
zscored AS (
    SELECT d.*, CASE WHEN s.sd IS NOT NULL AND s.sd > 0 THEN (d.sales - s.m) / s.sd ELSE 0.0 END
               AS z_score
    FROM daily d, (SELECT AVG(sales) AS m, STDDEV_SAMP(sales) AS sd FROM daily) s
),
latest AS (SELECT MAX(order_date) AS l FROM strict)"""

DAILY_SALES_SQL = f"WITH {DAILY_CTE} SELECT order_date, orders, sales FROM daily"
DAILY_ZSCORE_SQL = f"WITH {DAILY_CTE} SELECT order_date, sales, z_score FROM zscored"
DAILY_ANOMALIES_SQL = f"""WITH {DAILY_CTE}
SELECT order_date, sales, z_score, CASE WHEN z_score > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM zscored WHERE abs(z_score) >= 2.0"""

TREND_SERIES_SQL = f"""WITH {DAILY_CTE}
SELECT order_date,
       (row_number() OVER (ORDER BY order_date) - 1) * 1.0 / GREATEST(COUNT(*) OVER () - 1, 1) AS position,
       sales,
       (sales - MIN(sales) OVER ()) / CASE WHEN MAX(sales) OVER () = MIN(sales) OVER () THEN 1.0
                                           ELSE MAX(sales) OVER () - MIN(sales) OVER () END AS scaled,
       abs(z_score) >= 2.0 AS is_anomaly
FROM zscored"""

PERIOD_CHANGE_SQL = f"""WITH {DAILY_CTE},
p AS (
    SELECT l,
           COALESCE(SUM(sales_amount) FILTER (WHERE order_date BETWEEN l - 29 AND l), 0.0) AS cur,
           COALESCE(SUM(sales_amount) FILTER (WHERE order_date BETWEEN l - 59 AND l - 30), 0.0) AS prev
    FROM strict, latest GROUP BY l
)
SELECT CAST(l - 29 AS DATE) AS current_start, l AS current_end, CAST(l - 59 AS DATE) AS previous_start,
       CAST(l - 30 AS DATE) AS previous_end, cur AS current_sales, prev AS previous_sales,
       CASE WHEN prev <> 0 THEN (cur - prev) / prev * 100 END AS change_pct
FROM p"""


def _period_by(key: str) -> str:
    return f"""WITH {DAILY_CTE},
p AS (
    SELECT {key},
           COALESCE(SUM(sales_amount) FILTER (WHERE order_date BETWEEN l - 29 AND l), 0.0) AS cur,
           COALESCE(SUM(sales_amount) FILTER (WHERE order_date BETWEEN l - 59 AND l - 30), 0.0) AS prev
    FROM strict, latest WHERE order_date BETWEEN l - 59 AND l GROUP BY {key}
)
SELECT {key}, cur AS current_sales, prev AS previous_sales,
       CASE WHEN prev <> 0 THEN (cur - prev) / prev * 100 END AS change_pct
FROM p"""


PERIOD_CHANGE_BY_CATEGORY_SQL = _period_by("category")
PERIOD_CHANGE_BY_REGION_SQL = _period_by("region")

BEST_WORST_MOVER_SQL = f"""WITH c AS ({PERIOD_CHANGE_BY_CATEGORY_SQL})
SELECT * FROM (SELECT 'best' AS role, category, change_pct, current_sales FROM c
               WHERE change_pct IS NOT NULL
               ORDER BY change_pct DESC, current_sales DESC, category LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst' AS role, category, change_pct, current_sales FROM c
               WHERE change_pct IS NOT NULL
               ORDER BY change_pct ASC, current_sales DESC, category LIMIT 1)"""

HEALTH_STATUS_SQL = f"""WITH pc AS ({PERIOD_CHANGE_SQL}), an AS ({DAILY_ANOMALIES_SQL})
SELECT CASE WHEN change_pct <= -20 OR k >= 3 THEN 'danger'
            WHEN change_pct < 0 OR k >= 1 THEN 'warning' ELSE 'normal' END AS status,
       change_pct, k AS anomaly_count
FROM pc, (SELECT COUNT(*) AS k FROM an)"""

DISCOUNT_EFFECT_SQL = f"""WITH {STRICT_CTE}
SELECT CAST(CAST(round_even(discount * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS discount_group,
       COUNT(*) AS orders, AVG(sales_amount) AS average_sales, SUM(sales_amount) AS total_sales
FROM strict GROUP BY 1"""

SALES_HEALTH_SQL = f"""WITH pc AS ({PERIOD_CHANGE_SQL}), hs AS ({HEALTH_STATUS_SQL}),
t AS ({SALES_CLEAN_STRICT_SQL})
SELECT (SELECT COUNT(*) FROM t) AS orders, (SELECT SUM(sales_amount) FROM t) AS total_sales,
       (SELECT AVG(sales_amount) FROM t) AS average_order,
       pc.current_start, pc.current_end, pc.previous_start, pc.previous_end,
       pc.current_sales, pc.previous_sales, pc.change_pct, hs.anomaly_count, hs.status
FROM pc, hs"""

MONTHLY_SALES_SQL = f"""WITH {FULL_CTE}
SELECT order_year, order_month, COUNT(*) AS orders,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity,
       round_even(COALESCE(SUM(sales_amount), 0) * 100, 0) / 100 AS sales
FROM full_clean GROUP BY order_year, order_month"""
