"""DuckDB reference queries for :mod:`tillstream.plans.sales`."""

from tillstream.plans.shared_sql import DATED_LINES

_BASKETS = """
members AS (
    SELECT DISTINCT invoice_no AS basket, stock_code FROM invoice_lines
    WHERE quantity > 0 AND invoice_no IS NOT NULL AND stock_code IS NOT NULL),
products AS (SELECT stock_code, count(*) AS baskets FROM members GROUP BY ALL),
pairs AS (
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS together,
           pa.baskets AS baskets_a, pb.baskets AS baskets_b
    FROM members a JOIN members b ON a.basket = b.basket AND a.stock_code != b.stock_code
    JOIN products pa ON pa.stock_code = a.stock_code JOIN products pb ON pb.stock_code = b.stock_code
    GROUP BY ALL)"""
_ALL_BASKETS = "(SELECT count(DISTINCT basket) FROM members)"

DAILY_COUNTRY_REVENUE = f"""
WITH {DATED_LINES}
SELECT invoice_day, country, count(*) AS line_count, count(DISTINCT invoice_no) AS invoices,
       sum(greatest(quantity, 0) * unit_price) AS sold_amount,
       sum(greatest(-quantity::BIGINT, 0) * unit_price) AS returned_amount
FROM dated WHERE quantity != 0 AND unit_price > 0 AND isfinite(unit_price) GROUP BY ALL"""

TOP_PRODUCTS_BY_COUNTRY = f"""
WITH {DATED_LINES},
kept AS (SELECT * FROM sales WHERE country IS NOT NULL AND stock_code IS NOT NULL),
usual AS (
    SELECT stock_code, description FROM kept WHERE description IS NOT NULL GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY sum(quantity) DESC, stock_code)::INT AS place,
       stock_code, usual.description, sum(quantity)::BIGINT AS units, sum(quantity * unit_price) AS sold_amount
FROM kept LEFT JOIN usual USING (stock_code) GROUP BY country, stock_code, usual.description QUALIFY place <= 10"""

CUSTOMER_RFM = f"""
WITH {DATED_LINES},
customers AS (
    SELECT customer_id, (max(max(invoice_day)) OVER () - max(invoice_day))::INT AS recency_days,
           count(DISTINCT invoice_no) AS invoices, round(sum(quantity * unit_price), 4) AS sold_amount
    FROM sales WHERE invoice_day IS NOT NULL AND customer_id IS NOT NULL AND invoice_no IS NOT NULL
    GROUP BY customer_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY sold_amount) - 1) // count(*) OVER ())::INT AS m_score
FROM customers"""

CUSTOMER_COHORT_RETENTION = f"""
WITH {DATED_LINES},
months AS (
    SELECT customer_id, date_trunc('month', min(invoice_day) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, invoice_day)::INT AS months_since
    FROM sales WHERE invoice_day IS NOT NULL AND customer_id IS NOT NULL)
SELECT cohort_month, months_since, count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM months
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM months GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size"""

RETURN_TO_SALE_MATCH = f"""
WITH {DATED_LINES},
used AS (
    SELECT *, row_number() OVER () AS line_no FROM dated
    WHERE sold_at IS NOT NULL AND invoice_no IS NOT NULL AND stock_code IS NOT NULL AND customer_id IS NOT NULL)
SELECT r.invoice_no, r.stock_code, r.customer_id, r.quantity, p.invoice_no AS sale_invoice_no,
       (r.invoice_day - p.invoice_day)::INT AS days_since_sale
FROM used r LEFT JOIN (SELECT * FROM used WHERE quantity > 0) p
  ON p.customer_id = r.customer_id AND p.stock_code = r.stock_code AND p.sold_at <= r.sold_at
WHERE r.quantity < 0
QUALIFY row_number() OVER (PARTITION BY r.line_no ORDER BY p.sold_at DESC, p.invoice_no DESC) = 1"""

PRODUCT_PAIR_AFFINITY = f"""
WITH {_BASKETS}
SELECT *, together * {_ALL_BASKETS} / (baskets_a * baskets_b) AS lift
FROM pairs WHERE code_a < code_b AND together >= 3"""

PRODUCT_COPURCHASE_GROUPS = f"""
WITH RECURSIVE {_BASKETS},
links AS (SELECT * FROM pairs WHERE together >= 3 AND 5 * together >= baskets_a + baskets_b - together),
reach(stock_code, other) AS (
    SELECT stock_code, stock_code FROM products
    UNION SELECT stock_code, code_b FROM reach JOIN links ON code_a = other)
SELECT stock_code, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY stock_code"""

PRODUCT_COPURCHASE_RANK = f"""
WITH RECURSIVE {_BASKETS},
nodes AS (
    SELECT stock_code, count(code_b) AS neighbours, sum(together) AS weight, count(*) OVER () AS n
    FROM products LEFT JOIN pairs ON code_a = stock_code GROUP BY stock_code),
flows AS (
    SELECT code_a AS giver, code_b AS taker, together / weight AS part, n
    FROM pairs JOIN nodes ON code_a = stock_code
    UNION ALL SELECT stock_code, stock_code, 0, n FROM nodes
    UNION ALL SELECT stock_code, unnest((SELECT list(stock_code) FROM nodes)), 1 / n, n
    FROM nodes WHERE neighbours = 0),
scores(iteration, stock_code, score) AS (
    SELECT 0, stock_code, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, taker, 0.15 / n + 0.85 * sum(score * part)
    FROM scores JOIN flows ON giver = stock_code WHERE iteration < 20 GROUP BY iteration, taker, n)
SELECT stock_code, neighbours, score FROM nodes JOIN scores USING (stock_code) WHERE iteration = 20"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_BASKETS},
found(basket, codes, baskets) AS (
    SELECT basket, [stock_code], 0::BIGINT FROM members
    UNION ALL
    SELECT basket, list_append(codes, stock_code), count(*) OVER (PARTITION BY codes, stock_code) AS n
    FROM found JOIN members USING (basket) WHERE len(codes) < 4 AND stock_code > codes[-1]
    QUALIFY n >= 3 AND 200 * n >= {_ALL_BASKETS})
SELECT DISTINCT codes[1] AS code_1, codes[2] AS code_2, codes[3] AS code_3, codes[4] AS code_4,
       len(codes)::INT AS set_size, baskets, baskets / {_ALL_BASKETS} AS support
FROM found WHERE len(codes) > 1"""

EXACT_ROLLING_CUSTOMERS = f"""
WITH {DATED_LINES}, days AS (SELECT DISTINCT invoice_day, customer_id FROM sales WHERE customer_id IS NOT NULL)
SELECT ends.invoice_day, span_days, count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT invoice_day, unnest([1, 7, 28]) AS span_days FROM days) ends
JOIN days ON days.invoice_day BETWEEN ends.invoice_day - span_days + 1 AND ends.invoice_day GROUP BY ALL"""
