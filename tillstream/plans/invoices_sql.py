"""DuckDB reference queries for :mod:`tillstream.plans.invoices`."""

from tillstream.plans.shared_sql import DATED_LINES, EXPORTED_LINES, INVOICE_COLUMNS

INVOICE_EXPORT_RECONCILIATION = f"""
WITH {EXPORTED_LINES},
matched AS (SELECT {INVOICE_COLUMNS} FROM exported INTERSECT ALL SELECT {INVOICE_COLUMNS} FROM invoice_lines)
SELECT invoice_no, e.n AS export_lines, coalesce(s.n, 0) AS stored_lines, coalesce(m.n, 0) AS matched_lines,
       CASE WHEN s.n IS NULL THEN 'new' WHEN e.n = s.n AND s.n = m.n THEN 'same' ELSE 'changed' END AS status
FROM (SELECT invoice_no, count(*) AS n FROM exported GROUP BY ALL) e
LEFT JOIN (SELECT invoice_no, count(*) AS n FROM invoice_lines GROUP BY ALL) s USING (invoice_no)
LEFT JOIN (SELECT invoice_no, count(*) AS n FROM matched GROUP BY ALL) m USING (invoice_no)"""

INVOICE_EXPORT_MERGE = f"""
WITH {EXPORTED_LINES}
SELECT {INVOICE_COLUMNS}, 'stored' AS origin FROM invoice_lines ANTI JOIN exported USING (invoice_no)
UNION ALL SELECT {INVOICE_COLUMNS}, 'export' FROM exported"""


def _build_profile_sql(column: str) -> str:
    is_numeric = column in ("quantity", "unit_price", "customer_id")
    numeric_expr = (
        f"if(isfinite({column}::DOUBLE), {column}::DOUBLE, NULL)"
        if is_numeric
        else "NULL::DOUBLE"
    )
    length_expr = "NULL" if is_numeric else f"length({column})"
    return f"""
SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
       count(DISTINCT {column}) AS distinct_count, min({numeric_expr}) AS min_number, max({numeric_expr}) AS max_number,
       max({length_expr}::INT) AS max_length
FROM invoice_lines"""


INVOICE_TABLE_PROFILE = " UNION ALL ".join(
    map(_build_profile_sql, INVOICE_COLUMNS.split(", "))
)

INVOICE_TABLE_COMPACTION = f"""
WITH {DATED_LINES}
SELECT {INVOICE_COLUMNS}, coalesce(strftime(sold_at, '%Y-%m'), 'undated') AS invoice_month FROM dated"""

INVOICE_TOTALS_UPSERT_STREAM = """
SELECT invoice_no, count(*) AS line_count, count(*) - count(amount) AS unpriced_lines,
       round(coalesce(sum(amount), 0), 4) AS net_amount, min(customer_id) AS customer_id
FROM (SELECT *, if(isfinite(unit_price), quantity * unit_price, NULL) AS amount FROM invoice_lines)
WHERE invoice_no IS NOT NULL GROUP BY invoice_no"""
