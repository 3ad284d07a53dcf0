"""Reference SQL for the history jobs, in DuckDB's dialect.

Each constant states, as one plain SQL query over a view named ``export_lines``, what the job of
the same name in :mod:`cohortlens.plans.history` returns. The SQL is deliberately written the
direct way (ordered aggregates, global windows, exact distinct counts, grids by cross product):
it is a second, independent statement of the rules for tests, not a plan to run at scale.
"""

from cohortlens.functions.text import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def _present(c: str) -> str:
    return f"CASE WHEN {_missing(c)} THEN NULL ELSE {c} END"


# The accepted amounts and day layouts, stated here on their own.
_AMOUNT = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_DAY = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?))?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?"
)

_DAY_TEXT = "trim(day, ' ')"
_WALL = (
    f"regexp_extract({_DAY_TEXT}, '{_DAY}', 1) || "
    f"coalesce(' ' || nullif(regexp_extract({_DAY_TEXT}, '{_DAY}', 3), ''), '')"
)
_SALE_DAY = f"""CASE WHEN NOT {_missing('day')} AND regexp_full_match({_DAY_TEXT}, '{_DAY}')
        AND coalesce(substr(regexp_extract({_DAY_TEXT}, '{_DAY}', 3), 1, 2) < '24', true)
        AND coalesce(substr(regexp_extract({_DAY_TEXT}, '{_DAY}', 3), 4, 2) < '60', true)
        AND coalesce(nullif(substr(regexp_extract({_DAY_TEXT}, '{_DAY}', 3), 7, 2), '') < '60', true)
      THEN try_cast({_WALL} AS TIMESTAMP) END"""
_AMOUNT = f"""CASE WHEN NOT {_missing('total_sales')}
        AND regexp_full_match(trim(total_sales, ' '), '{_AMOUNT}')
      THEN try_cast(trim(total_sales, ' ') AS DECIMAL(28,6)) END"""

# Shared steps: distinct lines, typed lines, kept and report lines, customers, filled products,
# labelled report lines, cells and sizes for both cohort types.
BASE_CTES = f"""
lines AS (
  SELECT DISTINCT ON (upload_id, row_num) * FROM export_lines
),
typed AS (
  SELECT upload_id, row_num, day, total_sales,
    {_present('order_id')} AS order_id,
    {_present('customer_email')} AS customer_email,
    {_present('product_title')} AS product_title,
    {_AMOUNT} AS amount,
    {_SALE_DAY} AS sale_day
  FROM lines
),
kept AS (
  SELECT * FROM typed
  WHERE sale_day IS NOT NULL AND NOT (coalesce(amount = 0, false) AND product_title IS NULL)
),
report AS (SELECT * FROM kept WHERE customer_email IS NOT NULL),
customers AS (
  SELECT customer_email,
    first(order_id ORDER BY sale_day, product_title DESC NULLS LAST, upload_id, row_num)
      FILTER (WHERE order_id IS NOT NULL) AS first_order_id,
    min(sale_day) AS first_purchase_day,
    first(product_title ORDER BY sale_day, product_title DESC NULLS LAST, upload_id, row_num)
      FILTER (WHERE product_title IS NOT NULL) AS first_product,
    count(*) AS lines
  FROM report GROUP BY customer_email
),
filled AS (
  SELECT customer_email, first_product AS own_first_product,
    coalesce(first_product,
      last_value(first_product IGNORE NULLS) OVER (ORDER BY customer_email
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
      first_value(first_product IGNORE NULLS) OVER (ORDER BY customer_email
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS filled_product
  FROM customers
),
labelled AS (
  SELECT r.*, c.first_order_id, c.first_purchase_day, f.filled_product AS first_product,
    strftime(c.first_purchase_day, '%Y-%m') AS month_cohort,
    coalesce(f.filled_product, 'nan') AS product_cohort,
    CAST((year(r.sale_day) - year(c.first_purchase_day)) * 12
      + month(r.sale_day) - month(c.first_purchase_day) AS INTEGER) AS months_since_first_purchase,
    coalesce(r.order_id = c.first_order_id, false) AS is_first_purchase
  FROM report r JOIN customers c USING (customer_email) JOIN filled f USING (customer_email)
),
typed_cohorts AS (
  SELECT 'Month' AS cohort_type, month_cohort AS cohort, * FROM labelled
  UNION ALL
  SELECT 'First Product Purchased', product_cohort, * FROM labelled
),
cells AS (
  SELECT cohort_type, cohort, months_since_first_purchase,
    coalesce(sum(amount), 0) AS revenue,
    count(DISTINCT CASE WHEN NOT is_first_purchase THEN customer_email END) AS repeat_purchasers
  FROM typed_cohorts GROUP BY ALL
),
running AS (
  SELECT *, sum(revenue) OVER (PARTITION BY cohort_type, cohort ORDER BY months_since_first_purchase
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
  FROM cells
),
sizes AS (
  SELECT cohort_type, cohort, count(DISTINCT customer_email) AS cohort_size
  FROM typed_cohorts GROUP BY ALL
)
"""


def _with(body: str) -> str:
    return f"WITH {BASE_CTES}\n{body}"


def _report_sql(cohort_type: str, report_type: str) -> str:
    offsets = "SELECT DISTINCT months_since_first_purchase AS k FROM running WHERE cohort_type = '{t}'"
    if report_type == "Repeat Purchase Rate":
        offsets += " AND repeat_purchasers > 0"
    if report_type == "Revenue":
        value = "coalesce(CAST(r.revenue AS DOUBLE), 0)"
    elif report_type == "LTV":
        value = "coalesce(CAST(r.cumulative AS DOUBLE) / s.cohort_size, 0)"
    else:
        value = """CASE WHEN EXISTS (SELECT 1 FROM cells x WHERE x.cohort_type = s.cohort_type
              AND x.cohort = s.cohort AND x.repeat_purchasers > 0)
            THEN coalesce(CAST(r.repeat_purchasers AS DOUBLE) / s.cohort_size, 0) END"""
    cond = " AND r.repeat_purchasers > 0" if report_type == "Repeat Purchase Rate" else ""
    return _with(
        f"""
SELECT s.cohort, s.cohort_size, CAST(o.k AS INTEGER) AS months_since_first_purchase, {value} AS value
FROM sizes s LEFT JOIN ({offsets.format(t=cohort_type)}) o ON true
LEFT JOIN running r ON r.cohort_type = s.cohort_type AND r.cohort = s.cohort
  AND r.months_since_first_purchase = o.k{cond}
WHERE s.cohort_type = '{cohort_type}'
"""
    )


LINE_KEY = "upload_id, row_num"

COERCE_SALES_AMOUNT_SQL = _with(f"SELECT {LINE_KEY}, total_sales, amount FROM typed")
PARSE_SALE_DAY_SQL = _with(f"SELECT {LINE_KEY}, day, sale_day FROM typed WHERE sale_day IS NOT NULL")
DROP_EMPTY_LINES_SQL = _with(
    f"SELECT {LINE_KEY}, product_title, amount FROM typed "
    "WHERE NOT (coalesce(amount = 0, false) AND product_title IS NULL)"
)
DROP_GUEST_LINES_SQL = _with(f"SELECT {LINE_KEY}, customer_email FROM typed WHERE customer_email IS NOT NULL")
PURCHASE_MONTH_SQL = _with(
    f"SELECT {LINE_KEY}, sale_day, CAST(date_trunc('month', sale_day) AS DATE) AS purchase_month FROM kept"
)
SALES_DATE_RANGE_SQL = _with(
    "SELECT strftime(min(sale_day), '%Y-%m-%d') AS start_date, strftime(max(sale_day), '%Y-%m-%d') AS end_date FROM kept"
)
CUSTOMER_FIRST_PURCHASE_SQL = _with(
    "SELECT customer_email, first_order_id, first_purchase_day, first_product FROM customers"
)
FILL_FIRST_PURCHASE_SQL = _with(
    "SELECT customer_email, filled_product AS first_product, "
    "(own_first_product IS NULL AND filled_product IS NOT NULL) AS borrowed FROM filled"
)
PURCHASE_SEQUENCE_SQL = _with(
    f"SELECT {LINE_KEY}, customer_email, row_number() OVER (PARTITION BY customer_email "
    "ORDER BY sale_day, product_title DESC NULLS LAST, upload_id, row_num) AS seq FROM report"
)
CUSTOMER_FIRST_DAY_SQL = _with(
    f"SELECT k.{LINE_KEY.replace(', ', ', k.')}, k.customer_email, k.sale_day, c.first_purchase_day AS first_day "
    "FROM kept k LEFT JOIN customers c USING (customer_email)"
)
ATTACH_FIRST_PURCHASE_SQL = _with(
    "SELECT k.upload_id, k.row_num, k.customer_email, c.first_order_id, c.first_purchase_day, f.filled_product AS first_product "
    "FROM kept k LEFT JOIN customers c USING (customer_email) LEFT JOIN filled f USING (customer_email)"
)
FLAG_REPEAT_PURCHASE_SQL = _with(
    f"SELECT {LINE_KEY}, is_first_purchase, NOT is_first_purchase AS is_repeat_purchase FROM labelled"
)
ENRICHED_SALES_LINES_SQL = _with(
    """SELECT k.upload_id, k.row_num, k.order_id, k.sale_day, k.customer_email, k.product_title, k.amount,
  c.first_order_id, c.first_purchase_day, f.filled_product AS first_product,
  coalesce(k.order_id = c.first_order_id, false) AS is_first_purchase,
  CAST(date_trunc('month', k.sale_day) AS DATE) AS purchase_month
FROM kept k LEFT JOIN customers c USING (customer_email) LEFT JOIN filled f USING (customer_email)"""
)
MONTHLY_COHORTS_SQL = _with(
    f"SELECT {LINE_KEY}, customer_email, month_cohort AS cohort, months_since_first_purchase FROM labelled"
)
FIRST_PRODUCT_COHORTS_SQL = _with(
    f"SELECT {LINE_KEY}, customer_email, product_cohort AS cohort, months_since_first_purchase FROM labelled"
)
MONTHS_SINCE_FIRST_PURCHASE_SQL = _with(
    f"SELECT {LINE_KEY}, sale_day, first_purchase_day, months_since_first_purchase AS \"offset\" FROM labelled"
)
CUSTOMER_COHORT_ASSIGNMENT_SQL = _with(
    """SELECT customer_email, any_value(month_cohort) AS month_cohort, any_value(product_cohort) AS product_cohort,
  any_value(first_purchase_day) AS first_purchase_day, count(*) AS lines,
  count(*) FILTER (WHERE NOT is_first_purchase) AS repeat_lines,
  CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue
FROM labelled GROUP BY customer_email"""
)
CUSTOMER_MONTH_ACTIVITY_SQL = _with(
    """SELECT customer_email, CAST(date_trunc('month', sale_day) AS DATE) AS month,
  CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue, count(*) AS lines,
  count(*) FILTER (WHERE order_id IS NULL) AS lines_without_order, min(sale_day) AS first_sale_day
FROM report GROUP BY customer_email, month"""
)
COHORT_CELL_REVENUE_SQL = _with(
    "SELECT cohort_type, cohort, months_since_first_purchase, CAST(revenue AS DOUBLE) AS total_sales FROM cells"
)
COHORT_SIZES_SQL = _with("SELECT cohort_type, cohort, cohort_size FROM sizes")
COHORT_REPEAT_PURCHASERS_SQL = _with(
    "SELECT cohort_type, cohort, months_since_first_purchase, repeat_purchasers FROM cells WHERE repeat_purchasers > 0"
)
COHORT_CUMULATIVE_REVENUE_SQL = _with(
    "SELECT cohort_type, cohort, months_since_first_purchase, CAST(revenue AS DOUBLE) AS total_sales, "
    "CAST(cumulative AS DOUBLE) AS cumulative_total_spent FROM running"
)
ATTACH_COHORT_SIZE_SQL = _with(
    """SELECT r.cohort_type, r.cohort, r.months_since_first_purchase, CAST(r.cumulative AS DOUBLE) AS cumulative_total_spent,
  s.cohort_size, CAST(r.cumulative AS DOUBLE) / s.cohort_size AS avg_cumulative_total_spent
FROM running r JOIN sizes s USING (cohort_type, cohort)"""
)
REVENUE_REPORT_BY_MONTH_SQL = _report_sql("Month", "Revenue")
LTV_REPORT_BY_MONTH_SQL = _report_sql("Month", "LTV")
REPEAT_RATE_REPORT_BY_MONTH_SQL = _report_sql("Month", "Repeat Purchase Rate")
REVENUE_REPORT_BY_FIRST_PRODUCT_SQL = _report_sql("First Product Purchased", "Revenue")
LTV_REPORT_BY_FIRST_PRODUCT_SQL = _report_sql("First Product Purchased", "LTV")
REPEAT_RATE_REPORT_BY_FIRST_PRODUCT_SQL = _report_sql("First Product Purchased", "Repeat Purchase Rate")


def _tagged(t: str, r: str) -> str:
    body = _report_sql(t, r).split(BASE_CTES, 1)[1]
    return f"SELECT '{t}' AS cohort_type, '{r}' AS report_type, * FROM ({body})"


COHORT_CELLS_LONG_SQL = _with(
    "\nUNION ALL\n".join(
        _tagged(t, r)
        for t in ("Month", "First Product Purchased")
        for r in ("LTV", "Revenue", "Repeat Purchase Rate")
    )
)


def _matrix_sql(cohort_type: str, report_type: str) -> str:
    cols = []
    for k in range(13):
        if report_type == "LTV":
            cell = f"max(CASE WHEN months_since_first_purchase = {k} THEN CAST(cumulative AS DOUBLE) / cohort_size END)"
            cols.append(f"coalesce({cell}, 0) AS \"{k}\"")
        else:
            cell = (f"max(CASE WHEN months_since_first_purchase = {k} AND repeat_purchasers > 0 "
                    "THEN CAST(repeat_purchasers AS DOUBLE) / cohort_size END)")
            cols.append(f"CASE WHEN max(repeat_purchasers) > 0 THEN coalesce({cell}, 0) END AS \"{k}\"")
    return _with(
        f"""SELECT s.cohort, s.cohort_size, {', '.join(cols)}
FROM sizes s LEFT JOIN running r USING (cohort_type, cohort)
WHERE s.cohort_type = '{cohort_type}'
GROUP BY s.cohort, s.cohort_size"""
    )


PIVOT_COHORT_MATRIX_SQL = _matrix_sql("Month", "LTV")
ALIGN_REPORT_ROWS_SQL = _matrix_sql("First Product Purchased", "Repeat Purchase Rate")

SALES_LINE_QUALITY_PROFILE_SQL = _with(
    """SELECT t.upload_id, count(*) AS rows, any_value(raw.n) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE NOT (total_sales IS NULL OR total_sales IN ({tokens})) AND amount IS NULL) AS junk_amounts,
  count(*) FILTER (WHERE sale_day IS NULL) AS bad_days,
  count(*) FILTER (WHERE coalesce(amount = 0, false) AND product_title IS NULL) AS empty_lines,
  count(*) FILTER (WHERE sale_day IS NOT NULL AND NOT (coalesce(amount = 0, false) AND product_title IS NULL)) AS kept_lines,
  count(*) FILTER (WHERE sale_day IS NOT NULL AND NOT (coalesce(amount = 0, false) AND product_title IS NULL)
    AND customer_email IS NULL) AS guest_lines
FROM typed t JOIN (SELECT upload_id, count(*) AS n FROM export_lines GROUP BY upload_id) raw USING (upload_id)
GROUP BY t.upload_id""".replace("{tokens}", _TOKENS)
)
TIME_TO_SECOND_PURCHASE_SQL = _with(
    """SELECT cohort, count(*) AS cohort_size, count(days) AS returned_customers, median(days) AS median_days
FROM (
  SELECT any_value(month_cohort) AS cohort,
    min(date_diff('day', CAST(first_purchase_day AS DATE), CAST(sale_day AS DATE)))
      FILTER (WHERE NOT is_first_purchase AND CAST(sale_day AS DATE) > CAST(first_purchase_day AS DATE)) AS days
  FROM labelled GROUP BY customer_email
) GROUP BY cohort"""
)
RETURN_CURVE_BY_FIRST_PRODUCT_SQL = _with(
    """, waits AS (
  SELECT any_value(product_cohort) AS cohort,
    min(date_diff('day', CAST(first_purchase_day AS DATE), CAST(sale_day AS DATE)))
      FILTER (WHERE NOT is_first_purchase AND CAST(sale_day AS DATE) > CAST(first_purchase_day AS DATE)) AS gap,
    date_diff('day', CAST(any_value(first_purchase_day) AS DATE), (SELECT CAST(max(sale_day) AS DATE) FROM kept)) AS watched
  FROM labelled GROUP BY customer_email
), steps AS (
  SELECT g.cohort, g.gap AS days, count(*) AS at_risk, count(*) FILTER (WHERE w.gap = g.gap) AS returned
  FROM (SELECT DISTINCT cohort, gap FROM waits WHERE gap IS NOT NULL) g
  JOIN waits w ON w.cohort = g.cohort AND coalesce(w.gap, w.watched) >= g.gap
  GROUP BY g.cohort, g.gap
)
SELECT cohort, CAST(days AS INTEGER) AS days, at_risk, returned,
  1 - (SELECT product(1 - e.returned / e.at_risk) FROM steps e WHERE e.cohort = s.cohort AND e.days <= s.days) AS share_returned
FROM steps s"""
)
