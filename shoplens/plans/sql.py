"""The results of the jobs stated as SQL (DuckDB dialect) over the raw tables.

Each constant is one statement over views named ``customers``, ``purchases`` and
``customer_updates`` with the default parameters (``as_of`` 2025-12-31). They restate the
cleaning rules and metrics independently of the Spark code, and the tests compare each job with
its statement. Differences between the engines are handled here: DuckDB numbers Sunday 0, so
weekdays add 1; money is decimal in both; means divide the exact sum once as a double.
"""

from __future__ import annotations

AS_OF = "2025-12-31"

# Pad characters trimmed from labels and ids: space, tab, no-break space.
_PAD = "' ' || chr(9) || chr(160)"


def _label(col: str, values: tuple[str, ...]) -> str:
    whens = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values)
    return f"CASE lower(trim({col}, {_PAD})) {whens} END"


_CLEAN_CUSTOMERS = f"""
latest_customers AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
),
clean_customers AS (
  SELECT customer_id,
    CASE WHEN age BETWEEN 18 AND 120 THEN age END AS age,
    {_label('gender', ('M', 'F'))} AS gender,
    {_label('location', ('North', 'South', 'East', 'West', 'Central'))} AS location,
    {_label('membership_level', ('Bronze', 'Silver', 'Gold', 'Platinum'))} AS membership_level,
    CASE WHEN registration_date BETWEEN DATE '2000-01-01' AND DATE '{AS_OF}'
         THEN registration_date END AS registration_date,
    updated_at
  FROM latest_customers
)"""

_CLASSIFIED_PURCHASES = f"""
latest_purchases AS (
  SELECT * FROM purchases
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
normalized_purchases AS (
  SELECT transaction_id,
    nullif(upper(trim(customer_id, {_PAD})), '') AS customer_id,
    transaction_date,
    {_label('product_category', ('Electronics', 'Clothing', 'Food', 'Books', 'Sports', 'Home', 'Beauty', 'Toys'))} AS product_category,
    CAST(amount AS DECIMAL(12,2)) AS amount,
    quantity,
    {_label('payment_method', ('Credit Card', 'Debit Card', 'PayPal', 'Cash'))} AS payment_method,
    CASE WHEN dayofweek(transaction_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN hour_of_day BETWEEN 0 AND 23 THEN hour_of_day END AS hour_of_day,
    ingested_at, batch_id
  FROM latest_purchases
),
classified_purchases AS (
  SELECT *, CASE
    WHEN customer_id IS NULL THEN 'missing_customer'
    WHEN transaction_date IS NULL OR transaction_date < DATE '2000-01-01'
         OR transaction_date > DATE '{AS_OF}' THEN 'bad_date'
    WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
    WHEN product_category IS NULL THEN 'bad_category'
    WHEN payment_method IS NULL THEN 'bad_payment' END AS reason
  FROM normalized_purchases
),
clean_purchases AS (
  SELECT * EXCLUDE (reason) FROM classified_purchases WHERE reason IS NULL
)"""

_PROFILE = f"""
buyer_metrics AS (
  SELECT customer_id,
    CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(sum(amount) AS DECIMAL(18,2)) AS total_spent,
    min(transaction_date) AS first_purchase_date,
    max(transaction_date) AS last_purchase_date,
    CAST(count(*) FILTER (WHERE is_weekend = 1) AS BIGINT) AS weekend_purchases
  FROM clean_purchases GROUP BY customer_id
),
profile_base AS (
  SELECT c.customer_id, c.age, c.gender, c.location, c.membership_level, c.registration_date,
    CAST(coalesce(m.total_transactions, 0) AS BIGINT) AS total_transactions,
    CAST(coalesce(m.total_spent, 0) AS DECIMAL(18,2)) AS total_spent,
    coalesce(CAST(m.total_spent AS DOUBLE) / m.total_transactions, 0.0) AS avg_transaction_value,
    m.first_purchase_date, m.last_purchase_date, m.weekend_purchases,
    CAST(CASE WHEN m.total_transactions > 0
         THEN date_diff('day', m.last_purchase_date, DATE '{AS_OF}') ELSE 999 END AS INTEGER)
      AS recency_days,
    CASE WHEN m.total_transactions > 0
         THEN m.total_transactions / (date_diff('day', m.first_purchase_date, m.last_purchase_date) + 1.0)
         ELSE 0.0 END AS purchase_frequency,
    CAST(coalesce(m.total_transactions, 0) AS BIGINT) AS category_diversity
  FROM clean_customers c LEFT JOIN buyer_metrics m ON c.customer_id = m.customer_id
),
profile_scored AS (
  SELECT *,
    CASE WHEN recency_days <= 30 THEN 5 WHEN recency_days <= 60 THEN 4 WHEN recency_days <= 90 THEN 3
         WHEN recency_days <= 180 THEN 2 ELSE 1 END AS recency_score,
    CASE WHEN total_transactions >= 50 THEN 5 WHEN total_transactions >= 30 THEN 4
         WHEN total_transactions >= 15 THEN 3 WHEN total_transactions >= 5 THEN 2 ELSE 1 END AS frequency_score,
    CASE WHEN total_spent >= 5000 THEN 5 WHEN total_spent >= 2000 THEN 4 WHEN total_spent >= 1000 THEN 3
         WHEN total_spent >= 500 THEN 2 ELSE 1 END AS monetary_score
  FROM profile_base
),
profile AS (
  SELECT *,
    CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR) AS rfm_score,
    CASE WHEN recency_score = 5 AND frequency_score = 5 AND monetary_score = 5 THEN 'Champions'
         WHEN recency_score = 5 AND monetary_score = 5 THEN 'Loyal Customers'
         WHEN recency_score = 5 THEN 'Potential Loyalists'
         WHEN frequency_score = 5 OR monetary_score = 5 THEN 'Big Spenders'
         WHEN recency_score = 3 THEN 'At Risk'
         WHEN recency_score = 1 THEN 'Lost'
         ELSE 'Regular' END AS customer_segment,
    CASE WHEN recency_days > 90 THEN 'High' WHEN recency_days > 60 THEN 'Medium' ELSE 'Low' END AS churn_risk
  FROM profile_scored
)"""

_WITH_CLEAN = f"WITH {_CLEAN_CUSTOMERS},{_CLASSIFIED_PURCHASES}"
_WITH_PROFILE = f"{_WITH_CLEAN},{_PROFILE}"

LOAD_CUSTOMERS_SQL = f"""{_WITH_CLEAN}
SELECT customer_id, age, gender, location, membership_level, registration_date, updated_at
FROM clean_customers"""

CUSTOMER_QUARANTINE_SQL = f"""{_WITH_CLEAN},
pairs AS (
  SELECT l.customer_id, 'age' AS field, CAST(l.age AS VARCHAR) AS raw_value, c.age IS NULL AS rejected
  FROM latest_customers l JOIN clean_customers c USING (customer_id)
  UNION ALL SELECT l.customer_id, 'gender', l.gender, c.gender IS NULL
  FROM latest_customers l JOIN clean_customers c USING (customer_id)
  UNION ALL SELECT l.customer_id, 'location', l.location, c.location IS NULL
  FROM latest_customers l JOIN clean_customers c USING (customer_id)
  UNION ALL SELECT l.customer_id, 'membership_level', l.membership_level, c.membership_level IS NULL
  FROM latest_customers l JOIN clean_customers c USING (customer_id)
  UNION ALL SELECT l.customer_id, 'registration_date', strftime(l.registration_date, '%Y-%m-%d'),
    c.registration_date IS NULL
  FROM latest_customers l JOIN clean_customers c USING (customer_id)
)
SELECT customer_id, field, raw_value FROM pairs WHERE raw_value IS NOT NULL AND rejected"""

LOAD_PURCHASES_SQL = f"""{_WITH_CLEAN}
SELECT transaction_id, customer_id, transaction_date, product_category, amount, quantity,
  payment_method, is_weekend, hour_of_day, ingested_at, batch_id
FROM clean_purchases"""

PURCHASE_QUARANTINE_SQL = f"""{_WITH_CLEAN}
SELECT transaction_id, reason, ingested_at, batch_id FROM classified_purchases WHERE reason IS NOT NULL"""

TABLE_COUNTS_SQL = f"""{_WITH_CLEAN}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM customers) AS customer_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM purchases) AS purchase_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM clean_customers) AS customer_count,
  (SELECT CAST(count(*) AS BIGINT) FROM clean_purchases) AS transaction_count"""

CUSTOMER_METRICS_SQL = f"""{_WITH_CLEAN},
{_PROFILE.split('profile_base AS')[0].rstrip().rstrip(',')}
SELECT m.customer_id, m.total_transactions, m.total_spent,
  CAST(m.total_spent AS DOUBLE) / m.total_transactions AS avg_transaction_value,
  m.first_purchase_date, m.last_purchase_date, m.weekend_purchases,
  (SELECT list(product_category ORDER BY product_category) FROM clean_purchases p
   WHERE p.customer_id = m.customer_id) AS categories_purchased,
  (SELECT CAST(count(DISTINCT product_category) AS BIGINT) FROM clean_purchases p
   WHERE p.customer_id = m.customer_id) AS distinct_categories
FROM buyer_metrics m"""

CUSTOMER_PROFILE_BUILD_SQL = f"""{_WITH_PROFILE}
SELECT customer_id, age, gender, location, membership_level, registration_date,
  total_transactions, total_spent, avg_transaction_value, first_purchase_date, last_purchase_date,
  weekend_purchases, recency_days, purchase_frequency, category_diversity, recency_score,
  frequency_score, monetary_score, rfm_score, customer_segment, churn_risk
FROM profile"""

RFM_SEGMENTS_SQL = f"""{_WITH_PROFILE}
SELECT customer_id, recency_score, frequency_score, monetary_score, rfm_score, customer_segment,
  churn_risk FROM profile"""

CALENDAR_FEATURES_SQL = f"""{_WITH_CLEAN}
SELECT transaction_id, CAST(year(transaction_date) AS INTEGER) AS year,
  CAST(month(transaction_date) AS INTEGER) AS month,
  CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS day_of_week,
  CASE WHEN dayofweek(transaction_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN month(transaction_date) IN (11, 12) THEN 1 ELSE 0 END AS is_holiday_season
FROM clean_purchases"""

AMOUNT_STATS_SQL = f"""{_WITH_CLEAN}
SELECT CAST(min(amount) AS DOUBLE) AS min_amount, CAST(max(amount) AS DOUBLE) AS max_amount,
  CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount,
  stddev_samp(CAST(amount AS DOUBLE)) AS stddev_amount
FROM clean_purchases"""

WEEKDAY_PATTERNS_SQL = f"""{_WITH_CLEAN}
SELECT CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS day_of_week,
  CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM clean_purchases GROUP BY 1 ORDER BY 1"""

CATEGORY_REVENUE_SQL = f"""{_WITH_CLEAN}
SELECT product_category, CAST(count(*) AS BIGINT) AS purchase_count,
  CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_price
FROM clean_purchases GROUP BY 1 ORDER BY total_revenue DESC, product_category"""

PAYMENT_MIX_SQL = f"""{_WITH_CLEAN}
SELECT payment_method, CAST(count(*) AS BIGINT) AS usage_count,
  CAST(sum(amount) AS DOUBLE) / count(*) AS avg_transaction
FROM clean_purchases GROUP BY 1 ORDER BY usage_count DESC, payment_method"""

HOURLY_PATTERNS_SQL = f"""{_WITH_CLEAN}
SELECT hour_of_day, CAST(count(*) AS BIGINT) AS transaction_count,
  CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
  count(*) FILTER (WHERE is_weekend = 1) / count(*) AS weekend_share
FROM clean_purchases WHERE hour_of_day IS NOT NULL GROUP BY 1 ORDER BY 1"""

WEEKEND_VS_WEEKDAY_SQL = f"""{_WITH_CLEAN}
SELECT is_weekend, CAST(count(*) AS BIGINT) AS transaction_count,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers,
  CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue,
  CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
  CAST(count(DISTINCT transaction_date) AS BIGINT) AS active_days,
  CAST(sum(amount) AS DOUBLE) / count(DISTINCT transaction_date) AS revenue_per_day
FROM clean_purchases GROUP BY 1 ORDER BY 1"""

MONTHLY_REVENUE_SQL = f"""{_WITH_CLEAN}
SELECT strftime(transaction_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS transaction_count,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers,
  CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue,
  CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM clean_purchases GROUP BY 1 ORDER BY 1"""

HOLIDAY_SEASON_UPLIFT_SQL = f"""{_WITH_CLEAN}
SELECT product_category,
  CASE WHEN month(transaction_date) IN (11, 12) THEN 1 ELSE 0 END AS is_holiday_season,
  CAST(count(*) AS BIGINT) AS transaction_count,
  CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue,
  CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
  CAST(count(DISTINCT transaction_date) AS BIGINT) AS active_days,
  CAST(sum(amount) AS DOUBLE) / count(DISTINCT transaction_date) AS revenue_per_day
FROM clean_purchases GROUP BY 1, 2"""

SEGMENT_DISTRIBUTION_SQL = f"""{_WITH_PROFILE}
SELECT customer_segment, CAST(count(*) AS BIGINT) AS customer_count,
  CAST(sum(total_spent) AS DOUBLE) / count(*) AS avg_lifetime_value,
  avg(CAST(total_transactions AS DOUBLE)) AS avg_transactions
FROM profile GROUP BY 1 ORDER BY customer_count DESC, customer_segment"""

CHURN_DISTRIBUTION_SQL = f"""{_WITH_PROFILE}
SELECT churn_risk, CAST(count(*) AS BIGINT) AS customer_count,
  CAST(sum(total_spent) AS DOUBLE) / count(*) AS avg_lifetime_value,
  avg(CAST(total_transactions AS DOUBLE)) AS avg_transactions
FROM profile GROUP BY 1"""

HIGH_VALUE_AT_RISK_SQL = f"""{_WITH_PROFILE}
SELECT customer_id, total_spent, last_purchase_date, recency_days, customer_segment
FROM profile WHERE churn_risk = 'High' AND total_spent > 1000"""

HIGH_VALUE_AT_RISK_COUNT_SQL = f"""{_WITH_PROFILE}
SELECT CAST(count(*) AS BIGINT) AS customer_count
FROM profile WHERE churn_risk = 'High' AND total_spent > 1000"""

EXECUTIVE_SUMMARY_SQL = f"""{_WITH_PROFILE}
SELECT CAST(coalesce((SELECT sum(amount) FROM clean_purchases), 0) AS DECIMAL(18,2)) AS total_revenue,
  CAST(count(*) AS BIGINT) AS total_customers,
  CAST(count(*) FILTER (WHERE recency_days <= 90) AS BIGINT) AS active_customers,
  100.0 * count(*) FILTER (WHERE recency_days <= 90) / nullif(count(*), 0) AS active_pct,
  CAST(sum(total_spent) AS DOUBLE) / nullif(count(*), 0) AS avg_customer_value,
  100.0 * count(*) FILTER (WHERE recency_days <= 90) / nullif(count(*), 0) AS retention_rate_pct,
  CAST(count(*) FILTER (WHERE churn_risk = 'High') AS BIGINT) AS high_risk_customers
FROM profile"""

RFM_CODE_DISTRIBUTION_SQL = f"""{_WITH_PROFILE}
SELECT rfm_score, CAST(count(*) AS BIGINT) AS customer_count, any_value(customer_segment) AS customer_segment
FROM profile GROUP BY 1 ORDER BY 1"""

SEGMENT_CHURN_MATRIX_SQL = f"""{_WITH_PROFILE}
SELECT customer_segment, churn_risk, CAST(count(*) AS BIGINT) AS customer_count FROM profile GROUP BY 1, 2"""

MEMBERSHIP_VALUE_SQL = f"""{_WITH_PROFILE}
SELECT membership_level, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE total_transactions > 0) AS BIGINT) AS buyers,
  CAST(sum(total_spent) AS DECIMAL(18,2)) AS total_revenue,
  CAST(sum(total_spent) AS DOUBLE) / count(*) AS avg_lifetime_value,
  100.0 * count(*) FILTER (WHERE recency_days <= 90) / count(*) AS active_pct
FROM profile GROUP BY 1"""

LOCATION_SEGMENT_MIX_SQL = f"""{_WITH_PROFILE}
SELECT location, customer_segment, CAST(count(*) AS BIGINT) AS customer_count,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY location) AS share_pct
FROM profile GROUP BY 1, 2"""

TOP_CUSTOMERS_SQL = f"""{_WITH_PROFILE}
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank,
  customer_id, total_spent, total_transactions, customer_segment
FROM profile ORDER BY total_spent DESC, customer_id LIMIT 100"""

_PURCHASES_WITH_PROFILE = f"""{_WITH_PROFILE},
known_purchases AS (
  SELECT p.*, f.customer_segment, f.location
  FROM clean_purchases p JOIN profile f ON p.customer_id = f.customer_id
)"""

SEGMENT_CATEGORY_REVENUE_SQL = f"""{_PURCHASES_WITH_PROFILE}
SELECT customer_segment, product_category, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers,
  CAST(count(*) AS BIGINT) AS purchase_count, CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue
FROM known_purchases GROUP BY 1, 2"""

PAYMENT_MIX_BY_SEGMENT_SQL = f"""{_PURCHASES_WITH_PROFILE}
SELECT customer_segment, payment_method, CAST(count(*) AS BIGINT) AS usage_count,
  count(*) / sum(count(*)) OVER (PARTITION BY customer_segment) AS share,
  CAST(sum(amount) AS DOUBLE) / count(*) AS avg_transaction
FROM known_purchases GROUP BY 1, 2"""

CATEGORY_REVENUE_BY_LOCATION_SQL = f"""{_PURCHASES_WITH_PROFILE}
SELECT location, product_category, CAST(count(*) AS BIGINT) AS purchase_count,
  CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue
FROM known_purchases GROUP BY 1, 2"""

TOP_CATEGORIES_PER_LOCATION_SQL = f"""{_PURCHASES_WITH_PROFILE},
by_location AS (
  SELECT location, product_category, CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue
  FROM known_purchases GROUP BY 1, 2
)
SELECT location, CAST(rank AS INTEGER) AS rank, product_category, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY total_revenue DESC, product_category) AS rank
  FROM by_location) WHERE rank <= 3"""

# ---------------------------------------------------------------------------------------------
# cohorts

_COHORT_PURCHASES = f"""{_WITH_CLEAN},
cohort_purchases AS (
  SELECT p.*, c.registration_date, strftime(c.registration_date, '%Y-%m') AS cohort_month
  FROM clean_purchases p JOIN clean_customers c ON p.customer_id = c.customer_id
  WHERE c.registration_date IS NOT NULL
)"""

COHORT_METRICS_SQL = f"""{_COHORT_PURCHASES}
SELECT cohort_month, CAST(count(DISTINCT customer_id) AS BIGINT) AS cohort_size,
  CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue, CAST(count(*) AS BIGINT) AS total_transactions,
  CAST(sum(amount) AS DOUBLE) / count(DISTINCT customer_id) AS revenue_per_customer,
  count(*) / count(DISTINCT customer_id) AS transactions_per_customer
FROM cohort_purchases GROUP BY 1 ORDER BY 1"""

EARLIEST_COHORTS_SQL = f"""SELECT * FROM ({COHORT_METRICS_SQL}) ORDER BY cohort_month LIMIT 10"""

COHORT_RETENTION_MATRIX_SQL = f"""{_COHORT_PURCHASES},
offsets AS (
  SELECT cohort_month, customer_id,
    CAST((12 * year(transaction_date) + month(transaction_date))
       - (12 * year(registration_date) + month(registration_date)) AS INTEGER) AS month_offset
  FROM cohort_purchases
),
sizes AS (
  SELECT strftime(registration_date, '%Y-%m') AS cohort_month, count(*) AS cohort_customers
  FROM clean_customers WHERE registration_date IS NOT NULL GROUP BY 1
)
SELECT o.cohort_month, o.month_offset, CAST(count(DISTINCT o.customer_id) AS BIGINT) AS active_buyers,
  CAST(any_value(s.cohort_customers) AS BIGINT) AS cohort_customers,
  100.0 * count(DISTINCT o.customer_id) / any_value(s.cohort_customers) AS retention_pct
FROM offsets o JOIN sizes s USING (cohort_month) WHERE o.month_offset >= 0 GROUP BY 1, 2"""

REGISTRATION_COHORTS_SQL = f"""{_WITH_CLEAN},
per_buyer AS (SELECT customer_id, sum(amount) AS revenue FROM clean_purchases GROUP BY 1)
SELECT strftime(c.registration_date, '%Y-%m') AS cohort_month, CAST(count(*) AS BIGINT) AS registered,
  CAST(count(b.customer_id) AS BIGINT) AS buyers, 100.0 * count(b.customer_id) / count(*) AS conversion_pct,
  CAST(coalesce(sum(b.revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM clean_customers c LEFT JOIN per_buyer b ON c.customer_id = b.customer_id
WHERE c.registration_date IS NOT NULL GROUP BY 1"""

FIRST_PURCHASE_LAG_SQL = f"""{_WITH_PROFILE}
SELECT strftime(registration_date, '%Y-%m') AS cohort_month, CAST(count(*) AS BIGINT) AS buyers,
  CAST(count(*) FILTER (WHERE first_purchase_date < registration_date) AS BIGINT) AS buyers_before_registration,
  avg(date_diff('day', registration_date, first_purchase_date))
    FILTER (WHERE first_purchase_date >= registration_date) AS avg_days_to_first_purchase
FROM profile WHERE registration_date IS NOT NULL AND total_transactions > 0 GROUP BY 1"""

# ---------------------------------------------------------------------------------------------
# buying behaviour

FAVORITE_CATEGORY_SQL = f"""{_WITH_PROFILE},
per_cat AS (
  SELECT p.customer_id, p.product_category, count(*) AS n, sum(p.amount) AS revenue
  FROM clean_purchases p JOIN profile f ON p.customer_id = f.customer_id
  WHERE f.total_transactions > 0 GROUP BY 1, 2
)
SELECT c.customer_id, c.product_category AS favorite_category, CAST(c.n AS BIGINT) AS purchases,
  c.n / f.total_transactions AS share
FROM per_cat c JOIN profile f USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY c.customer_id ORDER BY c.n DESC, c.revenue DESC, c.product_category) = 1"""

PURCHASE_GAPS_SQL = f"""{_WITH_CLEAN},
days AS (SELECT DISTINCT customer_id, transaction_date FROM clean_purchases),
gaps AS (
  SELECT *, date_diff('day', lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date),
                      transaction_date) AS gap
  FROM days
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS purchase_days,
  date_diff('day', min(transaction_date), max(transaction_date)) / (count(*) - 1) AS mean_gap_days,
  CAST(max(gap) AS INTEGER) AS max_gap_days,
  CAST(date_diff('day', max(transaction_date), DATE '{AS_OF}') AS INTEGER) AS days_since_last
FROM gaps GROUP BY 1 HAVING count(*) >= 2"""

REPEAT_PURCHASE_RATE_SQL = f"""{_WITH_CLEAN},
months AS (SELECT DISTINCT customer_id, strftime(transaction_date, '%Y-%m') AS month FROM clean_purchases),
flagged AS (SELECT *, month > min(month) OVER (PARTITION BY customer_id) AS is_returning FROM months)
SELECT month, CAST(count(*) AS BIGINT) AS buyers, CAST(count(*) FILTER (WHERE is_returning) AS BIGINT) AS returning_buyers,
  100.0 * count(*) FILTER (WHERE is_returning) / count(*) AS returning_pct
FROM flagged GROUP BY 1 ORDER BY 1"""

CATEGORY_CROSS_PURCHASE_SQL = f"""{_WITH_CLEAN},
cats AS (SELECT DISTINCT customer_id, product_category FROM clean_purchases)
SELECT a.product_category AS category_a, b.product_category AS category_b,
  CAST(count(DISTINCT a.customer_id) AS BIGINT) AS customers
FROM cats a JOIN cats b ON a.customer_id = b.customer_id AND a.product_category <= b.product_category
GROUP BY 1, 2"""

REACTIVATION_EVENTS_SQL = f"""{_WITH_CLEAN},
days AS (SELECT DISTINCT customer_id, transaction_date FROM clean_purchases),
prev AS (
  SELECT *, lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS previous_purchase_date
  FROM days
)
SELECT p.transaction_id, p.customer_id, p.transaction_date, d.previous_purchase_date,
  CAST(date_diff('day', d.previous_purchase_date, p.transaction_date) AS INTEGER) AS gap_days_observed
FROM clean_purchases p JOIN prev d ON p.customer_id = d.customer_id AND p.transaction_date = d.transaction_date
WHERE date_diff('day', d.previous_purchase_date, p.transaction_date) > 90"""

# ---------------------------------------------------------------------------------------------
# data quality and reconciliation

ORPHAN_PURCHASES_SQL = f"""{_WITH_CLEAN}
SELECT p.customer_id, CAST(count(*) AS BIGINT) AS transaction_count,
  CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_revenue,
  min(p.transaction_date) AS first_purchase_date, max(p.transaction_date) AS last_purchase_date,
  p.customer_id IN (SELECT customer_id FROM customer_updates) AS in_change_feed
FROM clean_purchases p WHERE p.customer_id NOT IN (SELECT customer_id FROM clean_customers)
GROUP BY 1"""

PURCHASES_BEFORE_REGISTRATION_SQL = f"""{_WITH_CLEAN}
SELECT p.transaction_id, p.customer_id, p.transaction_date, c.registration_date,
  CAST(date_diff('day', p.transaction_date, c.registration_date) AS INTEGER) AS days_before
FROM clean_purchases p JOIN clean_customers c ON p.customer_id = c.customer_id
WHERE c.registration_date > p.transaction_date"""

INGEST_QUALITY_REPORT_SQL = f"""{_WITH_CLEAN},
q AS (SELECT reason, count(*) AS n FROM classified_purchases GROUP BY 1),
m AS (
  SELECT 'purchase_rows' AS measure, (SELECT count(*) FROM purchases) AS value
  UNION ALL SELECT 'purchase_exact_repeats', (SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases))
  UNION ALL SELECT 'purchase_superseded', (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) - (SELECT count(DISTINCT transaction_id) FROM purchases)
  UNION ALL SELECT 'transactions', (SELECT count(DISTINCT transaction_id) FROM purchases)
  UNION ALL SELECT 'valid_transactions', (SELECT count(*) FROM clean_purchases)
  UNION ALL SELECT 'quarantined_missing_customer', coalesce((SELECT n FROM q WHERE reason = 'missing_customer'), 0)
  UNION ALL SELECT 'quarantined_bad_date', coalesce((SELECT n FROM q WHERE reason = 'bad_date'), 0)
  UNION ALL SELECT 'quarantined_bad_amount', coalesce((SELECT n FROM q WHERE reason = 'bad_amount'), 0)
  UNION ALL SELECT 'quarantined_bad_category', coalesce((SELECT n FROM q WHERE reason = 'bad_category'), 0)
  UNION ALL SELECT 'quarantined_bad_payment', coalesce((SELECT n FROM q WHERE reason = 'bad_payment'), 0)
  UNION ALL SELECT 'unknown_customer', (SELECT count(*) FROM clean_purchases WHERE customer_id NOT IN (SELECT customer_id FROM clean_customers))
  UNION ALL SELECT 'before_registration', (SELECT count(*) FROM clean_purchases p JOIN clean_customers c USING (customer_id) WHERE p.transaction_date < c.registration_date)
  UNION ALL SELECT 'customer_rows', (SELECT count(*) FROM customers)
  UNION ALL SELECT 'customers', (SELECT count(DISTINCT customer_id) FROM customers)
  UNION ALL SELECT 'customer_values_rejected', (SELECT sum(
      CAST(l.age IS NOT NULL AND c.age IS NULL AS INTEGER)
    + CAST(l.gender IS NOT NULL AND c.gender IS NULL AS INTEGER)
    + CAST(l.location IS NOT NULL AND c.location IS NULL AS INTEGER)
    + CAST(l.membership_level IS NOT NULL AND c.membership_level IS NULL AS INTEGER)
    + CAST(l.registration_date IS NOT NULL AND c.registration_date IS NULL AS INTEGER))
    FROM latest_customers l JOIN clean_customers c USING (customer_id))
)
SELECT measure, CAST(value AS BIGINT) AS value FROM m"""

BATCH_QUALITY_METRICS_SQL = f"""WITH {_CLEAN_CUSTOMERS},
distinct_rows AS (SELECT DISTINCT * FROM purchases),
judged AS (
  SELECT d.batch_id, nullif(upper(trim(d.customer_id, {_PAD})), '') AS cid,
    (nullif(upper(trim(d.customer_id, {_PAD})), '') IS NULL
     OR d.transaction_date IS NULL OR d.transaction_date < DATE '2000-01-01' OR d.transaction_date > DATE '{AS_OF}'
     OR d.amount IS NULL OR CAST(d.amount AS DECIMAL(12,2)) <= 0
     OR {_label('d.product_category', ('Electronics', 'Clothing', 'Food', 'Books', 'Sports', 'Home', 'Beauty', 'Toys'))} IS NULL
     OR {_label('d.payment_method', ('Credit Card', 'Debit Card', 'PayPal', 'Cash'))} IS NULL) AS invalid,
    coalesce(d.ingested_at > CAST(d.transaction_date + INTERVAL 3 DAY AS TIMESTAMP), false) AS late
  FROM distinct_rows d
),
per_batch AS (
  SELECT batch_id, count(*) AS distinct_records, count(*) FILTER (WHERE invalid) AS invalid_records,
    count(*) FILTER (WHERE late) AS late_records,
    count(*) FILTER (WHERE NOT invalid AND cid NOT IN (SELECT customer_id FROM clean_customers)) AS unknown_customer_records
  FROM judged GROUP BY 1
),
raw AS (SELECT batch_id, count(*) AS raw_rows FROM purchases GROUP BY 1)
SELECT r.batch_id, CAST(r.raw_rows AS BIGINT) AS raw_rows, CAST(p.distinct_records AS BIGINT) AS distinct_records,
  CAST(r.raw_rows - p.distinct_records AS BIGINT) AS repeated_rows, CAST(p.invalid_records AS BIGINT) AS invalid_records,
  CAST(p.late_records AS BIGINT) AS late_records, CAST(p.unknown_customer_records AS BIGINT) AS unknown_customer_records
FROM raw r JOIN per_batch p USING (batch_id)"""

# ---------------------------------------------------------------------------------------------
# customer versions


def _normalized_values(alias: str) -> str:
    return f"""CASE WHEN {alias}.age BETWEEN 18 AND 120 THEN {alias}.age END AS age,
    {_label(alias + '.gender', ('M', 'F'))} AS gender,
    {_label(alias + '.location', ('North', 'South', 'East', 'West', 'Central'))} AS location,
    {_label(alias + '.membership_level', ('Bronze', 'Silver', 'Gold', 'Platinum'))} AS membership_level,
    CASE WHEN {alias}.registration_date BETWEEN DATE '2000-01-01' AND DATE '{AS_OF}'
         THEN {alias}.registration_date END AS registration_date"""


_CHANGES = """
changes AS (
  SELECT * FROM customer_updates QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY changed_at) = 1
)"""

_HISTORY = f"""{_CHANGES},
versions AS (
  SELECT DISTINCT customer_id, updated_at AS time, 0 AS kind, CAST(-1 AS BIGINT) AS cid, 'U' AS op,
    age, gender, location, membership_level, registration_date FROM customers
  UNION ALL
  SELECT customer_id, changed_at, 1, change_id, upper(op), age, gender, location, membership_level,
    registration_date FROM changes
),
sequenced AS (
  SELECT *, lead(time) OVER (PARTITION BY customer_id ORDER BY time, kind, cid) AS valid_to FROM versions
),
history AS (
  SELECT v.customer_id, {_normalized_values('v')}, v.time AS valid_from, v.valid_to,
    v.valid_to IS NULL AS is_current
  FROM sequenced v WHERE v.op <> 'D' AND (v.valid_to IS NULL OR v.valid_to <> v.time)
)"""

CUSTOMER_HISTORY_SQL = f"""WITH {_HISTORY}
SELECT * FROM history"""

MERGE_CUSTOMER_UPDATES_SQL = f"""WITH {_CHANGES},
candidates AS (
  SELECT customer_id, updated_at AS time, 0 AS kind, CAST(-1 AS BIGINT) AS cid, 'U' AS op,
    age, gender, location, membership_level, registration_date FROM customers
  UNION ALL
  SELECT customer_id, changed_at, 1, change_id, upper(op), age, gender, location, membership_level,
    registration_date FROM changes
),
winners AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY time DESC, kind DESC, cid DESC) = 1
)
SELECT w.customer_id, {_normalized_values('w')},
  CASE WHEN w.kind = 1 THEN 'change' ELSE 'snapshot' END AS source, w.time AS version_time
FROM winners w WHERE w.op <> 'D'"""

MEMBERSHIP_CHANGES_SQL = f"""WITH {_HISTORY},
pairs AS (
  SELECT customer_id, valid_from, membership_level AS to_level,
    lag(membership_level) OVER (PARTITION BY customer_id ORDER BY valid_from) AS from_level,
    lag(valid_to) OVER (PARTITION BY customer_id ORDER BY valid_from) AS prev_valid_to
  FROM history
)
SELECT strftime(valid_from, '%Y-%m') AS change_month, from_level, to_level, CAST(count(*) AS BIGINT) AS change_count,
  CASE WHEN list_position(['Bronze', 'Silver', 'Gold', 'Platinum'], to_level)
          > list_position(['Bronze', 'Silver', 'Gold', 'Platinum'], from_level) THEN 'up' ELSE 'down' END AS direction
FROM pairs
WHERE prev_valid_to = valid_from AND from_level IS NOT NULL AND to_level IS NOT NULL AND from_level <> to_level
GROUP BY 1, 2, 3"""

REVENUE_BY_MEMBERSHIP_AT_PURCHASE_SQL = f"""{_WITH_CLEAN}, {_HISTORY},
looked_up AS (
  SELECT p.customer_id, p.amount,
    CAST(p.transaction_date + INTERVAL 1 DAY AS TIMESTAMP) AS t
  FROM clean_purchases p
),
levels AS (
  SELECT l.*,
    (SELECT count(*) FROM history h WHERE h.customer_id = l.customer_id AND h.valid_from <= l.t) AS n_before,
    (SELECT any_value(h.membership_level) FROM history h WHERE h.customer_id = l.customer_id
       AND h.valid_from <= l.t AND (h.valid_to IS NULL OR l.t < h.valid_to)) AS covering,
    (SELECT h.membership_level FROM history h WHERE h.customer_id = l.customer_id
       ORDER BY h.valid_from LIMIT 1) AS earliest
  FROM looked_up l
)
SELECT CASE WHEN n_before = 0 THEN earliest ELSE covering END AS membership_level,
  CAST(count(*) AS BIGINT) AS transaction_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers,
  CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue
FROM levels GROUP BY 1"""

# ---------------------------------------------------------------------------------------------
# segments over time

_SEGMENT_OF = """CASE
  WHEN r = 5 AND f = 5 AND m = 5 THEN 'Champions' WHEN r = 5 AND m = 5 THEN 'Loyal Customers'
  WHEN r = 5 THEN 'Potential Loyalists' WHEN f = 5 OR m = 5 THEN 'Big Spenders'
  WHEN r = 3 THEN 'At Risk' WHEN r = 1 THEN 'Lost' ELSE 'Regular' END"""

_SCORES_OF = """
  CASE WHEN rec <= 30 THEN 5 WHEN rec <= 60 THEN 4 WHEN rec <= 90 THEN 3 WHEN rec <= 180 THEN 2 ELSE 1 END AS r,
  CASE WHEN n >= 50 THEN 5 WHEN n >= 30 THEN 4 WHEN n >= 15 THEN 3 WHEN n >= 5 THEN 2 ELSE 1 END AS f,
  CASE WHEN spent >= 5000 THEN 5 WHEN spent >= 2000 THEN 4 WHEN spent >= 1000 THEN 3 WHEN spent >= 500 THEN 2 ELSE 1 END AS m"""

SEGMENT_TREND_SQL = f"""{_WITH_CLEAN},
ends AS (SELECT CAST(last_day(make_date(2025, CAST(m AS INTEGER), 1)) AS DATE) AS month_end FROM (SELECT unnest(range(1, 13)) AS m)),
at_end AS (
  SELECT e.month_end, c.customer_id, count(p.transaction_id) AS n, coalesce(sum(p.amount), 0) AS spent,
    CASE WHEN count(p.transaction_id) > 0 THEN date_diff('day', max(p.transaction_date), e.month_end) ELSE 999 END AS rec
  FROM ends e CROSS JOIN clean_customers c
  LEFT JOIN clean_purchases p ON p.customer_id = c.customer_id AND p.transaction_date <= e.month_end
  GROUP BY 1, 2
),
scored AS (SELECT *, {_SCORES_OF} FROM at_end)
SELECT month_end, {_SEGMENT_OF} AS customer_segment, CAST(count(*) AS BIGINT) AS customer_count,
  CAST(sum(spent) AS DOUBLE) / count(*) AS avg_lifetime_value
FROM scored GROUP BY 1, 2"""

SEGMENT_TRANSITIONS_SQL = f"""{_WITH_CLEAN},
ends AS (SELECT DATE '2025-09-30' AS d, 'from' AS which UNION ALL SELECT DATE '2025-12-31', 'to'),
at_end AS (
  SELECT e.which, c.customer_id, count(p.transaction_id) AS n, coalesce(sum(p.amount), 0) AS spent,
    CASE WHEN count(p.transaction_id) > 0 THEN date_diff('day', max(p.transaction_date), e.d) ELSE 999 END AS rec
  FROM ends e CROSS JOIN clean_customers c
  LEFT JOIN clean_purchases p ON p.customer_id = c.customer_id AND p.transaction_date <= e.d
  GROUP BY e.which, e.d, c.customer_id
),
scored AS (SELECT which, customer_id, {_SEGMENT_OF} AS segment FROM (SELECT *, {_SCORES_OF} FROM at_end))
SELECT a.segment AS from_segment, b.segment AS to_segment, CAST(count(*) AS BIGINT) AS customer_count
FROM scored a JOIN scored b ON a.customer_id = b.customer_id AND a.which = 'from' AND b.which = 'to'
GROUP BY 1, 2"""

CUSTOMER_VALUE_TREND_SQL = f"""{_WITH_CLEAN},
ends AS (SELECT CAST(last_day(make_date(2024, 12, 1) + to_months(CAST(m AS INTEGER))) AS DATE) AS month_end
  FROM (SELECT unnest(range(0, 13)) AS m)),
at_end AS (
  SELECT e.month_end, c.customer_id, count(p.transaction_id) AS n, coalesce(sum(p.amount), 0) AS spent,
    CASE WHEN count(p.transaction_id) > 0 THEN date_diff('day', max(p.transaction_date), e.month_end) ELSE 999 END AS rec
  FROM ends e CROSS JOIN clean_customers c
  LEFT JOIN clean_purchases p ON p.customer_id = c.customer_id AND p.transaction_date <= e.month_end
  GROUP BY 1, 2
),
scored AS (SELECT *, {_SCORES_OF} FROM at_end),
labelled AS (SELECT month_end, {_SEGMENT_OF} AS customer_segment, sum(spent) AS spent FROM scored GROUP BY 1, 2),
labels AS (SELECT unnest(['Champions', 'Loyal Customers', 'Potential Loyalists', 'Big Spenders', 'At Risk',
  'Lost', 'Regular']) AS customer_segment),
filled AS (
  SELECT month_end, customer_segment, CAST(coalesce(spent, 0) AS DECIMAL(18,2)) AS lifetime_value
  FROM ends CROSS JOIN labels LEFT JOIN labelled USING (month_end, customer_segment)
)
SELECT month_end, customer_segment, lifetime_value, CAST(value_change AS DECIMAL(18,2)) AS value_change
FROM (SELECT *, lifetime_value - lag(lifetime_value) OVER (PARTITION BY customer_segment ORDER BY month_end)
        AS value_change FROM filled)
WHERE month_end >= DATE '2025-01-01'"""

REPURCHASE_SURVIVAL_SQL = f"""{_WITH_CLEAN},
known AS (SELECT p.* FROM clean_purchases p JOIN clean_customers USING (customer_id)),
days AS (SELECT DISTINCT customer_id, transaction_date AS day FROM known),
states AS (
  SELECT d.customer_id, d.day, count(*) AS n, sum(p.amount) AS spent, 0 AS rec
  FROM days d JOIN known p ON p.customer_id = d.customer_id AND p.transaction_date <= d.day GROUP BY 1, 2
),
scored AS (SELECT *, {_SCORES_OF} FROM states),
waits AS (
  SELECT {_SEGMENT_OF} AS customer_segment,
    lead(day) OVER (PARTITION BY customer_id ORDER BY day) IS NOT NULL AS ended,
    date_diff('day', day, coalesce(lead(day) OVER (PARTITION BY customer_id ORDER BY day), DATE '{AS_OF}')) AS wait
  FROM scored
),
ends AS (SELECT customer_segment, wait, count(*) AS repurchases FROM waits WHERE ended GROUP BY 1, 2),
counted AS (
  SELECT customer_segment, wait, repurchases,
    (SELECT count(*) FROM waits w WHERE w.customer_segment = e.customer_segment AND w.wait >= e.wait) AS at_risk
  FROM ends e
)
SELECT customer_segment, CAST(wait AS INTEGER) AS wait_days, CAST(at_risk AS BIGINT) AS at_risk,
  CAST(repurchases AS BIGINT) AS repurchases,
  product(1 - repurchases / at_risk) OVER (PARTITION BY customer_segment ORDER BY wait) AS still_waiting
FROM counted"""

CATEGORY_AFFINITY_LIFT_SQL = f"""{_WITH_CLEAN},
cats AS (SELECT DISTINCT customer_id, product_category FROM clean_purchases),
buyers AS (SELECT product_category, count(*) AS n FROM cats GROUP BY 1),
pairs AS (
  SELECT a.product_category AS category_a, b.product_category AS category_b,
    (SELECT count(*) FROM cats x JOIN cats y USING (customer_id)
     WHERE x.product_category = a.product_category AND y.product_category = b.product_category) AS both_bought,
    CAST(a.n AS DOUBLE) * b.n / (SELECT count(DISTINCT customer_id) FROM cats) AS expected
  FROM buyers a JOIN buyers b ON a.product_category < b.product_category
)
SELECT category_a, category_b, CAST(both_bought AS BIGINT) AS pair_buyers, expected AS expected_buyers,
  both_bought / expected AS lift
FROM pairs"""

SUSPECT_AMOUNTS_SQL = f"""{_WITH_CLEAN},
ranked AS (
  SELECT product_category, amount, row_number() OVER (PARTITION BY product_category ORDER BY amount) AS rank,
    count(*) OVER (PARTITION BY product_category) AS n
  FROM clean_purchases
),
medians AS (SELECT product_category, amount AS category_median FROM ranked WHERE rank = (n + 1) // 2)
SELECT transaction_id, customer_id, transaction_date, product_category, amount, category_median,
  CAST(amount AS DOUBLE) / CAST(category_median AS DOUBLE) AS ratio
FROM clean_purchases JOIN medians USING (product_category) WHERE amount > 100 * category_median"""

# Every received version of a purchase judged on its own, not only the latest.
_EVERY_VERSION = _CLASSIFIED_PURCHASES.replace(
    "QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1", "")

REVENUE_RESTATEMENT_SQL = f"""WITH {_EVERY_VERSION},
versions AS (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS first_day FROM classified_purchases),
months AS (SELECT DISTINCT first_day AS m FROM versions WHERE reason IS NULL),
at_close AS (
  SELECT m, transaction_id, amount FROM (
    SELECT m, v.* FROM months JOIN versions v ON v.ingested_at < m + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY m, transaction_id ORDER BY ingested_at DESC) = 1
  ) WHERE reason IS NULL AND first_day = m
),
today AS (
  SELECT first_day AS m, transaction_id, amount FROM (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
  ) WHERE reason IS NULL
)
SELECT strftime(m, '%Y-%m') AS month,
  CAST(coalesce(sum(c.amount), 0) AS DECIMAL(18,2)) AS closed_revenue,
  CAST(coalesce(sum(t.amount) FILTER (WHERE c.amount IS NULL), 0) AS DECIMAL(18,2)) AS added_revenue,
  CAST(coalesce(sum(c.amount) FILTER (WHERE t.amount IS NULL), 0) AS DECIMAL(18,2)) AS removed_revenue,
  CAST(coalesce(sum(t.amount - c.amount), 0) AS DECIMAL(18,2)) AS corrected_revenue,
  CAST(coalesce(sum(t.amount), 0) AS DECIMAL(18,2)) AS current_revenue
FROM at_close c FULL JOIN today t USING (m, transaction_id) GROUP BY m"""

# Full-width characters as ordinary ones, and runs of white space as one space.
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F))) + "\u3000"
_ORDINARY = "".join(map(chr, range(0x21, 0x7F))).replace("'", "''") + " "


def _repaired(col: str) -> str:
    return f"regexp_replace(translate({col}, '{_FULL_WIDTH}', '{_ORDINARY}'), '[ \\t\u00a0]+', ' ', 'g')"


_AFTER_REPAIR = _CLASSIFIED_PURCHASES.replace("SELECT * FROM purchases", f"""SELECT * REPLACE (
    {_repaired('product_category')} AS product_category, {_repaired('payment_method')} AS payment_method)
  FROM purchases""")

QUARANTINE_REPLAY_SQL = f"""WITH former AS (
  WITH {_CLASSIFIED_PURCHASES} SELECT transaction_id, reason FROM classified_purchases WHERE reason IS NOT NULL
), {_AFTER_REPAIR}
SELECT transaction_id, customer_id, transaction_date, product_category, amount, quantity, payment_method,
  is_weekend, hour_of_day, ingested_at, batch_id, former.reason AS former_reason
FROM clean_purchases JOIN former USING (transaction_id)"""

ERASE_DELETED_CUSTOMERS_SQL = f"""{_WITH_CLEAN}, {_CHANGES},
candidates AS (
  SELECT customer_id, updated_at AS time, 0 AS kind, CAST(-1 AS BIGINT) AS cid, 'U' AS op FROM customers
  UNION ALL SELECT customer_id, changed_at, 1, change_id, upper(op) FROM changes
),
deleted AS (
  SELECT customer_id FROM (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY time DESC, kind DESC, cid DESC) = 1
  ) WHERE op = 'D'
)
SELECT transaction_id, CASE WHEN customer_id NOT IN (SELECT customer_id FROM deleted) THEN customer_id END AS customer_id,
  transaction_date, product_category, amount, quantity, payment_method, is_weekend, hour_of_day, ingested_at, batch_id
FROM clean_purchases"""

REVENUE_CONCENTRATION_SQL = f"""{_WITH_PROFILE},
buyers AS (
  SELECT total_spent, row_number() OVER (ORDER BY total_spent DESC, customer_id) AS rn
  FROM profile WHERE total_transactions > 0
),
total AS (SELECT count(*) AS n, sum(total_spent) AS s FROM buyers),
shares AS (SELECT unnest([0.01, 0.1, 0.2]) AS share)
SELECT CAST(share AS DOUBLE) AS share, CAST(ceil(share * n) AS BIGINT) AS top_customers,
  CAST(coalesce((SELECT sum(total_spent) FROM buyers WHERE rn <= ceil(share * n)), 0) AS DECIMAL(18,2)) AS top_revenue,
  CAST(coalesce((SELECT sum(total_spent) FROM buyers WHERE rn <= ceil(share * n)), 0) AS DOUBLE) / nullif(CAST(s AS DOUBLE), 0) AS revenue_share
FROM shares, total"""

# ---------------------------------------------------------------------------------------------
# clustering

_FEATURES = ("age", "total_transactions", "total_spent", "avg_transaction_value", "recency_days",
             "purchase_frequency", "category_diversity", "gender_indexed", "location_indexed",
             "membership_indexed")

_VECTORS = f"""{_WITH_PROFILE},
kept AS (
  SELECT * FROM profile
  WHERE age IS NOT NULL AND gender IS NOT NULL AND location IS NOT NULL AND membership_level IS NOT NULL
),
gi AS (SELECT gender, CAST(row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS DOUBLE) AS gender_indexed FROM kept GROUP BY 1),
li AS (SELECT location, CAST(row_number() OVER (ORDER BY count(*) DESC, location) - 1 AS DOUBLE) AS location_indexed FROM kept GROUP BY 1),
mi AS (SELECT membership_level, CAST(row_number() OVER (ORDER BY count(*) DESC, membership_level) - 1 AS DOUBLE) AS membership_indexed FROM kept GROUP BY 1),
raw AS (
  SELECT k.customer_id, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in _FEATURES)}
  FROM kept k JOIN gi USING (gender) JOIN li USING (location) JOIN mi USING (membership_level)
),
sd AS (SELECT {', '.join(f'stddev_samp({c}) AS {c}' for c in _FEATURES)} FROM raw),
vectors AS (
  SELECT raw.customer_id, {', '.join(f'raw.{c}' for c in _FEATURES)},
    {', '.join(f'CASE WHEN sd.{c} > 0 THEN raw.{c} / sd.{c} ELSE 0.0 END AS s_{c}' for c in _FEATURES)}
  FROM raw, sd
)"""

CUSTOMER_FEATURE_VECTORS_SQL = f"""{_VECTORS}
SELECT * FROM vectors"""

_ASSIGNED = f"""{_VECTORS},
centroids AS (
  SELECT row_number() OVER (ORDER BY customer_id) - 1 AS cluster, {', '.join(f's_{c} AS c_{c}' for c in _FEATURES)}
  FROM vectors ORDER BY customer_id LIMIT 5
),
distances AS (
  SELECT v.*, c.cluster, {' + '.join(f'pow(v.s_{c} - c.c_{c}, 2)' for c in _FEATURES)} AS dist
  FROM vectors v, centroids c
),
assigned AS (
  SELECT * EXCLUDE (dist) FROM distances
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY dist, cluster) = 1
)"""

ASSIGN_CLUSTERS_SQL = f"""{_ASSIGNED}
SELECT customer_id, CAST(cluster AS INTEGER) AS cluster FROM assigned"""

SILHOUETTE_SCORE_SQL = f"""{_ASSIGNED},
pairs AS (
  SELECT x.customer_id, x.cluster AS cx, y.cluster AS cy,
    {' + '.join(f'pow(x.s_{c} - y.s_{c}, 2)' for c in _FEATURES)} AS d
  FROM assigned x JOIN assigned y ON x.customer_id <> y.customer_id
),
means AS (SELECT customer_id, cx, cy, avg(d) AS md FROM pairs GROUP BY 1, 2, 3),
sizes AS (SELECT cluster, count(*) AS n FROM assigned GROUP BY 1),
per_point AS (
  SELECT a.customer_id, s.n,
    coalesce((SELECT md FROM means m WHERE m.customer_id = a.customer_id AND m.cy = a.cluster), 0) AS a_,
    (SELECT min(md) FROM means m WHERE m.customer_id = a.customer_id AND m.cy <> a.cluster) AS b_
  FROM assigned a JOIN sizes s USING (cluster)
)
SELECT CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN NULL ELSE avg(
  CASE WHEN n = 1 OR greatest(a_, b_) = 0 THEN 0.0 ELSE (b_ - a_) / greatest(a_, b_) END) END AS silhouette
FROM per_point"""

DAILY_CATEGORY_REVENUE_SQL = f"""{_WITH_CLEAN}
SELECT transaction_date, product_category, CAST(count(*) AS BIGINT) AS transaction_count,
  CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue
FROM clean_purchases GROUP BY 1, 2"""
