-- Customers whose last gap exceeds their mean gap by more than two standard deviations.
, gap AS (
    SELECT user_id, order_number, CAST(days_since_prior_order AS BIGINT) AS days
    FROM staged WHERE days_since_prior_order IS NOT NULL AND user_id IS NOT NULL
),
numbered AS (
    SELECT user_id, days, row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, days DESC) AS place
    FROM gap WHERE order_number IS NOT NULL
),
stats AS (
    SELECT user_id, count(*) AS n, CAST(sum(days) AS BIGINT) AS s, CAST(sum(days * days) AS BIGINT) AS q FROM gap GROUP BY 1
)
SELECT s.user_id, CAST(l.days AS INTEGER) AS last_gap, s.s / s.n AS avg_gap,
       sqrt(CAST(s.n * s.q - s.s * s.s AS DOUBLE)) / s.n AS sd_gap
FROM stats s JOIN numbered l ON l.user_id = s.user_id AND l.place = 1
WHERE s.n * l.days > s.s AND (s.n * l.days - s.s) ** 2 > 4 * (s.n * s.q - s.s * s.s)
