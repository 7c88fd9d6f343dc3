, days AS (
    SELECT user_id, order_id, order_number,
           sum(greatest(coalesce(days_since_prior_order, 0), 0)) OVER (
               PARTITION BY user_id ORDER BY order_number, order_id ROWS UNBOUNDED PRECEDING) AS day
    FROM staged WHERE user_id IS NOT NULL AND order_number IS NOT NULL
),
last_days AS (
    SELECT user_id, max(day) AS last_day FROM days WHERE order_id IN (SELECT order_id FROM fact_orders) GROUP BY user_id
),
visits AS (
    SELECT DISTINCT d.*, p.aisle_id
    FROM days d JOIN fact_orders f ON d.order_id = f.order_id JOIN dim_product p ON f.product_id = p.product_id
),
lengths AS (
    SELECT aisle_id, next_day IS NOT NULL AS back, coalesce(next_day, last_day) - day AS days
    FROM (SELECT v.*, l.last_day, lead(day) OVER (PARTITION BY v.user_id, aisle_id ORDER BY order_number, order_id) AS next_day
          FROM visits v JOIN last_days l ON v.user_id = l.user_id)
),
curve AS (
    SELECT aisle_id, days, sum(count(*)) OVER (PARTITION BY aisle_id ORDER BY days DESC) AS at_risk,
           count(*) FILTER (WHERE back) AS returned
    FROM lengths GROUP BY aisle_id, days
)
SELECT aisle_id, CAST(days AS BIGINT) AS days, CAST(at_risk AS BIGINT) AS at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY aisle_id ORDER BY days) AS share_away
FROM curve WHERE returned > 0
