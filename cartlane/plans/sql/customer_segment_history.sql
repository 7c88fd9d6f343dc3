, numbers AS (
    SELECT DISTINCT user_id, order_number FROM staged WHERE user_id IS NOT NULL AND order_number IS NOT NULL
),
so_far AS (
    SELECT n.user_id, n.order_number,
           (SELECT count(days_since_prior_order) FROM staged s
            WHERE s.user_id = n.user_id AND s.order_number <= n.order_number) AS gaps,
           (SELECT sum(days_since_prior_order) FROM staged s
            WHERE s.user_id = n.user_id AND s.order_number <= n.order_number) AS days,
           (SELECT count(*) FROM fact_orders f
            WHERE f.user_id = n.user_id AND f.order_number <= n.order_number) AS n,
           (SELECT count(*) FILTER (WHERE reordered) FROM fact_orders f
            WHERE f.user_id = n.user_id AND f.order_number <= n.order_number) AS r
    FROM numbers n
),
states AS (
    SELECT user_id, order_number,
           CASE WHEN days <= 4 * gaps THEN 'frequent'
                WHEN days BETWEEN 5 * gaps AND 10 * gaps THEN 'regular' ELSE 'rare' END AS frequency_category,
           CASE WHEN 5 * r >= 4 * n THEN 'loyal'
                WHEN 10 * r >= 4 * n AND 10000 * r <= 7999 * n THEN 'balanced' ELSE 'explorer' END AS reorder_category
    FROM so_far WHERE gaps > 0 AND n > 0
),
starts AS (
    SELECT *, lag(frequency_category || reorder_category) OVER (PARTITION BY user_id ORDER BY order_number)
              IS DISTINCT FROM frequency_category || reorder_category AS starts
    FROM states
)
SELECT user_id, order_number AS valid_from,
       lead(order_number) OVER (PARTITION BY user_id ORDER BY order_number) AS valid_to,
       frequency_category, reorder_category
FROM starts WHERE starts
