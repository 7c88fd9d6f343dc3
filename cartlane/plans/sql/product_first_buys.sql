, placed AS (
    SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS nth
    FROM fact_orders WHERE user_id IS NOT NULL AND order_number IS NOT NULL
),
firsts AS (
    SELECT f.product_id, count(*) AS first_customers,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM placed l WHERE l.user_id = f.user_id
                                          AND l.product_id = f.product_id AND l.nth > 1)) AS returning_customers
    FROM placed f WHERE nth = 1 GROUP BY f.product_id
)
SELECT product_id, first_customers, returning_customers, returning_customers / first_customers AS return_share,
       CAST(rank() OVER (ORDER BY returning_customers DESC) AS INTEGER) AS rank
FROM firsts
