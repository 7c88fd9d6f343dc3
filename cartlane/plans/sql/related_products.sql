, sizes AS (SELECT product_id, count(*) AS n FROM fact_orders GROUP BY product_id),
shared AS (
    SELECT a.product_id, b.product_id AS related_product_id, count(*) AS shared_orders
    FROM fact_orders a JOIN fact_orders b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
),
ranked AS (
    SELECT s.product_id, s.related_product_id, s.shared_orders,
           s.shared_orders / (x.n + y.n - s.shared_orders) AS similarity
    FROM shared s JOIN sizes x ON s.product_id = x.product_id
    JOIN sizes y ON s.related_product_id = y.product_id
)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id
                               ORDER BY similarity DESC, related_product_id) AS INTEGER) AS rank,
       related_product_id, shared_orders, similarity
FROM ranked QUALIFY rank <= 10
