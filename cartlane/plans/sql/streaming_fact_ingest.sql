-- The order-line fact, as the job writes it.
SELECT * FROM fact_orders
