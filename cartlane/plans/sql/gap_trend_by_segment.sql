-- Known gaps and their mean by order number within each frequency segment.
SELECT u.frequency_category, s.order_number, count(*) AS gaps,
       avg(s.days_since_prior_order) AS avg_gap
FROM staged s JOIN dim_user u ON s.user_id = u.user_id
WHERE s.days_since_prior_order IS NOT NULL
GROUP BY 1, 2
