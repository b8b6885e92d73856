-- Each person's state from the record with the smallest customer id.
SELECT customer_unique_id, arg_min(customer_state, customer_id) AS customer_state
FROM customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
