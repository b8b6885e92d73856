-- Payment rows and share per payment type.
SELECT payment_type, CAST(COUNT(*) AS BIGINT) AS payment_count,
       round_even(CAST(100 AS DOUBLE) * COUNT(*) / (SELECT COUNT(payment_type) FROM payments), 2) AS percentage
FROM payments WHERE payment_type IS NOT NULL GROUP BY payment_type
