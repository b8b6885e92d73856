-- Payment rows per installment count.
SELECT payment_installments, CAST(COUNT(*) AS BIGINT) AS payment_rows
FROM payments WHERE payment_installments IS NOT NULL GROUP BY payment_installments
