-- Review rows per score.
SELECT review_score, CAST(COUNT(*) AS BIGINT) AS review_rows
FROM reviews WHERE review_score IS NOT NULL GROUP BY review_score
