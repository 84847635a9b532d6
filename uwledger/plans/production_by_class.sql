WITH /*segments*/, /*agent*/
SELECT as_of_date, cob, CAST(sum((premium - discount) * w) AS DOUBLE) AS gwp
FROM weighted
WHERE uw_year = 2025
GROUP BY as_of_date, cob
