WITH /*segments*/, /*agent*/
SELECT as_of_date, branch, uw_year,
       CAST(sum((premium - discount) * w) AS DOUBLE) AS gwp,
       CAST(sum(gross_claim * w) AS DOUBLE) AS gross_claim
FROM weighted
WHERE uw_year >= 2023
GROUP BY as_of_date, branch, uw_year
