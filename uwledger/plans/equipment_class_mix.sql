WITH /*segments*/
SELECT as_of_date, uw_year, equipment_class,
       count(*) AS segments,
       CAST(sum(premium - discount) AS DECIMAL(30,4)) AS gwp,
       CAST(sum(gross_claim) AS DECIMAL(30,4)) AS gross_claim
FROM scoped
GROUP BY as_of_date, uw_year, equipment_class
