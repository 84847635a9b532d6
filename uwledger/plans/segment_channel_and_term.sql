WITH /*segments*/
SELECT as_of_date, channel, uw_year, uw_month, term_class,
       count(*) AS segments,
       CAST(sum(premium) AS DECIMAL(30,4)) AS premium
FROM scoped
GROUP BY as_of_date, channel, uw_year, uw_month, term_class
