WITH customers AS (SELECT translate(lower(company), ' .,', '') AS company FROM employee_sales),
fed AS (
    SELECT DISTINCT translate(lower(company), ' .,', '') AS company,
           date_trunc('week', make_timestamp(epoch_us(sold_at)))::DATE AS week
    FROM sales_feed ANTI JOIN employee_sales USING (id)
    WHERE company IS NOT NULL AND sold_at IS NOT NULL
),
active AS (SELECT * FROM fed ANTI JOIN customers USING (company)),
firsts AS (SELECT company, min(week) AS first_week FROM active GROUP BY company),
cohorts AS (SELECT first_week, count(*) AS size FROM firsts GROUP BY first_week)
SELECT first_week,
       ((week - first_week) // 7)::INTEGER AS weeks_later,
       count(*) AS companies,
       count(*) / size AS retention
FROM active JOIN firsts USING (company) JOIN cohorts USING (first_week)
GROUP BY first_week, week, size
