WITH books AS (
    SELECT caller_id, company, count(*) OVER (PARTITION BY caller_id) AS size
    FROM employee_sales
    WHERE caller_id IS NOT NULL AND company IS NOT NULL
    GROUP BY caller_id, company
    QUALIFY size >= 4
)
SELECT
    one.caller_id,
    other.caller_id AS other_id,
    count(*) AS shared_companies,
    count(*) / (one.size + other.size - count(*)) AS similarity
FROM books AS one JOIN books AS other USING (company)
WHERE one.caller_id < other.caller_id
GROUP BY one.caller_id, other.caller_id, one.size, other.size
HAVING similarity >= 0.5
