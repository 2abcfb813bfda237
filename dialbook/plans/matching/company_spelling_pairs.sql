WITH keys AS (
    SELECT regexp_replace(lower(company), '[ .,]', '', 'g') AS key, count(*) AS sales
    FROM employee_sales
    WHERE key <> ''
    GROUP BY ALL
), variants AS (
    SELECT *, if(cut = 0, key, left(key, cut - 1) || substr(key, cut + 1)) AS variant
    FROM (SELECT *, unnest(generate_series(0, length(key))) AS cut FROM keys)
)
SELECT DISTINCT
    one.key AS company_key,
    other.key AS other_key,
    one.sales AS sale_count,
    other.sales AS other_sale_count
FROM variants AS one JOIN variants AS other USING (variant)
WHERE one.key < other.key AND (one.cut = other.cut OR one.cut = 0 OR other.cut = 0)
