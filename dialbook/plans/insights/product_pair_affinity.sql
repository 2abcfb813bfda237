WITH bought AS (
    SELECT DISTINCT company, product_sold AS product
    FROM employee_sales
    WHERE company IS NOT NULL AND product_sold IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS buyers FROM bought
)
SELECT
    one.product,
    other.product AS other_product,
    count(*) AS companies,
    companies / one.buyers AS confidence,
    confidence * (SELECT count(DISTINCT company) FROM bought) / other.buyers AS lift
FROM counted AS one JOIN counted AS other USING (company)
WHERE one.product <> other.product
GROUP BY one.product, other.product, one.buyers, other.buyers
HAVING count(*) >= 5
