WITH cells(source, column_name, spelling) AS (
    SELECT 'employee_calls', 'area', area FROM employee_calls
    UNION ALL SELECT 'employee_sales', 'country', country FROM employee_sales
    UNION ALL SELECT 'employee_sales', 'product_sold', product_sold FROM employee_sales
), aliases(alias, country) AS (
    VALUES ('at', 'austria'), ('be', 'belgium'), ('ci', 'côte d''ivoire'), ('cw', 'curaçao'),
        ('cz', 'czechia'), ('de', 'germany'), ('dk', 'denmark'), ('es', 'spain'),
        ('fi', 'finland'), ('fr', 'france'), ('gb', 'united kingdom'), ('gr', 'greece'),
        ('holland', 'netherlands'), ('ie', 'ireland'), ('it', 'italy'),
        ('kr', 'korea, republic of'), ('lu', 'luxembourg'), ('nl', 'netherlands'),
        ('no', 'norway'), ('pl', 'poland'), ('pt', 'portugal'), ('se', 'sweden'),
        ('the netherlands', 'netherlands'), ('tr', 'türkiye'), ('uk', 'united kingdom')
)
SELECT source, column_name, spelling, count(*) AS row_count,
       nullif(first_value(spelling) OVER (
           PARTITION BY column_name, coalesce(country, lower(trim(spelling, ' ')))
           ORDER BY count(*) DESC, spelling
       ), spelling) AS usual_spelling
FROM cells LEFT JOIN aliases ON column_name = 'country' AND alias = lower(trim(spelling, ' '))
WHERE trim(spelling, ' ') <> ''
GROUP BY source, column_name, spelling, country
QUALIFY usual_spelling IS NOT NULL
    OR row_count < 0.002::DOUBLE * sum(count(*)) OVER (PARTITION BY column_name)
