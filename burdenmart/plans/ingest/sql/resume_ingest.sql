-- uses: kept_landing
SELECT
    file_year,
    file_month,
    count(*) AS n_rows,
    count(DISTINCT n_aih) AS n_numbers,
    sum(gross_cost)::DECIMAL(20, 2) AS gross_cost
FROM kept_landing
GROUP BY ALL
