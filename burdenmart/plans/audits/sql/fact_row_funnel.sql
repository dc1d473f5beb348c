-- uses: parsed_admissions
SELECT
    nu_ano,
    CASE
        WHEN nu_ano IS NULL OR nu_ano NOT BETWEEN 2011 AND 2021 THEN 'year'
        WHEN nu_idade IS NULL OR nu_idade < 35 THEN 'age'
        WHEN nu_mes IS NULL THEN 'month'
        WHEN munic_res IS NULL THEN 'residence'
        WHEN diag_princ IS NULL THEN 'diagnosis'
        WHEN cnes IS NULL THEN 'facility'
        ELSE 'kept'
    END AS fate,
    count(*) AS n_rows,
    count(*) - count(n_aih) AS n_unnumbered,
    sum(gross_cost)::DECIMAL(20, 2) AS gross_cost
FROM parsed_admissions
GROUP BY ALL
