-- uses: parsed_admissions, kept_landing
WITH sides AS (
    SELECT n_aih, false AS delivered, nu_ano, nu_mes, data_carga, gross_cost FROM parsed_admissions
    UNION ALL
    SELECT n_aih, true, nu_ano, nu_mes, NULL, gross_cost FROM kept_landing
)
SELECT
    n_aih,
    CASE
        WHEN bool_and(delivered) OVER (PARTITION BY n_aih) THEN 'inserted'
        WHEN delivered THEN 'updated'
        ELSE 'kept'
    END AS outcome,
    nu_ano,
    nu_mes,
    gross_cost
FROM sides
WHERE regexp_full_match(n_aih, '[0-9]{13}') AND n_aih <> '0000000000000'
QUALIFY 1 = row_number() OVER (
    PARTITION BY n_aih
    ORDER BY delivered DESC, nu_ano DESC NULLS LAST, nu_mes DESC NULLS LAST,
        data_carga DESC NULLS LAST, gross_cost DESC NULLS LAST
)
