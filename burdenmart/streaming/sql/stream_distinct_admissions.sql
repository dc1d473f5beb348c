-- uses: parsed_admissions
SELECT DISTINCT ON (n_aih, nu_ano, nu_mes) n_aih, nu_ano, nu_mes, cnes, diag_princ, gross_cost
FROM parsed_admissions
WHERE regexp_full_match(n_aih, '[0-9]{13}') AND n_aih <> '0000000000000'
    AND nu_ano IS NOT NULL AND nu_mes IS NOT NULL
ORDER BY gross_cost DESC NULLS LAST, cnes DESC NULLS LAST, diag_princ DESC NULLS LAST
