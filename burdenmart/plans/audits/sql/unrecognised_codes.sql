-- uses: parsed_admissions
WITH lost AS (
    SELECT 'sexo' AS field_name, sexo AS code
    FROM parsed_admissions
    WHERE desc_sexo = 'Desconhecido'
    UNION ALL
    SELECT 'raca_cor', raca_cor FROM parsed_admissions WHERE desc_raca = 'Sem Informação'
    UNION ALL
    SELECT 'diag_princ', diag_princ
    FROM parsed_admissions
    WHERE desc_doenca = 'Outros' AND regexp_full_match(diag_princ, '[A-Z][0-9]{2,3}') IS NOT TRUE
), counts AS (
    SELECT *, count(*) AS n_rows, upper(trim(code, ' ')) AS tidy FROM lost GROUP BY ALL
)
SELECT
    field_name,
    code,
    n_rows,
    CASE field_name
        WHEN 'sexo' THEN CASE tidy WHEN '1' THEN 'Masculino' WHEN '3' THEN 'Feminino' END
        WHEN 'raca_cor' THEN ['Branca', 'Preta', 'Parda', 'Amarela', 'Indígena'][
            nullif(regexp_extract(tidy, '^0?([1-5])$', 1), '')::INT
        ]
        ELSE desc_doenca
    END AS tidy_label
FROM counts
LEFT JOIN disease_rules ON left(tidy, 3) BETWEEN first_category AND last_category
