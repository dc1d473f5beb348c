-- uses: parsed_admissions, kept_landing
WITH sides AS (
    SELECT *, false AS delivered FROM parsed_admissions
    UNION ALL BY NAME
    SELECT *, true AS delivered FROM kept_landing
), comparable AS (
    SELECT nu_ano, nu_mes, delivered,
    n_aih, uf_zi, ano_cmpt, mes_cmpt, munic_res, munic_mov, sexo, nasc, idade, cod_idade,
    raca_cor, dias_perm, morte, diag_princ, diag_secun, val_tot, cnes, dt_inter
    FROM sides
    WHERE regexp_full_match(n_aih, '[0-9]{13}') AND n_aih <> '0000000000000'
        AND nu_ano IS NOT NULL AND nu_mes IS NOT NULL
    QUALIFY count(DISTINCT delivered) OVER (PARTITION BY nu_ano, nu_mes) = 2
), field_values AS (
    SELECT
        nu_ano,
        nu_mes,
        n_aih,
        field,
        bool_or(delivered) AS in_delivery,
        bool_or(NOT delivered) AS in_staging
    FROM comparable
    UNPIVOT INCLUDE NULLS (text FOR field IN (* EXCLUDE (nu_ano, nu_mes, n_aih, delivered)))
    GROUP BY nu_ano, nu_mes, n_aih, field, text
)
SELECT
    nu_ano,
    nu_mes,
    n_aih,
    CASE
        WHEN NOT bool_or(in_staging) THEN 'added'
        WHEN NOT bool_or(in_delivery) THEN 'withdrawn'
        ELSE 'changed'
    END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN
        string_agg(DISTINCT field, ',' ORDER BY field) FILTER (in_delivery <> in_staging)
    END AS changed_fields
FROM field_values
GROUP BY nu_ano, nu_mes, n_aih
HAVING bool_or(in_delivery <> in_staging)
