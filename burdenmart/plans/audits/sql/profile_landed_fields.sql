WITH accepted AS (
    SELECT file_year, file_month,
    n_aih, uf_zi, ano_cmpt, mes_cmpt, munic_res, munic_mov, sexo, nasc, idade, cod_idade,
    raca_cor, dias_perm, morte, diag_princ, diag_secun, val_tot, cnes, dt_inter
    FROM sih_landing
    WHERE file_group = 'RD'
)
SELECT
    file_year,
    file_month,
    field_name,
    count(*) AS n_rows,
    count(*) FILTER (text IS NULL) AS n_null,
    count(*) FILTER (regexp_full_match(text, ' *')) AS n_blank,
    count(*) FILTER ((text LIKE ' %' OR text LIKE '% ') AND NOT regexp_full_match(text, ' *'))
        AS n_padded,
    count(DISTINCT text) AS n_distinct,
    max(length(text))::INT AS max_length
FROM accepted
UNPIVOT INCLUDE NULLS (text FOR field_name IN (* EXCLUDE (file_year, file_month)))
GROUP BY ALL
