-- The admission fields of staging once repeated loads are dropped and reissued months reloaded.
-- uses: drop_repeated_loads, kept_landing
WITH used AS (
    SELECT * FROM kept_landing WHERE nu_ano = file_year AND nu_mes = file_month
), dated AS (
    SELECT
        *,
        nullif(regexp_extract(ano_cmpt, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS nu_ano,
        nullif(regexp_extract(mes_cmpt, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS nu_mes
    FROM drop_repeated_loads
)
SELECT
    n_aih, uf_zi, ano_cmpt, mes_cmpt, munic_res, munic_mov, sexo, nasc, idade, cod_idade,
    raca_cor, dias_perm, morte, diag_princ, diag_secun, val_tot, cnes, dt_inter
FROM (
    SELECT * FROM used
    UNION ALL BY NAME
    SELECT * FROM dated ANTI JOIN used USING (nu_ano, nu_mes)
)
