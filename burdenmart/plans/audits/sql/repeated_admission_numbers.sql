-- uses: parsed_admissions
SELECT
    n_aih,
    count(*) AS n_rows,
    count(DISTINCT (
    n_aih, uf_zi, ano_cmpt, mes_cmpt, munic_res, munic_mov, sexo, nasc, idade, cod_idade,
    raca_cor, dias_perm, morte, diag_princ, diag_secun, val_tot, cnes, dt_inter
    )) AS n_versions,
    count(DISTINCT data_carga) AS n_loads,
    count(DISTINCT nu_ano || '/' || nu_mes) AS n_periods,
    sum(gross_cost)::DECIMAL(20, 2) AS gross_cost
FROM parsed_admissions
WHERE n_aih IS NOT NULL
GROUP BY n_aih
HAVING n_rows > 1
