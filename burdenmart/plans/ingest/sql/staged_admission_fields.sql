-- What the monthly load stores, apart from the load time.
-- uses: kept_landing
SELECT
    n_aih, uf_zi, ano_cmpt, mes_cmpt, munic_res, munic_mov, sexo, nasc, idade, cod_idade,
    raca_cor, dias_perm, morte, diag_princ, diag_secun, val_tot, cnes, dt_inter
FROM kept_landing
