-- What the staging stream stores, apart from the load time.
-- uses: flagged_landing
SELECT
    file_uf, file_year, file_month,
    n_aih, uf_zi, ano_cmpt, mes_cmpt, munic_res, munic_mov, sexo, nasc, idade, cod_idade,
    raca_cor, dias_perm, morte, diag_princ, diag_secun, val_tot, cnes, dt_inter
FROM flagged_landing
WHERE file_group = 'RD' AND (primary_matches OR secondary_matches)
