SELECT *
FROM raw_sih
QUALIFY data_carga = min(data_carga) OVER (
    PARTITION BY
    n_aih, uf_zi, ano_cmpt, mes_cmpt, munic_res, munic_mov, sexo, nasc, idade, cod_idade,
    raca_cor, dias_perm, morte, diag_princ, diag_secun, val_tot, cnes, dt_inter
)
