-- uses: parsed_admissions
SELECT
    n_aih, nu_ano, nu_mes, munic_res AS cd_municipio, diag_princ AS cd_cid, cnes AS cd_cnes,
    nu_idade, desc_sexo, desc_raca, desc_faixa_etaria, desc_doenca, nu_fap,
    stay_days, death_flag, gross_cost,
    coalesce(
        (nu_ano IS NULL AND trim(ano_cmpt, ' ') <> '')
        OR (nu_mes IS NULL AND trim(mes_cmpt, ' ') <> '')
        OR (nu_idade IS NULL AND trim(idade, ' ') <> '')
        OR (stay_days IS NULL AND trim(dias_perm, ' ') <> '')
        OR (death_flag IS NULL AND trim(morte, ' ') <> '')
        OR (gross_cost IS NULL AND trim(val_tot, ' ') <> ''),
        false
    ) AS has_junk
FROM parsed_admissions
