-- uses: kept_landing, disease_rules
SELECT
    nu_ano,
    file_uf,
    coalesce(disease_rules.desc_doenca, 'Outros') AS desc_doenca,
    count(*) AS n_rows,
    count(*) FILTER (intensive_days > 0) AS n_intensive,
    sum(intensive_days)::BIGINT AS qt_dias_uti,
    sum(stay_days)::BIGINT AS stay_days,
    sum(intensive_days) / nullif(sum(stay_days), 0) AS intensive_share
FROM kept_landing
LEFT JOIN disease_rules ON left(diag_princ, 3) BETWEEN first_category AND last_category
WHERE nu_ano BETWEEN 2011 AND 2021 AND nu_idade >= 35 AND diag_princ IS NOT NULL
GROUP BY ALL
