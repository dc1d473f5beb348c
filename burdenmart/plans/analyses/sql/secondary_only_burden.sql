-- uses: study_admissions, disease_rules
SELECT
    nu_ano,
    rules.desc_doenca AS secondary_group,
    count(*) AS n_rows,
    sum(death_flag)::BIGINT AS deaths,
    sum(gross_cost)::DECIMAL(20, 2) AS gross_cost,
    sum(gross_cost * rules.nu_fap)::DECIMAL(24, 4) AS missed_cost
FROM study_admissions
JOIN disease_rules AS rules ON left(diag_secun, 3) BETWEEN first_category AND last_category
WHERE study_admissions.desc_doenca = 'Outros'
GROUP BY ALL
