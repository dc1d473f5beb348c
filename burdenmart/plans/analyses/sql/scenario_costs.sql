-- uses: study_admissions
WITH weighted AS (
    SELECT
        scenario, nu_ano, death_flag, gross_cost,
        (
            SELECT arg_min(fraction, rule_id) FROM fraction_rules AS r
            WHERE r.scenario = s.scenario
                AND category BETWEEN first_category AND last_category
                AND (r.sexo IS NULL OR r.sexo = s.sexo)
                AND (min_age IS NULL OR nu_idade >= min_age)
                AND (max_age IS NULL OR nu_idade <= max_age)
        ) AS share
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT scenario) FROM fraction_rules)) AS scenario
        FROM study_admissions
    ) AS s
)
SELECT
    scenario,
    nu_ano,
    count(*) AS n_rows,
    count(share) AS n_matched,
    coalesce(sum(share), 0)::DECIMAL(20, 2) AS attributable_admissions,
    coalesce(sum(share * death_flag), 0)::DECIMAL(20, 2) AS attributable_deaths,
    coalesce(sum(share * gross_cost), 0)::DECIMAL(24, 4) AS attributable_cost
FROM weighted
GROUP BY ALL
