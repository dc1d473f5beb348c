-- uses: admission_fact_rows, population_fact_rows
WITH marked AS (
    SELECT
        *,
        NOT EXISTS (
            SELECT 1 FROM population_fact_rows AS p
            WHERE p.nu_ano = f.nu_ano AND p.nu_mes = f.nu_mes AND p.cd_municipio = f.cd_municipio
                AND p.no_municipio IS NOT DISTINCT FROM f.no_municipio
                AND p.no_uf IS NOT DISTINCT FROM f.no_uf
        ) AS uncovered
    FROM admission_fact_rows AS f
)
SELECT
    no_uf,
    nu_ano,
    sum(qt_internacoes)::BIGINT AS admissions,
    sum(if(uncovered, qt_internacoes, 0))::BIGINT AS uncovered_admissions,
    count(DISTINCT cd_municipio) AS n_municipalities,
    count(DISTINCT cd_municipio) FILTER (uncovered) AS n_uncovered,
    uncovered_admissions / nullif(admissions, 0) AS uncovered_share
FROM marked
GROUP BY no_uf, nu_ano
