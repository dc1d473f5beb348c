-- uses: admission_fact_rows, population_fact_rows
WITH cells AS (
    SELECT
        nu_ano,
        no_uf,
        grouping(no_uf) = 1 AS all_states,
        desc_doenca,
        desc_sexo,
        sum(qt_internacoes)::BIGINT AS admissions,
        sum(qt_mortes)::BIGINT AS deaths,
        sum(vl_total)::DECIMAL(20, 2) AS cost
    FROM admission_fact_rows
    GROUP BY CUBE (nu_ano, no_uf, desc_doenca, desc_sexo)
    HAVING count(*) > 0
), population AS (
    SELECT nu_ano, no_uf, sum(nu_populacao_estimada) AS months
    FROM population_fact_rows
    GROUP BY ALL
), exposed AS (
    SELECT
        *,
        (
            SELECT sum(months) / 12 FROM population AS p
            WHERE (c.nu_ano IS NULL OR p.nu_ano = c.nu_ano)
                AND (c.all_states OR p.no_uf IS NOT DISTINCT FROM c.no_uf)
        ) AS person_years
    FROM cells AS c
)
SELECT *, 100000 * admissions / nullif(person_years, 0) AS admission_rate FROM exposed
