-- uses: admission_fact_rows
WITH cells AS (
    SELECT
        nu_ano, no_uf, desc_sexo, desc_faixa_etaria, desc_raca,
        desc_raca <> 'Sem Informação' AS is_known,
        sum(qt_internacoes) AS n,
        coalesce(sum(qt_mortes), 0) AS died,
        coalesce(sum(vl_total), 0) AS spent
    FROM admission_fact_rows
    GROUP BY ALL
), strata AS (
    SELECT
        *,
        sum(if(is_known, n, 0)) OVER stratum AS known_n,
        sum(if(is_known, 0, n)) OVER stratum AS unknown_n,
        sum(if(is_known, 0, died)) OVER stratum AS unknown_died,
        sum(if(is_known, 0, spent)) OVER stratum AS unknown_spent
    FROM cells
    WINDOW stratum AS (PARTITION BY nu_ano, no_uf, desc_sexo, desc_faixa_etaria)
), shares AS (
    SELECT *, CASE WHEN known_n = 0 THEN 0 WHEN is_known THEN n / known_n ELSE -1 END AS gain
    FROM strata
)
SELECT
    nu_ano,
    no_uf,
    desc_raca,
    sum(n)::BIGINT AS admissions,
    sum(died)::BIGINT AS deaths,
    sum(spent)::DECIMAL(20, 2) AS cost,
    sum(n + gain * unknown_n) AS adjusted_admissions,
    sum(died + gain * unknown_died) AS adjusted_deaths,
    sum(spent + gain * unknown_spent) AS adjusted_cost
FROM shares
GROUP BY ALL
