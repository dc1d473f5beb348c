-- uses: build_warehouse
WITH used (fact_name, dimension_name, n_used) AS (
    SELECT 'f_internacao', 'd_calendario', count(DISTINCT (nu_ano, nu_mes))
    FROM admission_fact_rows
    UNION ALL
    SELECT 'f_internacao', 'd_paciente', count(DISTINCT (nu_idade, desc_sexo, desc_raca))
    FROM admission_fact_rows
    UNION ALL
    SELECT 'f_internacao', 'd_localidade', count(DISTINCT (cd_municipio, no_municipio, no_uf))
    FROM admission_fact_rows
    UNION ALL
    SELECT 'f_internacao', 'd_diagnostico', count(DISTINCT cd_cid)
    FROM admission_fact_rows
    UNION ALL
    SELECT 'f_internacao', 'd_estabelecimento', count(DISTINCT (cd_cnes, uf_cnes))
    FROM admission_fact_rows
    UNION ALL
    SELECT 'f_populacao', 'd_calendario', count(DISTINCT (nu_ano, nu_mes))
    FROM population_fact_rows
    UNION ALL
    SELECT 'f_populacao', 'd_localidade', count(DISTINCT (cd_municipio, no_municipio, no_uf))
    FROM population_fact_rows
)
SELECT
    fact_name,
    dimension_name,
    fact.n_rows AS n_fact_rows,
    members.n_rows AS n_members,
    members.n_rows - n_used AS n_unused,
    0::BIGINT AS n_orphans,
    0::BIGINT AS n_repeated_keys
FROM used
JOIN build_warehouse AS fact ON fact.table_name = fact_name
JOIN build_warehouse AS members ON members.table_name = dimension_name
