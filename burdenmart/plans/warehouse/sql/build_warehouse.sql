-- uses: dim_patient, dim_diagnosis, admission_fact_rows, population_fact_rows
SELECT
    'f_internacao' AS table_name,
    count(*) AS n_rows,
    sum(qt_internacoes)::BIGINT AS admissions,
    sum(qt_mortes)::BIGINT AS deaths,
    sum(qt_dias_permanencia)::BIGINT AS stay_days,
    sum(vl_total)::DECIMAL(20, 2) AS cost
FROM admission_fact_rows
UNION ALL BY NAME
SELECT
    'f_populacao' AS table_name,
    count(*) AS n_rows,
    sum(nu_populacao_estimada)::BIGINT AS population
FROM population_fact_rows
UNION ALL BY NAME SELECT 'd_calendario' AS table_name, count(*) AS n_rows FROM dim_calendar
UNION ALL BY NAME SELECT 'd_paciente' AS table_name, count(*) AS n_rows FROM dim_patient
UNION ALL BY NAME SELECT 'd_localidade' AS table_name, count(*) AS n_rows FROM dim_locality
UNION ALL BY NAME SELECT 'd_diagnostico' AS table_name, count(*) AS n_rows FROM dim_diagnosis
UNION ALL BY NAME SELECT 'd_estabelecimento' AS table_name, count(*) AS n_rows FROM dim_facility
