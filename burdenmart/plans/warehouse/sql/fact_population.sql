-- uses: population_fact_rows
SELECT * EXCLUDE (nu_trimestre) FROM population_fact_rows
